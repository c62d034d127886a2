"""Removing passages that an earlier document already has.

Every run of ``window`` words that a document with a smaller doc_id also has is found exactly, by hashes of blocks
whose borders depend on content. Runs that overlap join into longer passages, and all their words go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneway import tables
from laneway.llm import text
from laneway.llm.repeats import PIECE, covered, keyed, repeated_spans

#: Words of the runs by which blocks are anchored; shorter runs make longer blocks but more chance meetings.
ANCHOR_WORDS = 8


def join_words(texts: text.Texts, words: text.Words, keep: np.ndarray) -> list[bytes]:
    """The kept words of each text, joined by single spaces."""
    lengths = (words.ends - words.starts + 1)[keep]
    ends = np.cumsum(lengths)
    joined = np.full(int(lengths.sum()), 0x20, np.uint8)
    room = np.ones(len(joined), bool)
    room[ends - 1] = False
    joined[room] = texts.data[~text.SPACES[texts.data]][np.repeat(keep, words.ends - words.starts)]
    data = joined.tobytes()
    bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(keep)])[words.rows]].tolist()
    return [data[a: max(a, b - 1)] for a, b in zip(bounds, bounds[1:])]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text.slices(batch.column(1), PIECE):
            words = text.words(texts)
            own = slice(texts.first_row, texts.first_row + len(texts))
            gone = covered(batch.column(2)[own], words.rows)
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.rows])
            yield pa.RecordBatch.from_arrays([
                batch.column(0)[own], pa.array(np.diff(words.rows)), pa.array(removed), pa.array(join_words(texts, words, ~gone), pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"])


def drop_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove each word that lies in a run of ``window`` words found in a document with a smaller doc_id.

    ``docs`` has a long doc_id and a text; other columns are ignored. Returns one row per document, repeated rows
    included: doc_id, n_words, n_removed, kept (the other words joined by single spaces). Runs are judged on the
    texts as given. A null text counts as empty. A null doc_id counts as larger than all others. Rows with the
    same doc_id never remove words from each other.
    """
    docs = keyed(docs)
    spans = repeated_spans(docs, "word", window, ANCHOR_WORDS, only_later=True)
    joined = docs.join(spans.hint("shuffle_hash"), ["id", "mark"], "left")
    none = F.array().cast("array<struct<start:int,end:int>>")
    return joined.select("doc_id", "text", F.coalesce("spans", none).alias("spans")).mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept string")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of what stays of each document once passages of earlier ones are removed."""
    cut = drop_repeated_passages(tables.load(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
