"""Removing byte strings that occur more than once in a corpus, whatever the language or markup around them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneway import tables
from laneway.llm import text
from laneway.llm.repeats import PIECE, covered, keyed, repeated_spans

#: Bytes of the runs by which blocks are anchored.
ANCHOR_BYTES = 40
#: Numbers of strings in the pieces that are compared at the borders of repeated passages.
PIECES = (16, 1)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text.slices(batch.column(1), PIECE):
            own = slice(texts.first_row, texts.first_row + len(texts))
            gone = covered(batch.column(2)[own], texts.offsets)
            before = gone.copy()  # whether the byte before goes too, in the same text
            before[1:] = gone[:-1]
            before[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = False
            removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[texts.offsets]) for x in (gone, gone & ~before))
            data = texts.data[~gone].tobytes()
            ends = (texts.offsets - np.concatenate([[0], np.cumsum(gone)])[texts.offsets]).tolist()
            yield pa.RecordBatch.from_arrays([
                batch.column(0)[own], pa.array(np.diff(texts.offsets)), pa.array(removed), pa.array(spans),
                pa.array([data[a:b] for a, b in zip(ends, ends[1:])], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def drop_repeated_bytes(docs: DataFrame, window: int = 400) -> DataFrame:
    """Remove each byte that lies in a string of ``window`` bytes which also starts anywhere else.

    ``docs`` has a long doc_id and a text; other columns are ignored. Returns one row per document, repeated rows
    included: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes), kept (the other bytes in order, as
    binary: a cut may fall inside a character). All copies of a string go, the first included, also those within
    one document or in repeated rows. Strings are judged on the texts as given. A null text counts as empty.
    """
    docs = keyed(docs)
    spans = repeated_spans(docs, "byte", window, ANCHOR_BYTES, only_later=False, sizes=PIECES)
    joined = docs.join(spans.hint("shuffle_hash"), ["id", "mark"], "left")
    none = F.array().cast("array<struct<start:int,end:int>>")
    return joined.select("doc_id", "text", F.coalesce("spans", none).alias("spans")).mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte counts and a digest of what stays of each document once repeated strings are removed."""
    cut = drop_repeated_bytes(tables.load(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
