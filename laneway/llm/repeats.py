"""Finding every stretch of ``window`` units (words or bytes) that also starts elsewhere in the corpus.

The units of a text are covered by blocks whose borders depend on content alone: each window is assigned to
the ``gram`` of units inside it with the least hash, its anchor, and neighbouring windows with the same anchor
form a block. Equal windows have equal anchors wherever they stand, so

* a block that is equal to a block elsewhere is repeated as a whole, and
* any other window can only be repeated in blocks with the same anchor but other content.

The first case is settled by one hash for a block. Only blocks of the second kind, at the borders of repeated
passages, are cut into smaller pieces, counted from the anchor, and judged again: a piece of which not even the part
that all its windows share is repeated holds nothing, and the last pieces are single windows. The shuffled
data is a small part of the text, and no two documents are paired.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneway.llm import text
from laneway.operators.layout import staged

_U = np.uint64
_LOW, _HIGH = _U(0xFFFFFFFF), _U(0xFFFFFFFF00000000)

#: Bytes of text that a task handles at once.
PIECE = 1 << 20


def _sequence(texts: text.Texts, unit: str) -> tuple[text.Sequence, np.ndarray]:
    """The units of some texts, and the first unit of each."""
    characters = text.Sequence(text.BYTE_CODES[texts.data])
    if unit == "byte":
        return characters, texts.offsets
    words = text.words(texts)
    return text.Sequence(characters.hashes(words.starts, words.ends)), words.rows


def _least(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, in a number of steps that grows with the logarithm of the width."""
    done = 1
    while done < width:
        step = min(done, width - done)
        keys = np.minimum(keys[: len(keys) - step], keys[step:])
        done += step
    return keys


def blocks(units: text.Sequence, rows: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """The blocks of all texts: row, first window (a unit of all texts), number of windows, anchor, hash of the anchor, hash of the content."""
    grams = units.windows(gram)
    keys = (grams & _HIGH) | np.arange(len(grams), dtype=_U)
    anchors = (_least(keys, window - gram + 1) & _LOW).astype(np.int64) if rows[-1] >= window else np.zeros(0, np.int64)
    counts = np.maximum(np.diff(rows) - window + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    row = text.rows_of(bounds)
    windows = np.arange(bounds[-1]) - bounds[row] + rows[row]
    anchors = anchors[windows]
    first = np.flatnonzero(np.diff(anchors, prepend=-1))  # texts share no anchor
    number = np.diff(np.append(first, len(windows)))
    starts = windows[first]
    return row[first], starts, number, anchors[first], grams[anchors[first]], units.hashes(starts, starts + number - 1 + window)


_FOUND = "id long, mark long, start int, windows int, anchor int, shared long, content long"


def _scan(batches: Iterator[pa.RecordBatch], unit: str, window: int, gram: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, marks = batch.column(0), batch.column(1)
        for texts in text.slices(batch.column(2), PIECE):
            units, rows = _sequence(texts, unit)
            row, starts, number, anchors, shared, content = blocks(units, rows, window, gram)
            at = pa.array(row + texts.first_row)
            yield pa.RecordBatch.from_arrays([
                ids.take(at), marks.take(at), *(pa.array(x.astype(np.int32)) for x in (starts - rows[row], number, anchors - rows[row])),
                pa.array(shared.view(np.int64)), pa.array(content.view(np.int64))], [part.split()[0] for part in _FOUND.split(", ")])


def _pieces(batches: Iterator[pa.RecordBatch], unit: str, window: int, size: int) -> Iterator[pa.RecordBatch]:
    """Pieces of up to ``size`` windows of the chosen blocks of each text."""
    for batch in batches:
        chosen = batch.column(3)
        fields, bounds = chosen.flatten(), np.concatenate([[0], np.cumsum(np.diff(chosen.offsets.to_numpy()))])
        start, number, anchor, owner = (fields.field(k).to_numpy().astype(np.int64) for k in ("start", "windows", "anchor", "content"))
        for texts in text.slices(batch.column(2), PIECE):
            units, rows = _sequence(texts, unit)
            own = slice(bounds[texts.first_row], bounds[texts.first_row + len(texts)])
            row = text.rows_of(bounds[texts.first_row: texts.first_row + len(texts) + 1])
            nearest = (anchor[own] - start[own] - number[own] + 1) // size  # pieces are counted from the anchor leftwards
            pieces = (anchor[own] - start[own]) // size - nearest + 1
            which = np.repeat(np.arange(len(row)), pieces)
            nth = np.arange(len(which)) - np.repeat(np.cumsum(pieces) - pieces, pieces) + nearest[which]
            first = np.maximum(start[own][which], anchor[own][which] - (nth + 1) * size + 1)
            last = np.minimum(start[own][which] + number[own][which] - 1, anchor[own][which] - nth * size)
            base, at = rows[row[which]], pa.array(row[which] + texts.first_row)
            content = units.hashes(base + first, base + last + window)
            core = base + anchor[own][which] - nth * size
            shared = units.hashes(core, core - size + 1 + window) if size > 1 else content
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(at), batch.column(1).take(at), *(pa.array(x.astype(np.int32)) for x in (first, last - first + 1, anchor[own][which])),
                pa.array(shared.view(np.int64)), pa.array(content.view(np.int64)),
                pa.array(owner[own][which]), pa.array((first - start[own][which]).astype(np.int32))],
                [part.split()[0] for part in _FOUND.split(", ")] + ["owner", "offset"])


def _repeated(docs: DataFrame, found: DataFrame, unit: str, window: int, sizes: tuple[int, ...], only_later: bool) -> DataFrame:
    """Add to blocks or pieces which of their windows are repeated: ``ranges`` of first and last; others go.

    ``sizes`` are those of the pieces into which undecided ones are cut, from large to 1.
    """
    shared = staged(found.groupBy("shared").agg(F.count(F.lit(1)).alias("n"), (F.min("content") != F.max("content")).alias("differ")).where("n > 1").drop("n"), "repeats-shared")
    candidates = staged(found.join(shared, "shared").drop("shared"), "repeats-candidates")
    known = candidates.groupBy("content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "mark", "start", "windows", "anchor")).alias("first"), F.any_value("differ").alias("differ"))
    whole = F.col("id") > F.col("least") if only_later else F.col("copies") > 1
    all_windows = F.array(F.struct(F.lit(0).alias("first"), (F.col("windows") - 1).alias("last")))
    if not sizes:
        return candidates.join(staged(known.where("copies > 1").select("content", "copies", F.col("first.id").alias("least")), "repeats-known"), "content").where(whole).withColumn("ranges", all_windows)

    known = staged(known, "repeats-known")
    chosen = known.where("differ").select("first.*", "content").groupBy("id", "mark").agg(F.collect_list(F.struct("start", "windows", "anchor", "content")).alias("chosen"))
    pieces = docs.join(chosen.hint("shuffle_hash"), ["id", "mark"]).select("id", "mark", "text", "chosen").mapInArrow(
        partial(_pieces, unit=unit, window=window, size=sizes[0]), f"{_FOUND}, owner long, offset int")
    if sizes[0] == 1:
        pieces = pieces.select("id", "shared", "content", "owner", "offset", F.lit(0).cast("long").alias("mark"), F.lit(0).alias("start"), F.lit(1).alias("windows"), F.lit(0).alias("anchor"))
    inner = _repeated(docs, staged(pieces, "repeats-pieces"), unit, window, sizes[1:], only_later)
    parts = inner.groupBy(F.col("owner").alias("content")).agg(F.flatten(F.collect_list(F.transform(
        "ranges", lambda r: F.struct((r.first + F.col("offset")).alias("first"), (r.last + F.col("offset")).alias("last"))))).alias("parts"))
    verdicts = staged(known.join(parts, "content", "left").where("copies > 1 or parts is not null").select("content", "copies", F.col("first.id").alias("least"), "parts"), "repeats-verdicts")
    return candidates.join(verdicts, "content").withColumn("ranges", F.when(whole, all_windows).otherwise(F.col("parts"))).where("ranges is not null").drop("copies", "least", "parts")


def repeated_spans(docs: DataFrame, unit: str, window: int, gram: int, only_later: bool, sizes: tuple[int, ...] = (1,)) -> DataFrame:
    """The repeated windows of each text, as spans of units.

    ``docs`` has id and mark (not null; together they tell different texts apart) and text. With ``only_later``, a
    window counts as repeated if it starts in a text with a smaller id; otherwise if it starts anywhere else.
    Returns (id, mark, spans) for the texts that have any; spans are structs of start and end that may overlap.
    """
    found = docs.select("id", "mark", "text").mapInArrow(partial(_scan, unit=unit, window=window, gram=gram), _FOUND)
    repeated = _repeated(docs, staged(found, "repeats-blocks"), unit, window, sizes, only_later)
    spans = F.transform("ranges", lambda r: F.struct((F.col("start") + r.first).alias("start"), (F.col("start") + r.last + window).alias("end")))
    return repeated.groupBy("id", "mark").agg(F.flatten(F.collect_list(spans)).alias("spans"))


def covered(spans: pa.Array, rows: np.ndarray) -> np.ndarray:
    """Which units lie in a span, for texts whose first units are ``rows``."""
    ends = np.zeros(rows[-1] + 1, np.int64)
    sizes = np.diff(spans.offsets.to_numpy())
    base = np.repeat(rows[:-1], sizes)
    flat = spans.flatten()
    np.add.at(ends, flat.field("start").to_numpy() + base, 1)
    np.add.at(ends, flat.field("end").to_numpy() + base, -1)
    return np.cumsum(ends[:-1]) > 0


def keyed(docs: DataFrame) -> DataFrame:
    """Add what ``repeated_spans`` needs: a null doc_id counts as larger than all others; a hash of 64 bits tells texts apart."""
    return docs.select("doc_id", "text", F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"), F.xxhash64("text").alias("mark"))
