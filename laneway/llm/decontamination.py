"""Finding benchmark items inside training documents by greedy string tiling.

Runs of ``tile`` words that a document and an item share are seeds, found by rolling hashes. Seeds in the same
relation to each other join into matches. The longest match is marked as a tile, then the longest match
of what is left on both sides, and so on; no word belongs to two tiles. The share of an item's words under tiles
does not depend on their order, so a passage whose parts were moved around is found as well.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneway import tables
from laneway.llm import text
from laneway.llm.repeats import PIECE
from laneway.operators.layout import staged

#: Bytes of benchmark text that are compared with all documents in one pass.
PASS_BYTES = 16 << 20


#: Scripts written without spaces between words (first and last code point): South-East Asian ones, kana and Chinese characters.
UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3000, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)]


def _split_unspaced(data: np.ndarray, words: text.Words, offsets: np.ndarray) -> text.Words:
    """The same words, but each character of a script without spaces is a word of its own."""
    lead = np.flatnonzero(data >= 0xE0)
    if not len(lead):
        return words
    wide = data[lead] >= 0xF0
    code = data[lead].astype(np.int64) & np.where(wide, 0x07, 0x0F)
    for n in (1, 2):
        code = code << 6 | data[lead + n] & 0x3F
    code[wide] = code[wide] << 6 | data[lead[wide] + 3] & 0x3F
    alone = np.any([(code >= first) & (code <= last) for first, last in UNSPACED], axis=0)
    begin, end = lead[alone], lead[alone] + np.where(wide[alone], 4, 3)
    starts = np.union1d(np.union1d(words.starts, begin), np.setdiff1d(end, words.ends))
    ends = np.union1d(np.union1d(words.ends, end), np.setdiff1d(begin, words.starts))
    return text.Words(starts, ends, np.searchsorted(starts, offsets))


class _Wording:
    """The words of some texts, compared without case and ASCII punctuation."""

    def __init__(self, texts: text.Texts):
        data = text.LOWER[texts.data]
        lower = text.Texts(texts.first_row, texts.offsets, data)
        self._texts, self._words = lower, _split_unspaced(data, text.words(lower, text.NOT_ALPHANUMERIC), texts.offsets)
        self._sequence = text.Sequence(text.Sequence(text.BYTE_CODES[data]).hashes(self._words.starts, self._words.ends))
        self.sizes = np.diff(self._words.rows)

    def runs(self, tile: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The hash, text and place in the text of each run of ``tile`` words."""
        runs, rows = self._sequence.windows(tile), text.rows_of(self._words.rows)
        whole = np.flatnonzero(rows[: len(runs)] == rows[tile - 1:]) if len(runs) else np.zeros(0, np.int64)
        return runs[whole], rows[whole], whole - self._words.rows[rows[whole]]

    def short_texts(self, tile: int) -> tuple[np.ndarray, np.ndarray]:
        """The hash and text of each text that has words, but fewer than ``tile``."""
        rows = np.flatnonzero((self.sizes > 0) & (self.sizes < tile))
        return self._sequence.hashes(self._words.rows[rows], self._words.rows[rows + 1]), rows

    def short_lines(self, tile: int) -> tuple[np.ndarray, np.ndarray]:
        """The same for each line of a text."""
        breaks = np.flatnonzero((self._texts.data == 10) | (self._texts.data == 13))
        edges = np.union1d(self._texts.offsets, breaks)
        bounds = np.searchsorted(self._words.starts, edges)
        lines = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < tile))
        rows = np.searchsorted(self._words.rows, bounds[lines], side="right") - 1
        return self._sequence.hashes(bounds[lines], bounds[lines + 1]), rows


def tiles(seeds: list[tuple[int, int]], tile: int) -> list[tuple[int, int, int]]:
    """Non-overlapping matches (place in the document, place in the item, words), longest first.

    ``seeds`` are pairs of places from which ``tile`` words are the same.
    """
    matches: list[tuple[int, int, int]] = []
    for q_minus_p, p in sorted((q - p, p) for p, q in seeds):
        if matches and (last := matches[-1])[1] - last[0] == q_minus_p and p + tile <= last[0] + last[2] + 1:
            matches[-1] = (last[0], last[1], p + tile - last[0])
        else:
            matches.append((p, p + q_minus_p, tile))
    queue = [(-size, p, q) for p, q, size in matches]
    heapq.heapify(queue)
    in_document, in_item, found = set(), set(), []
    while queue:
        size, p, q = heapq.heappop(queue)
        free = [p + n not in in_document and q + n not in in_item for n in range(-size)]
        if all(free):
            found.append((p, q, -size))
            in_document.update(range(p, p - size))
            in_item.update(range(q, q - size))
            continue
        start = None
        for n, is_free in enumerate([*free, False]):  # what is left of it can still be a tile
            if is_free and start is None:
                start = n
            elif not is_free and start is not None:
                if n - start >= tile:
                    heapq.heappush(queue, (start - n, p + start, q + start))
                start = None
    return found


@dataclass
class Items:
    """Benchmark items, indexed by their runs of words."""

    ids: list
    sizes: np.ndarray
    runs: np.ndarray
    items: np.ndarray
    places: np.ndarray
    short: dict[int, list[int]]
    tile: int
    coverage: float

    @classmethod
    def build(cls, ids: list, contents: list, tile: int, coverage: float) -> Items:
        parts, sizes, short = [], [], {}
        for texts in text.slices(pa.array(contents or [""], pa.string()), PIECE):
            wording = _Wording(texts)
            runs, rows, places = wording.runs(tile)
            parts.append((runs, rows + texts.first_row, places))
            sizes.append(wording.sizes)
            for run, row in zip(*(x.tolist() for x in wording.short_texts(tile))):
                short.setdefault(run, []).append(row + texts.first_row)
        runs, items, places = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(runs, kind="stable")
        return cls(ids, np.concatenate(sizes), runs[order], items[order], places[order], short, tile, coverage)

    def found_in(self, texts: text.Texts) -> Iterator[tuple[int, int, float, int, int]]:
        """Row, item, coverage, number of tiles and words of the longest, for each item that a text contains."""
        wording = _Wording(texts)
        if self.short:
            found = {(row, item) for runs, rows in (wording.short_texts(self.tile), wording.short_lines(self.tile))
                     for run, row in zip(runs.tolist(), rows.tolist()) for item in self.short.get(run, ())}
            for row, item in sorted(found):
                yield row, item, 1.0, 1, int(self.sizes[item])
        runs, rows, places = wording.runs(self.tile)
        first, last = np.searchsorted(self.runs, runs, "left"), np.searchsorted(self.runs, runs, "right")
        hits = np.flatnonzero(last > first)
        if not len(hits):
            return
        number = (last - first)[hits]
        entry = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number - first[hits], number)
        pairs = np.stack([np.repeat(rows[hits], number), self.items[entry], np.repeat(places[hits], number), self.places[entry]])
        pairs = pairs[:, np.lexsort(pairs[:2])]
        bounds = np.concatenate([[0], np.flatnonzero((pairs[:2, 1:] != pairs[:2, :-1]).any(axis=0)) + 1, [pairs.shape[1]]])
        for a, b in zip(bounds, bounds[1:]):
            row, item = pairs[:2, a].tolist()
            if len(set(pairs[3, a:b].tolist())) * self.tile < self.coverage * self.sizes[item]:
                continue  # even apart from each other, so few seeds cannot cover enough
            marked = tiles(list(zip(pairs[2, a:b].tolist(), pairs[3, a:b].tolist())), self.tile)
            covered = sum(size for *_, size in marked) / int(self.sizes[item])
            if covered >= self.coverage:
                yield row, item, covered, len(marked), marked[0][2]


def _search(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text.slices(batch.column(1), PIECE):
            found = [[], [], [], [], []]
            for hit in items.found_in(texts):
                for column, value in zip(found, hit):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(found[0], pa.int64()) if not found[0] else pa.array(np.array(found[0]) + texts.first_row)),
                pa.array([items.ids[n] for n in found[1]], pa.int64()), pa.array(found[2], pa.float64()), pa.array(found[3], pa.int64()), pa.array(found[4], pa.int64())],
                ["doc_id", "item_id", "coverage", "n_tiles", "longest_tile"])


def _without(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = np.ones(batch.num_rows, bool)
        for texts in text.slices(batch.column(batch.schema.get_field_index("text")), PIECE):
            for row, *_ in items.found_in(texts):
                keep[texts.first_row + row] = False
        yield batch.filter(pa.array(keep))


def _passes(benchmark: DataFrame, tile: int, coverage: float) -> Iterator[Items]:
    """The benchmark in parts of about ``PASS_BYTES``, so that any number of items can be compared."""
    items = staged(benchmark.where("text is not null").select("item_id", "text"), "benchmark")
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        yield Items.build([r.item_id for r in rows], [r.text for r in rows], tile, coverage)


def find_contamination(docs: DataFrame, benchmark: DataFrame, tile: int = 5, coverage: float = 0.5) -> DataFrame:
    """Which documents contain which benchmark items.

    ``docs`` has a long doc_id and a text, ``benchmark`` a long item_id and a text; other columns are ignored. An
    item is contained if tiles of at least ``tile`` words cover the share ``coverage`` of its words. Words are
    compared without case (A to Z) and ASCII punctuation; in scripts without spaces, each character counts as a word. An
    item with fewer than ``tile`` words is contained if it is a whole line or the whole text of a document: in
    running text, so few words are no sign of a copy. Returns one row per pair, repeated rows included: doc_id,
    item_id, coverage, n_tiles, longest_tile (words). Null texts and texts without words match nothing; null ids are kept.
    """
    found = None
    for items in _passes(benchmark, tile, coverage):
        part = docs.select("doc_id", "text").mapInArrow(partial(_search, items=items), "doc_id long, item_id long, coverage double, n_tiles long, longest_tile long")
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, tile: int = 5, coverage: float = 0.5) -> DataFrame:
    """The same columns, without the documents that contain a benchmark item as in ``find_contamination``."""
    for items in _passes(benchmark, tile, coverage):
        docs = docs.mapInArrow(partial(_without, items=items), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that contain an item of the benchmark."""
    return find_contamination(tables.load(spark, data_dir, "documents"), tables.load(spark, data_dir, "benchmark"))
