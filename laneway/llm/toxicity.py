"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

Terms are words in lower case, the first bytes of longer words (so that inflected and compound forms meet), and
either of them again when a text repeats it. Every term of a bounded, balanced sample of examples counts, by its IDF
and by how clearly it leans towards toxic examples; other terms would lower all cosines of a text alike. The examples
form an inverted index in blocks with the highest weight of each common term. A block is opened only if those weights
could give a nearer neighbour than those found, so the neighbours are exact. Their votes, weighted by cosine, become a
probability by comparison with the votes that the examples get from each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laneway import tables
from laneway.llm import text
from laneway.llm.repeats import PIECE
from laneway.operators.layout import staged

#: Most examples of each label, and most characters in all of them together.
EXAMPLES, CHARACTERS = 3000, 24_000_000

STEM_BYTES = 6
#: Numbers of occurrences that count as terms of their own.
REPEATS = (2, 3, 5)
#: Weight of a term that does not lean towards toxic examples, beside the evidence of those that do.
PLAIN = 1e-3
NEIGHBOURS = 15
BLOCK = 64
#: Terms with the longest lists of examples, which are kept as a matrix instead.
COMMON = 512
#: Texts that are compared with the examples at once, and those whose rare terms are looked up at once.
QUERIES, AT_ONCE = 256, 4

#: Terms that are weighed at once.
TERMS = 1 << 17

_U = np.uint64


def _hashes(texts: text.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each word and of the first bytes of each longer word."""
    texts = text.Texts(texts.first_row, texts.offsets, text.LOWER[texts.data])
    words = text.words(texts, text.NOT_ALPHANUMERIC)
    bytes_, rows = text.Sequence(text.BYTE_CODES[texts.data]), text.rows_of(words.rows)
    long = words.ends - words.starts > STEM_BYTES
    terms = np.concatenate([bytes_.hashes(words.starts, words.ends), bytes_.hashes(words.starts[long], words.starts[long] + STEM_BYTES) + _U(1)])
    return np.concatenate([rows, rows[long]]), terms


def _example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of the different words of each example, and how often it has each."""
    for batch in batches:
        for texts in text.slices(batch.column(3), PIECE):
            rows, terms = _hashes(texts)
            order = np.lexsort((terms, rows))
            rows, terms = rows[order], terms[order]
            first = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | (terms != np.roll(terms, 1)))
            bounds = pa.array(np.searchsorted(rows[first], np.arange(len(texts) + 1)).astype(np.int32))
            counts = np.diff(np.append(first, len(rows))).astype(np.int32)
            own = slice(texts.first_row, texts.first_row + len(texts))
            yield pa.RecordBatch.from_arrays([
                *(batch.column(n)[own] for n in range(3)), pa.ListArray.from_arrays(bounds, pa.array(terms[first].view(np.int64))),
                pa.ListArray.from_arrays(bounds, pa.array(counts))], ["mark", "doc_id", "toxic", "terms", "counts"])


def _counted(rows: np.ndarray, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and number of occurrences, given the row and number of each of ``size`` words."""
    keys = np.sort(rows * size + words)
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return _with_repeats(*np.divmod(keys[first], max(size, 1)), np.diff(np.append(first, len(keys))), size)


def _with_repeats(rows: np.ndarray, words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add the terms that stand for repeated words."""
    parts = [(rows, words, counts)]
    parts += [(rows[counts >= least], words[counts >= least] + n * size, np.ones((counts >= least).sum(), counts.dtype)) for n, least in enumerate(REPEATS, 1)]
    return tuple(np.concatenate(x) for x in zip(*parts))


def _known_terms(texts: text.Texts, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and number of occurrences of the terms made of words in the sorted array ``known``."""
    rows, terms = _hashes(texts)
    if not len(known):
        return _counted(rows[:0], rows[:0], 0)
    places = np.minimum(np.searchsorted(known, terms), len(known) - 1)
    keep = known[places] == terms
    return _counted(rows[keep], places[keep], len(known))


def _frequencies(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The number of texts with each term, as one row per term and task; term -1 stands for all texts."""
    seen, texts_seen = np.zeros(len(known) * (1 + len(REPEATS)), np.int64), 0
    for batch in batches:
        texts_seen += batch.num_rows
        for texts in text.slices(batch.column(0), PIECE):
            seen += np.bincount(_known_terms(texts, known)[1], minlength=len(seen))
    there = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(there, -1).astype(np.int32)), pa.array(np.append(seen[there], texts_seen))], ["term", "n"])


def _evidence(bad: np.ndarray, good: np.ndarray, toxic: int, clean: int) -> np.ndarray:
    """How clearly terms lean towards toxic examples: the log-likelihood ratio of their shares, 0 if they lean away.

    ``bad`` of the ``toxic`` and ``good`` of the ``clean`` examples have the term.
    """
    if len(bad) > TERMS:  # in parts, to save memory
        return np.concatenate([_evidence(bad[k: k + TERMS], good[k: k + TERMS], toxic, clean) for k in range(0, len(bad), TERMS)])
    share = (bad + good) / (toxic + clean)
    ratio = np.zeros(len(bad))
    for has, size in ((bad, toxic), (good, clean)):
        for seen, expected in ((has, size * share), (size - has, size * (1 - share))):
            ratio += 2 * seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9))
    return np.where(bad * clean > good * toxic, np.maximum(ratio, 0), 0)


def _unit(rows: np.ndarray, places: np.ndarray, counts: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """The values of the terms in the unit vectors of ``size`` texts."""
    values = (1 + np.log(counts)) * weights[places]
    return (values / np.sqrt(np.maximum(np.bincount(rows, values**2, size), 1e-30))[rows]).astype(np.float32)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


@dataclass
class Neighbours:
    """An inverted index of labelled examples and what their votes mean."""

    known: np.ndarray
    weights: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    #: The column of each common term in ``vectors``, -1 for others; those have the examples from ``first`` on.
    columns: np.ndarray
    vectors: np.ndarray
    highest: np.ndarray
    first: np.ndarray
    examples: np.ndarray
    values: np.ndarray
    #: How many labelled texts an example of label 0 and 1 stands for.
    stands_for: np.ndarray
    votes: np.ndarray = None
    chances: np.ndarray = None

    @classmethod
    def build(cls, known: np.ndarray, weights: np.ndarray, ids: np.ndarray, toxic: np.ndarray, terms: tuple, stands_for: np.ndarray) -> tuple[Neighbours, np.ndarray]:
        """The index, and the place in it of each example."""
        rows, places, _ = terms
        values = _unit(*terms, weights, len(ids))
        order = np.lexsort((-values, rows))
        strongest = np.full(len(ids), -1)
        head = order[np.diff(rows[order], prepend=-1) > 0]
        strongest[rows[head]] = places[head]
        order = np.lexsort((ids, strongest))  # alike examples share blocks
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        rows = place[rows]

        numbers = np.bincount(places, minlength=len(weights))
        columns = np.full(len(weights), -1, np.int32)
        common = np.argsort(-numbers, kind="stable")[:COMMON]
        columns[common] = np.arange(len(common))
        blocks = -(-len(ids) // BLOCK)
        vectors = np.zeros((blocks * BLOCK, len(common)), np.float32)
        dense = columns[places] >= 0
        vectors[rows[dense], columns[places[dense]]] = values[dense]
        rows, places, values = rows[~dense], places[~dense], values[~dense]
        by_term = np.argsort(places, kind="stable")
        first = np.concatenate([[0], np.cumsum(np.bincount(places, minlength=len(weights)))])
        index = cls(known, weights, ids[order], toxic[order], columns, vectors, vectors.reshape(blocks, BLOCK, len(common)).max(axis=1), first,
                    rows[by_term].astype(np.int32), values[by_term], stands_for)
        return index, place

    def _rare(self, rows: np.ndarray, places: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        """The part of all cosines that comes from terms outside ``vectors``, a few texts at a time to stay in the cache."""
        out = np.empty((size, len(self.vectors)), np.float32)
        order = np.argsort(rows, kind="stable")
        rows, places, values = rows[order], places[order], values[order]
        bounds = np.searchsorted(rows, np.arange(0, size + AT_ONCE, AT_ONCE))
        for at, a, b in zip(range(0, size, AT_ONCE), bounds, bounds[1:]):
            starts, part = self.first[places[a:b]], out[at: at + AT_ONCE]
            numbers = self.first[places[a:b] + 1] - starts
            entries = _ranges(starts, numbers)
            cells = np.repeat((rows[a:b] - at) * len(self.vectors), numbers) + self.examples[entries]
            part[:] = np.bincount(cells, np.repeat(values[a:b], numbers) * self.values[entries], part.size).reshape(part.shape)
        return out

    def nearest(self, rows: np.ndarray, places: np.ndarray, counts: np.ndarray, size: int, besides: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Cosines and places of the nearest examples of each of ``size`` texts, nearest first; ``besides``: one place each to leave out."""
        best, found = np.zeros((size, NEIGHBOURS), np.float32), np.full((size, NEIGHBOURS), -1)
        if not len(self.ids) or not len(rows):
            return best, found
        values = _unit(rows, places, counts, self.weights, size)
        dense = self.columns[places] >= 0
        queries = np.zeros((size, self.vectors.shape[1]), np.float32)
        queries[rows[dense], self.columns[places[dense]]] = values[dense]
        rows, places, values = rows[~dense], places[~dense], values[~dense]
        rare = self._rare(rows, places, values, size).reshape(size, -1, BLOCK)
        bounds = (queries @ self.highest.T + rare.max(axis=2)) * np.float32(1 + 1e-5)  # sums may be rounded
        likely = bounds.argmax(axis=1)
        for again in (False, True):  # the most likely block first, then all that could still hold a nearer one
            for block in range(len(self.highest)):
                open_ = np.flatnonzero((likely != block) & (bounds[:, block] > best[:, -1]) if again else likely == block)
                if not len(open_):
                    continue
                at = np.arange(block * BLOCK, (block + 1) * BLOCK)
                cosines = queries[open_] @ self.vectors[at].T + rare[open_, block]
                if besides is not None:
                    cosines[besides[open_, None] == at] = 0
                nearer = cosines.max(axis=1) > best[open_, -1]
                open_, cosines = open_[nearer], cosines[nearer]
                cosines = np.concatenate([best[open_], cosines], axis=1)
                names = np.concatenate([found[open_], np.broadcast_to(at, (len(open_), BLOCK))], axis=1)
                top = np.argsort(-cosines, axis=1, kind="stable")[:, :NEIGHBOURS]
                best[open_], found[open_] = np.take_along_axis(cosines, top, 1), np.take_along_axis(names, top, 1)
        found[best <= 0] = -1
        return best, found

    def vote(self, cosines: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The share of toxic neighbours, weighted by cosine and by what they stand for; -1 without any neighbour."""
        toxic = np.append(self.toxic, 0)[places]
        weights = cosines * self.stands_for[toxic.astype(np.int64)]
        total = weights.sum(axis=1)
        return np.where(total > 0, (weights * toxic).sum(axis=1) / np.maximum(total, 1e-12), -1.0)

    def calibrate(self, votes: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> None:
        """Learn the chance of label 1 for each vote, rising with the vote."""
        groups: list[list[float]] = []
        for low in sorted({-1.0, *np.round(np.clip(votes, 0, 1) * 20) / 20}):
            own = (votes < 0) if low < 0 else (votes >= 0) & (np.round(votes * 20) / 20 == low)
            groups.append([low, low, (weights * toxic)[own].sum() + 0.05, weights[own].sum() + 1])
            while len(groups) > 2 and groups[-2][2] / groups[-2][3] > groups[-1][2] / groups[-1][3]:
                last = groups.pop()
                groups[-1] = [groups[-1][0], last[1], groups[-1][2] + last[2], groups[-1][3] + last[3]]
        self.votes = np.array([x for g in groups for x in g[:2]])
        self.chances = np.array([g[2] / g[3] for g in groups for _ in range(2)])

    def score(self, votes: np.ndarray) -> np.ndarray:
        return np.interp(votes, self.votes, self.chances)


def _score(batches: Iterator[pa.RecordBatch], index: Neighbours) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, QUERIES):
            part = batch.slice(at, QUERIES)
            for texts in text.slices(part.column(1), PIECE):
                cosines, places = index.nearest(*_known_terms(texts, index.known), len(texts))
                there = places >= 0
                evidence = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(there.sum(axis=1))).astype(np.int32)), pa.array(index.ids[places[there]]))
                yield pa.RecordBatch.from_arrays([part.column(0)[texts.first_row: texts.first_row + len(texts)], pa.array(index.score(index.vote(cosines, places))), evidence], ["doc_id", "score", "evidence"])


def score_toxicity(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES, characters: int = CHARACTERS) -> DataFrame:
    """The chance that each document is toxic, learned from labelled documents.

    ``docs`` has a long doc_id and a text; ``labels`` has doc_id and toxic (1 or 0). Other columns are ignored.
    Learns from at most ``examples`` different texts of each label, drawn by their hash until they have half of ``characters``;
    document frequencies come from all documents. Returns one row per document, repeated rows included: doc_id, score (0 to 1), evidence (doc_ids
    of the nearest examples, nearest first). A text that shares no term with any example, such as a null one, gets the
    chance that such examples have. A text labelled both ways counts as toxic. Without labels, all scores are equal.
    """
    marked = docs.select("doc_id", F.xxhash64("text").alias("mark"), "text")
    judged = labels.where("toxic is not null").select("doc_id", "toxic").join(marked.select("doc_id", "mark", F.coalesce(F.length("text"), F.lit(0)).alias("size")), "doc_id").groupBy("mark").agg(
        F.max("toxic").alias("toxic"), F.min("doc_id").alias("doc_id"), F.max("size").alias("size"))
    judged = staged(judged, "toxicity-judged")
    totals = {r.toxic: r["count"] for r in judged.groupBy("toxic").count().collect()}
    order = F.xxhash64(F.lit(1), "mark")
    drawn = judged.where("toxic = 1").orderBy(order, "mark").limit(examples).union(judged.where("toxic = 0").orderBy(order, "mark").limit(examples))
    before = F.sum("size").over(Window.partitionBy("toxic").orderBy(order, "mark"))  # of at most ``examples`` rows
    chosen = staged(drawn.withColumn("before", before).where(F.col("before") <= characters // 2).drop("before"), "toxicity-chosen")
    drawn = {r.toxic: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    bad, good = max(drawn.get(1, 0), 1), max(drawn.get(0, 0), 1)

    texts = marked.join(F.broadcast(chosen), ["doc_id", "mark"]).select("mark", "doc_id", "toxic", "text").dropDuplicates(["mark"])
    sample = texts.mapInArrow(_example_terms, "mark long, doc_id long, toxic int, terms array<long>, counts array<int>").orderBy("mark").toArrow()
    ids, toxic = sample["doc_id"].to_numpy(), sample["toxic"].to_numpy().astype(np.int64)
    rows = np.repeat(np.arange(len(ids), dtype=np.int32), pc.list_value_length(sample["terms"]).to_numpy())
    hashes, counts = pc.list_flatten(sample["terms"]).to_numpy().view(_U), pc.list_flatten(sample["counts"]).to_numpy()
    del sample  # the driver should need little memory
    known = np.unique(hashes)
    terms = _with_repeats(rows, np.searchsorted(known, hashes).astype(np.int32), counts, len(known))
    del rows, hashes, counts

    size = len(known) * (1 + len(REPEATS))
    counted = docs.select("text").mapInArrow(partial(_frequencies, known=known), "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(size + 1)  # the last place is that of term -1
    seen[counted["term"].to_numpy()] = counted["n"].to_numpy()
    idf = np.log1p(seen[-1] / np.maximum(seen[:-1], 1))
    having = [np.bincount(terms[1][toxic[terms[0]] == label], minlength=size) for label in (1, 0)]
    weights = (idf * (PLAIN + _evidence(*having, bad, good))).astype(np.float32)

    stands_for = np.array([totals.get(0, 0) / good, totals.get(1, 0) / bad])
    index, place = Neighbours.build(known, weights, ids, toxic, terms, stands_for)
    votes = np.zeros(len(ids))
    for at in range(0, len(ids), QUERIES):
        own = (terms[0] >= at) & (terms[0] < at + QUERIES)
        part = place[at: at + QUERIES]
        votes[at: at + QUERIES] = index.vote(*index.nearest(terms[0][own] - at, terms[1][own], terms[2][own], len(part), part))
    index.calibrate(votes, toxic, stands_for[toxic])
    return docs.select("doc_id", "text").mapInArrow(partial(_score, index=index), "doc_id long, score double, evidence array<long>")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A repeatable quarter of the documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the labels of the held-out quarter."""
    docs, labels = tables.load(spark, data_dir, "documents"), tables.load(spark, data_dir, "labels")
    scored = score_toxicity(docs, labels.where(~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")
