"""Phrases whose words occur together far more often than apart, counted by weighted acyclic automata.

A task reads texts into an automaton: a path of words leads to a phrase, and the weight of its last step is how often the
phrase occurs. It is built from the sorted phrases of the texts, so that equal beginnings share their path, and states with the
same continuations are stored once; most pairs of words are followed by one other word, so this saves much. The
automata are cut by ranges of their first two words. Each range is united in one task, which adds the weights and keeps
frequent phrases. The parts of a phrase are looked up by joining its paths with those of the shorter phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laneway import tables
from laneway.llm import text
from laneway.operators.layout import staged

#: Bytes of text in one automaton.
PIECE = 8 << 20
#: Words of the corpus whose phrases are united in one task.
UNITED = 2_000_000

_U = np.uint64

BREAKS = np.zeros(256, bool)
BREAKS[[ord(c) for c in ".,;:!?"] + list(range(0x0A, 0x0E))] = True
BETWEEN = BREAKS.copy()
BETWEEN[[0x20, 0x09]] = True


def _labels(texts: text.Texts, langs: np.ndarray) -> tuple[text.Texts, text.Words, np.ndarray, np.ndarray]:
    """The words of some texts, a label for each that depends on its language too, and whether the next word follows it in a phrase."""
    texts = text.Texts(texts.first_row, texts.offsets, text.LOWER[texts.data])
    words = text.words(texts, BETWEEN)
    rows = text.rows_of(words.rows)
    labels = text.mix(text.word_hashes(texts, words) ^ langs[rows])
    begins = np.zeros(len(labels) + 1, bool)
    begins[np.searchsorted(words.starts, np.flatnonzero(BREAKS[texts.data]))] = True
    follows = np.zeros(len(labels), bool)
    follows[:-1] = (rows[1:] == rows[:-1]) & ~begins[1:-1]
    return texts, words, labels, follows


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in the order of their first appearance, and the place among them of each value."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def _languages(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The language of each row and a hash of it, unlike that of a word with the same letters."""
    column = column.fill_null("und")
    names = column.dictionary_encode()
    encoded = [n.encode() for n in names.dictionary.to_pylist()]
    units = text.Sequence(text.BYTE_CODES[np.frombuffer(b"".join(encoded), np.uint8)])
    ends = np.cumsum([len(n) for n in encoded])
    return column, text.mix(~units.hashes(ends - np.diff(ends, prepend=0), ends))[names.indices.to_numpy()]


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each different word of a piece of text with its language, label and number."""
    for batch in batches:
        langs, hashes = _languages(batch.column(1))
        for texts in text.slices(batch.column(0), PIECE):
            own = hashes[texts.first_row: texts.first_row + len(texts)]
            lowered, words, labels, _ = _labels(texts, own)
            known, places = _numbered(labels)
            counts, first = np.bincount(places), np.flatnonzero(np.diff(np.maximum.accumulate(places), prepend=-1))
            data = lowered.data.tobytes()
            spelled = pa.array([data[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())], pa.binary()).cast(pa.string())
            rows = np.searchsorted(words.rows, first, side="right") - 1 + texts.first_row
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(rows)), pa.array(known.view(np.int64)), spelled, pa.array(counts)], ["lang", "label", "word", "n"])


def _automata(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """An automaton for each range of first two words in each piece of text.

    ``words`` has the labels, to which all other arrays refer by place. ``first``, ``second`` and ``weights`` are the steps to each pair of
    words, ``states`` where they lead. The continuations of state s are those from ``bounds[s]`` to before ``bounds[s + 1]``.
    """
    for batch in batches:
        hashes = _languages(batch.column(1))[1]
        for texts in text.slices(batch.column(0), PIECE):
            _, _, labels, follows = _labels(texts, hashes[texts.first_row: texts.first_row + len(texts)])
            known, words = _numbered(labels)
            at = np.flatnonzero(follows)
            if not len(at):
                continue
            third = np.where(follows[at + 1], words[np.minimum(at + 2, len(words) - 1)] + 1, 0)  # 0: the phrase ends
            pairs, pair = np.unique(words[at] * len(known) + words[at + 1], return_inverse=True)
            weights = np.bincount(pair)
            steps, counts = np.unique(pair[third > 0] * (len(known) + 1) + third[third > 0], return_counts=True)
            source, target = np.divmod(steps, len(known) + 1)
            target -= 1

            bounds = np.searchsorted(source, np.arange(len(pairs) + 1))
            sums = np.concatenate([[_U(0)], np.cumsum(text.mix(known[target] + text.mix(counts.astype(_U))), dtype=_U)])
            alike = sums[bounds[1:]] - sums[bounds[:-1]]  # equal for states with the same continuations
            first, second = np.divmod(pairs, len(known))
            part = (text.mix(known[first] ^ (known[second] >> _U(1))) >> _U(32)) * _U(parts) >> _U(32)
            order = np.argsort(part, kind="stable")
            present, cuts = np.unique(part[order], return_index=True)
            for number, own in zip(present.tolist(), np.split(order, cuts[1:])):
                _, example, states = np.unique(alike[own], return_index=True, return_inverse=True)
                begin, size = bounds[own[example]], np.diff(bounds)[own[example]]
                inner = np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)
                vocabulary, places = np.unique(np.concatenate([first[own], second[own], target[inner]]), return_inverse=True)
                a, b, c = np.split(places, [len(own), 2 * len(own)])
                arrays = [known[vocabulary], *(x.astype(np.int32) for x in (a, b, weights[own], states, np.append(0, np.cumsum(size)), c, counts[inner]))]
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in arrays)], ["part", *_ARRAYS])


_ARRAYS = ["words", "first", "second", "weights", "states", "bounds", "targets", "counts"]


def _grouped(keys: list[np.ndarray], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A place in ``keys`` for each different combination, its summed weight, and the combination of each place."""
    order = np.lexsort(keys)
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new) - 1
    return order[new], np.bincount(group, weights).astype(np.int64), group


def _united(found: pa.Table, least: int) -> pa.Table:
    """Phrases of two and three words that occur ``least`` times, from all automata of a range."""
    parts = [[np.frombuffer(row[c], _U if c == "words" else np.int32) for c in _ARRAYS] for row in found.select(_ARRAYS).to_pylist()]
    first, second = (np.concatenate([p[0][p[k]] for p in parts]) for k in (1, 2))
    heads, totals, group = _grouped([second, first], np.concatenate([p[3] for p in parts]))
    frequent = totals >= least
    sources, targets, counts = [], [], []
    at = 0
    for words, a, _, _, states, bounds, inner, numbers in parts:  # only frequent pairs can begin frequent phrases
        own = group[at: at + len(a)]
        at += len(a)
        kept = np.flatnonzero(frequent[own])
        begin, size = bounds[states[kept]].astype(np.int64), np.diff(bounds)[states[kept]]
        steps = np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)
        sources.append(np.repeat(own[kept], size))
        targets.append(words[inner[steps]])
        counts.append(numbers[steps])
    source, target = np.concatenate(sources), np.concatenate(targets)
    longer, sums, _ = _grouped([target, source], np.concatenate(counts))
    keep = sums >= least
    pair, end = source[longer[keep]], target[longer[keep]]
    pairs = np.flatnonzero(frequent)
    each = np.concatenate([pairs, pair])
    return pa.table({
        "a": first[heads[each]].view(np.int64), "b": second[heads[each]].view(np.int64),
        "c": pa.array(np.concatenate([np.zeros(len(pairs), _U), end]).view(np.int64), mask=np.arange(len(each)) < len(pairs)),
        "times": np.concatenate([totals[pairs], sums[keep]])})


def _score(l: str, r: str) -> str:
    """One million times the square of the phrase's count over the product of its parts' counts, rounded down."""
    whole = "CAST({} AS DECIMAL(38, 0))"
    return f"({whole.format(1000000)} * {whole.format('times')} * {whole.format('times')}) DIV ({whole.format(l)} * {whole.format(r)})"


def _cut(k: int, l: str, r: str) -> Column:
    return F.struct(F.expr(_score(l, r)).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"))


def frequent_phrases(docs: DataFrame, least: int = 10, best: int = 2000, within: int = 50) -> DataFrame:
    """The ``best`` phrases of two or three words in each language whose words belong together.

    ``docs`` has text and lang; other columns are ignored. Words have A to Z in lower case; a phrase never crosses one of ``.,;:!?`` or
    a line end. A phrase that occurs ``least`` times is cut in two at each place; its score is 1,000,000 times its squared count over the
    product of the counts of both parts, rounded down, and the cut with the lowest score counts (the first in a tie). A phrase is left out if a
    longer one of these contains it in at least ``within`` percent of its occurrences. Returns lang (``und`` for null), rank (by
    score, then count, both falling, then phrase), phrase, a (its count), l and r (those of its parts), n (words in the language) and score. Null and
    empty texts have no words; repeated rows count each time. Words are compared by hashes of 64 bits.
    """
    read = docs.select("text", "lang")
    words = staged(read.mapInArrow(_words, "lang string, label long, word string, n long").groupBy("lang", "label", "word").agg(F.sum("n").alias("n")), "phrases-words")
    sizes = staged(words.groupBy("lang").agg(F.sum("n").alias("n")), "phrases-languages")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    automata = read.mapInArrow(partial(_automata, parts=total // UNITED + 1), "part int, " + ", ".join(f"{c} binary" for c in _ARRAYS))

    def unite(found: pa.Table) -> pa.Table:
        return _united(found, least)

    phrases = staged(automata.groupBy("part").applyInArrow(unite, "a long, b long, c long, times long"), "phrases-frequent")
    single = staged(words.where(F.col("n") >= least).select("lang", "label", "word", "n"), "phrases-frequent-words")

    def counted(name: str, *labels: str) -> DataFrame:
        """Phrases of as many words as ``labels``, to look up parts."""
        if len(labels) == 1:
            return single.select(F.col("label").alias(labels[0]), F.col("n").alias(name))
        return pairs.select(F.col("a").alias(labels[0]), F.col("b").alias(labels[1]), F.col("times").alias(name))

    pairs, triples = phrases.where("c is null"), phrases.where("c is not null")
    scored = pairs.join(counted("l1", "a"), "a").join(counted("r1", "b"), "b").select("a", "b", "c", "times", _cut(1, "l1", "r1").alias("cut"))
    cuts = F.array_min(F.array(_cut(1, "l1", "r1"), _cut(2, "l2", "r2")))
    scored3 = triples.join(counted("l2", "a", "b"), ["a", "b"]).join(counted("r1", "b", "c"), ["b", "c"]).join(counted("l1", "a"), "a").join(counted("r2", "c"), "c")
    covers = triples.select("a", "b", "times").union(triples.select("b", "c", "times")).groupBy("a", "b").agg(F.max("times").alias("longer"))
    alone = scored.join(covers, ["a", "b"], "left").where(F.coalesce(100 * F.col("longer") < within * F.col("times"), F.lit(True))).drop("longer")
    every = alone.unionByName(scored3.select("a", "b", "c", "times", cuts.alias("cut")))

    spelled = every.join(single.select(F.col("label").alias("a"), "lang", F.col("word").alias("w1")), "a")
    near = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("times"))
    spelled = staged(spelled.withColumn("place", F.rank().over(near)).where(F.col("place") <= best).drop("place"), "phrases-best")  # ties are settled below
    for label, name in (("b", "w2"), ("c", "w3")):
        spelled = spelled.join(single.select(F.col("label").alias(label), F.col("word").alias(name)), label, "left")
    phrase = F.concat_ws(" ", "w1", "w2", "w3")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    found = spelled.select("lang", phrase.alias("phrase"), F.col("times").alias("a"), "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(order).cast("long"))
    return found.where(F.col("rank") <= best).join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return frequent_phrases(tables.load(spark, data_dir, "documents"))
