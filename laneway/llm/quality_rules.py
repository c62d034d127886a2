"""Quality rules whose cutoffs keep the loss of good documents under a proven limit.

Each rule drops documents whose signal lies above a cutoff. Labelled documents decide the cutoffs, for each
language on its own: going from the loosest cutoff to stricter ones, an exact binomial bound on the share of good
documents lost must stay under the limit, and the first cutoff that fails ends the search. That fixed order needs
no correction for the number of cutoffs; the error level is divided by the number of rules and languages.
Of the cutoffs that passed, the one that separates bad from good documents best is used.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneway import tables
from laneway.llm import text
from laneway.llm.repeats import PIECE
from laneway.operators.layout import staged

#: Signals, each a share that is higher in worse texts, as SQL over the measured counts.
SIGNALS = {
    "symbols": "n_symbols / word_chars",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
}

#: Cutoffs that may be chosen, from the loosest to the strictest.
CUTOFFS = (0.8, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02, 0.01)

_LINE_END = np.arange(256) == 0x0A
_SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])


def _per_row(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.array(np.diff(np.concatenate([[0], np.cumsum(values)])[bounds]).astype(np.int64))


def _same_in_row(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item, whether its row has an equal one, and whether it has an equal one before it."""
    _, first, which, counts = np.unique(text.mix(hashes + rows.astype(np.uint64) * text.BYTE_CODES[0]), return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(hashes), bool)
    later[first] = False
    return counts[which] > 1, later


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text.slices(batch.column(1), PIECE):
            bytes_ = text.Sequence(text.BYTE_CODES[texts.data])
            words = text.words(texts)
            own = text.rows_of(words.rows)

            runs = text.Sequence(bytes_.hashes(words.starts, words.ends)).windows(3)
            whole = np.flatnonzero(own[: len(runs)] == own[2:]) if len(runs) else np.zeros(0, np.int64)
            again = whole[_same_in_row(runs[whole], own[whole])[0]]
            repeated = np.zeros(len(own), bool)
            for nth in range(3):
                repeated[again + nth] = True

            lines = text.words(texts, _LINE_END)
            before = np.concatenate([[0], np.cumsum(~text.SPACES[texts.data])])
            full = before[lines.ends] > before[lines.starts]
            line_rows = text.rows_of(lines.rows)
            copies = np.zeros(len(full), bool)
            copies[full] = _same_in_row(bytes_.hashes(lines.starts[full], lines.ends[full]), line_rows[full])[1]

            characters = ~text.SPACES[texts.data] & (texts.data & 0xC0 != 0x80)
            kept = [c[texts.first_row: texts.first_row + len(texts)] for c in (batch.column(0), batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([
                *kept, pa.array(np.diff(words.rows)), _per_row(characters, texts.offsets), _per_row(_SYMBOLS[texts.data], texts.offsets),
                _per_row(full, lines.rows), _per_row(copies, lines.rows), _per_row(repeated, words.rows)],
                ["doc_id", "lang", "mark", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"])


def binomial_at_most(k: int, n: int, p: float) -> float:
    """The probability of at most ``k`` successes in ``n`` trials, each with probability ``p``.

    Taken from the regularised incomplete beta function by its continued fraction, so that large counts cost no more.
    """
    if k >= n:
        return 1.0
    a, b, x = n - k, k + 1, 1 - p
    swap = x > (a + 1) / (a + b + 2)
    if swap:
        a, b, x = b, a, p
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)) / a
    tiny, c, d = 1e-300, 1.0, 1 - (a + b) * x / (a + 1)
    d = 1 / (d if abs(d) > tiny else tiny)
    value = d
    for m in range(1, 10_000):
        for step in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1 + step * d
            d = 1 / (d if abs(d) > tiny else tiny)
            c = 1 + step / c
            c = c if abs(c) > tiny else tiny
            value *= d * c
        if abs(d * c - 1) < 1e-12:
            break
    return 1 - front * value if swap else front * value


def _choose(counts: pd.DataFrame, limit: float, error: float) -> pd.DataFrame:
    """The cutoff of each signal for one language, from the numbers of good and bad documents above each cutoff."""
    counts = counts.iloc[0]
    chosen = {"stratum": counts.stratum}
    for signal in SIGNALS:
        best, chosen[signal] = 0.0, math.inf
        for cutoff, good, bad in zip(CUTOFFS, counts[f"{signal}_good"], counts[f"{signal}_bad"]):
            if not counts.good or binomial_at_most(int(good), int(counts.good), limit) > error:
                break
            gain = bad / max(counts.bad, 1) - good / counts.good
            if gain > best:
                best, chosen[signal] = gain, cutoff
    return pd.DataFrame([chosen])


def apply_quality_rules(docs: DataFrame, labels: DataFrame, max_loss: float = 0.05, error: float = 0.05, min_words: int = 50) -> DataFrame:
    """Measure every document, and keep those that pass fixed rules and learned cutoffs.

    ``docs`` has a long doc_id, text and lang; ``labels`` has doc_id and quality (1 good, 0 bad). Other columns are
    ignored. With probability 1 - ``error``, no language loses more than ``max_loss`` of its good documents to the
    learned cutoffs. Copies of a labelled text count once, since they are no independent evidence.

    Returns one row per document, repeated rows included: doc_id, n_words, word_chars (characters in words),
    n_symbols, n_lines (with a word), n_dup_lines (lines equal to an earlier one), n_repeat_words (words in runs of
    three found twice or more), base_failed (under ``min_words`` words, or more than half of them repeated), kept.
    A null text counts as empty and fails; a null lang is a language of its own; a null doc_id is kept but never
    labelled. A document labelled both ways counts as bad. Where labels are too few for a proof, no cutoff applies.
    """
    measured = docs.select("doc_id", "text", "lang", F.xxhash64("text").alias("mark")).mapInArrow(
        _measure, "doc_id long, lang string, mark long, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long")
    measured = staged(measured, "quality-counts").withColumns({
        "base_failed": F.expr(f"n_words < {min_words} or 100 * n_repeat_words > 50 * n_words"),
        "stratum": F.when(F.col("lang").isNull(), "").otherwise(F.concat(F.lit("="), "lang")),
        **{name: F.coalesce(F.try_divide(*(F.col(part) for part in sql.split(" / "))), F.lit(0.0)) for name, sql in SIGNALS.items()},
    })
    strata = measured.select("stratum").distinct().count()

    judged = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    texts = measured.where("not base_failed").join(judged, "doc_id").groupBy("stratum", "mark").agg(
        F.min("quality").alias("quality"), *(F.any_value(s).alias(s) for s in SIGNALS))
    above = [F.array(*(F.count_if((F.col(s) > cutoff) & (F.col("quality") == good)) for cutoff in CUTOFFS)).alias(f"{s}_{kind}")
             for s in SIGNALS for kind, good in (("good", 1), ("bad", 0))]
    counts = texts.groupBy("stratum").agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad"), *above)
    choose = partial(_choose, limit=max_loss / len(SIGNALS), error=error / len(SIGNALS) / max(strata, 1))
    cutoffs = staged(counts.groupBy("stratum").applyInPandas(lambda c: choose(c), "stratum string, " + ", ".join(f"{s} double" for s in SIGNALS)), "quality-cutoffs")

    passed = [F.coalesce(F.col(f"m.{s}") <= F.col(f"c.{s}"), F.lit(True)) for s in SIGNALS]
    return measured.alias("m").join(cutoffs.alias("c"), "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & passed[0] & passed[1] & passed[2]).alias("kept"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    found = apply_quality_rules(tables.load(spark, data_dir, "documents"), tables.load(spark, data_dir, "labels"))
    return found.drop("n_lines")
