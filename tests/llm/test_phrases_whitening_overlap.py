"""Phrases, whitened vectors and overlapping documents against plain computations over small made-up rows."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from laneway.llm import jaccard, phrases, whitening
from laneway.llm.substring_dedup import drop_repeated_passages

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
DOCS = "doc_id long, text string, lang string, n long, name long, label long"


def _prose(seed: int, words: int, kinds: int = 12) -> str:
    chance = random.Random(seed)
    return "".join(chance.choice(["Toll", "gate", "Über", "road", "en", "de"]) + str(chance.randrange(kinds)) + chance.choice("   \t,\n") for _ in range(words))


def _rows() -> list[tuple]:
    base = _prose(1, 120, 900)
    near = [base.replace(" ", f" x{n} ", 1) for n in range(12)]
    texts = [None, "", " \n", "one", "ONE", "two words", base, base.upper().replace("Ü", "ü"), *near, _prose(2, 4000), _prose(3, 900), _prose(3, 900)]
    rows = [(n, t, ["en", "de", None][n % 3], 1, 2, 3) for n, t in enumerate(texts)]
    return [*rows, rows[6], (None, base, "en", 1, 2, 3)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def _components(rows: list[tuple]) -> list[tuple]:
    sets = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[k: k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = root[a], root[b]
                root = [new if r == old else r for r in root]
    least = {r: min((rows[k][0] for k in range(len(rows)) if root[k] == r and rows[k][0] is not None), default=None) for r in root}
    return sorted(((rows[k][0], len(sets[k]), least[root[k]]) for k in range(len(rows))), key=str)


@pytest.mark.parametrize("rows_at_once", [1500, 3])
def test_documents_with_the_same_shingles_meet(docs, none, monkeypatch, rows_at_once):
    monkeypatch.setattr(jaccard, "ROWS", rows_at_once)  # 3: the group of near copies is split over several blocks
    found = jaccard.jaccard_components(docs)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, found.collect()), key=str) == _components(_rows())
    if rows_at_once > 3:
        assert jaccard.jaccard_components(none).collect() == []


def test_documents_at_the_limit_of_overlap(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "COUNTED", 100)  # shingles are compared in many parts
    chance = random.Random(5)
    rows = []
    for n in range(60):
        words = _prose(100 + n, n + 1, 900).split()
        cut = round(len(words) * chance.uniform(0.8, 0.95))
        rows += [(3 * n, " ".join(words)), (3 * n + 1, " ".join(words[:cut])), (3 * n + 2, " ".join([*words, *"abcdefgh"[: n // 8]]))]
    found = jaccard.jaccard_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == _components(rows)


def test_candidates_do_not_multiply_with_the_parts():
    texts = [_prose(n, 200, 900) for n in range(30)]
    batch = pa.RecordBatch.from_arrays([pa.array([*texts, texts[0] + " more"])], ["text"])

    def candidates(parts: int) -> list[tuple]:
        packed = pa.Table.from_batches(jaccard._packed(iter([batch]), 4, 85, parts))
        found = [jaccard._shared(packed.slice(k, 1)) for k in range(len(packed))]
        return sorted(row["name"] for table in found for row in table.to_pylist())

    assert len(candidates(1)) == len(candidates(64)) == 2


def test_overlaps_equal_a_dense_product():
    ones = np.random.default_rng(1).random((40, 90)) < np.linspace(0.02, 0.95, 90)
    rows, columns = np.nonzero(ones)
    left = np.array([3, 17, 39])
    found = jaccard.overlaps(rows, columns, 40, left)
    expected = (ones.astype(int) @ ones.T.astype(int))[left]
    off_diagonal = np.arange(40) != left[:, None]
    assert (found[off_diagonal] == expected[off_diagonal]).all()


def _phrases(rows: list[tuple], least: int, best: int) -> list[tuple]:
    counts, sizes, out = defaultdict(Counter), Counter(), []
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i: i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in frequent.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        scored = []
        for p in frequent.keys() - inside:
            score, k = min((1_000_000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, sizes[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


def test_phrases_of_each_language(docs, none):
    found = phrases.frequent_phrases(docs, least=4, best=40)
    assert sorted(map(tuple, found.collect())) == _phrases(_rows(), 4, 40)
    assert phrases.frequent_phrases(none).collect() == []


def test_whitened_vectors(spark):
    chance = np.random.default_rng(2)
    points = chance.normal(size=(150, 3)) * [40, 3, 0.5]
    rows = [(n, [float(a + 1e6), float(b), 7.0, float(b), float(c)]) for n, (a, b, c) in enumerate(points)]
    odd = [(200, None), (201, [1.0, None, 1.0, 1.0, 1.0]), (202, [math.nan] * 5), (203, [math.inf] * 5), (204, [1.0]), rows[0]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("x", F.lit(1)).repartition(4)
    found = {(r.vec_id, r.component): r for r in whitening.whiten(frame).collect()}
    assert len(found) == 3 * 150  # two of the five dimensions add no variance

    whole = np.array([[math.floor(256 * v) for v in vector] for _, vector in rows])
    n, sums = len(whole), whole.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(whole.T, bias=True))
    for component in (1, 2, 3):
        expected = (whole - sums / n) @ vectors[:, -component] / math.sqrt(values[-component])
        got = np.array([found[k, component].whitened for k in range(n)])
        assert min(abs(got - expected).max(), abs(got + expected).max()) < 1e-6
        assert found[0, component].explained == pytest.approx(values[-component] / values.sum(), rel=1e-6)
    assert int(found[5, 1].deviation) == sum((n * int(x) - int(s)) ** 2 for x, s in zip(whole[5], sums))
    assert found[0, 1].identity_error < 1e-7 and found[0, 1].n == n
    assert whitening.whiten(frame.limit(0)).collect() == []


def test_texts_without_an_id_do_not_share_spans(spark):
    """Two made-up texts whose 32-bit hashes are equal; only one of them repeats an earlier passage."""
    words = F.concat_ws(" ", *[F.concat(F.lit(f"w{k}x"), F.col("id") % (k + 11)) for k in range(60)], F.col("id"))
    texts = spark.range(300_000).select("id", words.alias("text")).withColumn("hash", F.hash("text"))
    pair = texts.groupBy("hash").agg(F.collect_list("text").alias("texts")).where("size(texts) = 2").first().texts
    rows = [(1, pair[0]), (None, pair[0]), (None, pair[1])]
    removed = {r.kept: r.n_removed for r in drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert removed[pair[1]] == 0


def test_marked_texts_are_chosen_without_moving_any(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        texts = spark.range(40_000).select(F.when(F.col("id") > 0, F.col("id")).alias("doc_id"), F.lit("text").alias("text"))
        ids = texts.where("doc_id is null or doc_id % 8 = 0").select("doc_id")
        chosen = jaccard.marked(texts, ids)
        found = {r.doc_id for r in chosen.collect()}
        plan = chosen._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert {None, *range(8, 40_000, 8)} <= found
    assert len(found) < 5_000 + 40_000 // 100
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
