import re
import statistics

import numpy as np
import pytest

from laneway.ml.features import WoeEncoder
from laneway.plans import samples


def py_sparse(line):
    t = re.sub(r"^[ \t\r]+|[ \t\r]+$", "", line)
    if t == "" or t.startswith("#"):
        return None
    toks = re.split(" +", t)
    try:
        label = float(toks[0])
    except ValueError:
        return (False, None, None, None)
    idx, vals = [], []
    for p in toks[1:]:
        parts = p.split(":")
        if len(parts) != 2 or not re.fullmatch(r"[+-]?\d+", parts[0]):
            return (False, None, None, None)
        try:
            v = float(parts[1])
        except ValueError:
            return (False, None, None, None)
        idx.append(int(parts[0]))
        vals.append(v)
    if any(i < 1 for i in idx) or any(a >= b for a, b in zip(idx, idx[1:])):
        return (False, None, None, None)
    return (True, label, [i - 1 for i in idx], vals)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_sparse_parse_matches_python(spark, request, which):
    d = request.getfixturevalue(which)
    lines = [r for r in samples.sample_lines(spark, d).collect() if r.source.endswith(".svm")]
    want = {}
    for r in lines:
        p = py_sparse(r.line)
        if p is not None:
            want[(r.source, r.line_no)] = p
    got = {(r.source, r.line_no): (r.valid, r.label, r.indices, r.values)
           for r in samples.parse_sparse_sample_lines(spark, d).collect()}
    assert got == want
    widths = {}
    for (src, _), p in want.items():
        if p[0] and p[2]:
            ds = src.split("/")[0]
            widths[ds] = max(widths.get(ds, 0), max(p[2]) + 1)
    for r in samples.parse_sparse_sample_lines(spark, d).collect():
        assert r.width == widths.get(r.source.split("/")[0])


def test_dense_parse(spark, sf_mid):
    rows = samples.parse_labeled_dense_lines(spark, sf_mid).collect()
    for r in rows:
        if r.valid:
            assert len(r.features) == 3 and r.label is not None
        else:
            assert r.label is None and r.features is None


def _dense(rows, width):
    x = np.zeros((len(rows), width))
    for k, r in enumerate(rows):
        for i, v in zip(r.indices, r.values):
            x[k, i] = v
    return x


def test_dimension_stats_match_numpy(spark, sf_mid):
    rows = samples.sparse_rows(spark, sf_mid, "vclass").collect()
    width = rows[0].width
    x = _dense(rows, width)
    got = {r.dimension: r for r in samples.feature_dimension_stats(spark, sf_mid).collect()}
    assert set(got) == set(range(width))
    for d in range(width):
        assert got[d].max == pytest.approx(x[:, d].max())
        assert got[d].variance == pytest.approx(x[:, d].var(ddof=1), abs=1e-9)
        assert got[d].l1 == pytest.approx(np.abs(x[:, d]).sum())
        assert got[d].l2 == pytest.approx(np.sqrt((x[:, d] ** 2).sum()))


@pytest.mark.parametrize("which", ["sf_small", "sf_mid"])
def test_least_squares_is_least_norm_solution(spark, request, which):
    d = request.getfixturevalue(which)
    rows = samples.sparse_rows(spark, d, "fee").collect()
    width = rows[0].width
    x = np.hstack([np.ones((len(rows), 1)), _dense(rows, width)])
    y = np.array([r.label for r in rows])
    # least-norm over the weights with the intercept free: centre, then pseudo-inverse
    xc = x[:, 1:] - x[:, 1:].mean(axis=0)
    w = np.linalg.pinv(xc) @ (y - y.mean())
    b = y.mean() - w @ x[:, 1:].mean(axis=0)
    got = {r.term: r.coefficient for r in samples.fee_least_squares(spark, d).collect()}
    assert got["intercept"] == pytest.approx(b, rel=1e-6, abs=1e-6)
    for i in range(width):
        assert got[str(i)] == pytest.approx(w[i], rel=1e-6, abs=1e-6)
    m = samples.fee_regression_metrics(spark, d).first()
    resid = y - (b + x[:, 1:] @ w)
    assert m.n == len(rows)
    assert m.rmse == pytest.approx(np.sqrt((resid ** 2).mean()), abs=1e-6)


def test_labels_scaling_split_and_clusters(spark, sf_mid):
    idx = sorted(samples.index_vehicle_labels(spark, sf_mid).collect(), key=lambda r: r.label_index)
    assert [r.label_index for r in idx] == list(range(len(idx)))
    assert [(-r.n, r.label) for r in idx] == sorted((-r.n, r.label) for r in idx)
    assert all(r.restored == r.label for r in idx)

    feats = {(r.source, r.line_no): r.features for r in samples.parse_labeled_dense_lines(spark, sf_mid).collect() if r.valid}
    x = np.array(list(feats.values()))
    sd = x.std(axis=0, ddof=1)
    for r in samples.scale_axle_features(spark, sf_mid).collect():
        f = np.array(feats[(r.source, r.line_no)])
        assert r.scaled == pytest.approx(list(np.where(sd > 0, f / np.where(sd > 0, sd, 1), 0.0)))

    cats = samples.index_categorical_axle_features(spark, sf_mid).collect()
    for dim in range(3):
        vals = sorted({float(v[dim]) for v in x})
        rows = {r.value: r for r in cats if r.dimension == dim}
        assert set(rows) == set(vals)
        if len(vals) <= 4:
            order = ([0.0] if 0.0 in vals else []) + [v for v in vals if v != 0.0]
            assert {v: rows[v].category for v in vals} == {v: float(i) for i, v in enumerate(order)}
        else:
            assert all(not r.categorical for r in rows.values())

    a = {(r.source, r.line_no): r.part for r in samples.split_train_test(spark, sf_mid).collect()}
    b = {(r.source, r.line_no): r.part for r in samples.split_train_test(spark, sf_mid).collect()}
    n = len(a)
    assert a == b and abs(sum(p == "test" for p in a.values()) - 0.3 * n) <= 3 * n ** 0.5 + 1

    km = samples.axle_kmeans(spark, sf_mid).collect()
    scaled = {(r.source, r.line_no): np.array(r.scaled) for r in samples.scale_axle_features(spark, sf_mid).collect()}
    centres = {r.cluster: np.array(r.centre) for r in km}
    assert len(centres) == 2
    for r in km:
        p = scaled[(r.source, r.line_no)]
        dists = {c: ((p - v) ** 2).sum() for c, v in centres.items()}
        assert dists[r.cluster] <= min(dists.values()) + 1e-9


def test_saved_model_scores_the_same(spark, sf_mid):
    rows = samples.saved_model_scoring(spark, sf_mid).collect()
    assert rows and all(r.predicted_before == r.predicted_after for r in rows)


def test_woe_encoder(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "c string")
    out = WoeEncoder(inputCols=["c"], outputCols=["w"], maps=[{"a": 0.5}]).transform(df).collect()
    assert [r.w for r in out] == [0.5, None, None]
    with pytest.raises(ValueError):
        WoeEncoder(inputCols=["c"], outputCols=["c"], maps=[{"a": 0.5}]).transform(df)
    with pytest.raises(ValueError):
        WoeEncoder(inputCols=["x"], outputCols=["w"], maps=[{"a": 0.5}]).transform(df)


def test_glm_residuals(spark, sf_small):
    rows = samples.fee_glm_residuals(spark, sf_small).collect()
    labels = [r.label for r in rows]
    assert abs(sum(r.residual for r in rows)) <= 1e-6 * sum(map(abs, labels))
    squares, mean = sum(r.residual ** 2 for r in rows), sum(labels) / len(labels)
    least = samples.fee_regression_metrics(spark, sf_small).first()
    assert least.rmse ** 2 * least.n * (1 - 1e-6) <= squares <= sum((x - mean) ** 2 for x in labels) * (1 + 1e-6)


def test_cluster_libsvm_samples(spark, tmp_path):
    rows = [(0.0, 0.0), (0.1, 0.0), (9.0, 5.0), (9.1, 5.0), (9.2, 5.0)]
    lines = [f"1 1:{x} 3:{y}" for x, y in rows]
    (tmp_path / "a.txt").write_text("\n".join(lines[:2]) + "\n")
    (tmp_path / "b.txt").write_text("\n".join(lines[2:]) + "\n")
    got = sorted(samples.cluster_libsvm_samples(spark, str(tmp_path)).collect(), key=lambda r: r.n_rows)
    deviations = [statistics.stdev(column) for column in zip(*rows)]
    for cluster, members in zip(got, (rows[:2], rows[2:])):
        scaled = [(x / deviations[0], 0.0, y / deviations[1]) for x, y in members]
        centre = [statistics.mean(column) for column in zip(*scaled)]
        assert cluster.centre == pytest.approx(centre) and cluster.n_rows == len(members)
        assert cluster.cost == pytest.approx(sum((a - b) ** 2 for p in scaled for a, b in zip(p, centre)))


def test_feature_vectors(spark):
    from laneway.sources.samples import to_feature_vector
    df = spark.createDataFrame([([1, 3], [5.0, 7.0]), ([], []), ([0, 4], [1.0, 2.0])], "indices array<int>, values array<double>")
    assert [r[0].toArray().tolist() for r in df.select(to_feature_vector(5)).collect()] == \
        [[0.0, 5.0, 0.0, 7.0, 0.0], [0.0] * 5, [1.0, 0.0, 0.0, 0.0, 2.0]]
