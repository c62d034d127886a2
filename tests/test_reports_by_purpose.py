"""Jobs whose results are checked against plain Python or against laws that they must keep."""

import datetime as dt
import json
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from laneway.functions.udf import apply_function
from laneway.ml import models
from laneway.ml.features import sparse_dimension_stats
from laneway.ml.regression import cross_validated_errors, elastic_net_from_gram, grams_by_fold
from laneway.operators.window import row_index
from laneway.plans import feeds, reports, routes, visits
from laneway.streaming.sources import kafka_options, offsets_by_partition


def test_shift_and_mix_by_a_function_of_maps(spark, sf_small):
    halves = reports.half_month_type_counts(spark, sf_small).collect()
    shift = {r.exit_station: r.type_shift for r in reports.vehicle_type_shift_by_station(spark, sf_small).collect()}
    for r in halves:
        assert shift[r.exit_station] == {k: r.second_half.get(k, 0) - r.first_half.get(k, 0) for k in {**r.first_half, **r.second_half}}

    def add(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([dict(Counter(dict(x)) + Counter(dict(y))) for x, y in zip(a, b)])

    mixed = apply_function(reports.half_month_type_counts(spark, sf_small), add, ["first_half", "second_half"], "mix", "map<string,bigint>")
    assert {r.exit_station: r.mix for r in mixed.collect()} == {r.exit_station: r.type_counts for r in reports.vehicle_type_mix_by_station(spark, sf_small).collect()}


def test_peak_vehicles(spark, sf_small):
    records = {tuple(r) for r in reports.report_records(spark, sf_small).select(*reports.REPORT_COLUMNS).collect()}
    typed = reports.typed_passages(spark.createDataFrame(
        [("f", n, *r) for n, r in enumerate(records)], ["file_name", "line_no", *reports.REPORT_COLUMNS])).where("exit_time > entry_time").collect()
    expected, events = {}, defaultdict(list)
    for r in typed:
        hour = r.entry_time.replace(minute=0, second=0, microsecond=0)
        while hour < r.exit_time:
            events[hour].append((max(r.entry_time, hour), r.exit_time))
            hour += dt.timedelta(hours=1)
    for hour, own in events.items():
        expected[hour] = (len(own), max(sum(a <= at < b for a, b in own) for at in {a for a, _ in own}))
    assert {r.hour_start: (r.passages, r.peak) for r in reports.peak_vehicles_by_hour(spark, sf_small).collect()} == expected


def test_even_partitions(spark, sf_mid):
    sizes = visits.balance_visit_partitions(spark, sf_mid).toPandas()
    log = visits.visit_log(spark, sf_mid)
    by_value, balanced = (sizes[sizes.layout == x] for x in ("by_value", "balanced"))
    assert by_value.n_rows.sum() == balanced.n_rows.sum() == log.count()
    assert by_value.n_values.sum() == log.select("value").distinct().count() <= balanced.n_values.sum()
    assert balanced.n_rows.max() <= 1.5 * balanced.n_rows.mean() < by_value.n_rows.max()


def test_kafka_options_from_replay_offsets(spark, sf_small):
    starts = offsets_by_partition(visits.replay_start_offsets(spark, sf_small))
    options = kafka_options("host:9092", "visits", starts, 5000, {"failOnDataLoss": "false"})
    assert {t: {int(p): o for p, o in parts.items()} for t, parts in json.loads(options["startingOffsets"]).items()} == starts
    assert options["maxOffsetsPerTrigger"] == "5000" and options["subscribe"] == "visits" and options["failOnDataLoss"] == "false"
    with pytest.raises(ValueError):
        kafka_options("host:9092", "other", starts)


def test_report_footers_and_exports(spark, tmp_path):
    folder = tmp_path / "reports" / "a+b"
    folder.mkdir(parents=True)
    for name, text in {"whole": "x\n\ny\r\n(3 行)\n", "short": "x\n(3 行)", "none": "(1 行)\nx\n", "late": "x\n(1 行) \n"}.items():  # made-up reports
        (folder / name).write_bytes(text.encode("gbk"))
    got = {r.file_name: (r.n_lines, r.declared_lines, r.complete) for r in feeds.check_report_completeness(spark, str(tmp_path / "reports")).collect()}
    assert got == {"a+b/whole": (3, 3, True), "a+b/short": (1, 3, False), "a+b/none": (2, None, None), "a+b/late": (2, None, None)}
    export = tmp_path / "export.txt"
    export.write_text("name,code\n 01 ,\nname,code\n\"q\",É\n")
    assert sorted(map(tuple, feeds.load_alias_exports(spark, str(export)).collect())) == [(" 01 ", ""), ('"q"', "É")]
    export.write_text("name,code\n")
    assert feeds.load_alias_exports(spark, str(export)).columns == ["name", "code"]


def test_penalised_fits_agree(spark):
    chance = np.random.default_rng(5)
    x = chance.normal(size=(300, 4)) * [1, 5, 0, 2]
    y = x @ [2.0, 0.0, 0.0, -1.0] + 3 + chance.normal(size=300)
    rows = spark.createDataFrame([(n, float(b), [0, 1, 2, 3], [float(v) for v in a], Vectors.dense(a)) for n, (a, b) in enumerate(zip(x, y))],
                                 ["line_no", "label", "indices", "values", "features"])
    grams = grams_by_fold(rows, 4, F.col("line_no") % 3)
    own = elastic_net_from_gram(sum(grams.values()), 0.3, 0.8)
    spark_fit = models.fit_elastic_net(rows, 0.3, 0.8)
    assert own == pytest.approx([*spark_fit.coefficients, spark_fit.intercept], abs=1e-4)
    errors = cross_validated_errors(grams, [0.01, 30.0], 0.8)
    assert errors[0.01] < 1.2 < errors[30.0]


def test_variance_of_large_values_and_positions(spark):
    rows = spark.createDataFrame([([0], [1e9 + k]) for k in (0.0, 1.0, 2.0)], "indices array<int>, values array<double>")
    assert sparse_dimension_stats(rows, 1).first().variance == pytest.approx(1.0)
    placed = row_index(spark.range(50).repartition(5), "at", ["id"])
    assert all(r.at == r.id for r in placed.collect()) and placed.count() == 50
