"""Small hand-built tables, including odd rows, checked against answers worked out by hand."""

import gzip
import os
import tempfile

from pyspark.sql import functions as F
from laneway.operators import aggregate, layout, window
from laneway.sources import files


def test_new_users_and_counts(spark):
    rows = [("mon", "p7"), ("tue", "p7"), ("tue", "p9"), ("tue", "p9"), ("wed", "p2")]
    df = spark.createDataFrame(rows, "day string, user string")
    assert {r.first_day: r.new_users for r in aggregate.new_users_per_day(df, "user", "day").collect()} == {"mon": 1, "tue": 1, "wed": 1}
    counts = {(r.day, r.user): r["count"] for r in aggregate.count_by_keys(df, ["day", "user"]).collect()}
    assert counts == {("mon", "p7"): 1, ("tue", "p7"): 1, ("tue", "p9"): 2, ("wed", "p2"): 1}


def test_pairs_words_and_describe(spark):
    stops = spark.createDataFrame([(["mill", "lake", "mill", "lake"],), (["lake", "lake"],), (["north"],)], "stops array<string>")
    got = {(r.first_token, r.second_token): r.pairs for r in aggregate.adjacent_pair_count(stops, "stops").collect()}
    assert got == {("mill", "lake"): 2, ("lake", "mill"): 1, ("lake", "lake"): 1}
    stats = {r.column_name: r for r in aggregate.describe_columns(
        spark.createDataFrame([(1, 2.0), (3, None)], "a int, b double"), ["a", "b"]).collect()}
    assert stats["a"].n == 2 and stats["a"].mean == 2.0 and stats["b"].n == 1 and stats["b"].stddev is None


def test_frame_extrema_and_top_k(spark):
    days = spark.createDataFrame([(f"2024-03-0{i}",) for i in range(1, 7)], "d string").select(F.col("d").cast("date").alias("d"))
    rows = sorted(window.frame_extrema(days, "d").collect(), key=lambda r: r.d, reverse=True)
    assert [str(r.frame_min) for r in rows] == ["2024-03-04", "2024-03-03", "2024-03-02", "2024-03-01", "2024-03-01", "2024-03-01"]
    assert all(r.frame_max == r.d for r in rows)
    trips = spark.createDataFrame([("33", 7), ("33", 52), ("33", 52), ("31", 4)], "province string, trips int")
    top = window.top_k_per_group(trips, ["province"], "trips", 2)
    assert sorted((r.province, r.trips) for r in top.collect()) == [("31", 4), ("33", 52), ("33", 52)]
    assert [r.trips for r in window.top_k(trips, "trips", 3, True).orderBy("rank").collect()] == [52, 52, 7]


def test_positions_in_a_total_order_have_no_gaps(spark):
    rows = spark.range(200_000).select("id", F.pmod(F.xxhash64("id"), F.lit(5000)).alias("trips"), F.repeat(F.lit("x"), 50).alias("name"))
    placed = window.global_position(rows.repartition(12), [F.col("trips").desc(), F.col("id").asc()]).select("position", "trips")
    found = placed.agg(F.countDistinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(found) == (200_000, 1, 200_000)


def test_file_sources_round_trip(spark):
    base = tempfile.mkdtemp(prefix="files-")
    with open(os.path.join(base, "data.csv"), "w", newline="") as f:
        f.write("col1,col2\r\n1,2\r\n3,4")
    csv = files.scan_csv(spark, os.path.join(base, "data.csv"))
    assert csv.columns == ["col1", "col2"] and [tuple(r) for r in csv.collect()] == [("1", "2"), ("3", "4")]
    assert [f.dataType.simpleString() for f in csv.schema] == ["string", "string"]
    with open(os.path.join(base, "h.txt"), "w") as f:
        f.write("a b\nx y\na b\nz w\n")
    t = files.table_from_header_text(spark, os.path.join(base, "h.txt"), " ")
    assert [tuple(r) for r in t.collect()] == [("x", "y"), ("z", "w")]
    lines = spark.read.text(os.path.join(base, "h.txt"))
    assert [r.value for r in files.skip_lines(lines, 1).collect()] == ["x y", "a b", "z w"]
    assert [r.value for r in files.drop_header_repeats(lines, 1).collect()] == ["x y", "z w"]
    # a made-up GBK report line, gzipped
    gz = os.path.join(base, "r.txt.gz")
    with gzip.open(gz, "wb") as f:
        f.write("车牌 平堡西\r\n".encode("gbk") + b"\xff\xfe\n")
    dec = [r.value for r in files.scan_encoded_text(spark, gz).collect()]
    assert dec[0] == "车牌 平堡西" and "�" in dec[1]
    inv = files.file_inventory(spark, base).collect()
    assert {os.path.basename(r.path) for r in inv} == {"data.csv", "h.txt", "r.txt.gz"}
    whole = files.scan_whole_files(spark, os.path.join(base, "h.txt")).first()
    assert whole.content.startswith("a b\n")
    assert files.empty_table(spark).columns == [] and files.empty_table(spark, ["a", "b"]).count() == 0


def test_layout(spark):
    df = spark.range(100).repartition(4)
    prof = layout.partition_profile(layout.rebalance(df, 2, shuffle=False)).collect()
    assert sum(r.rows for r in prof) == 100 and len(prof) <= 2
    m = layout.materialize(df.where("id % 2 = 0"), checkpoint=True)
    assert m.count() == 50
    idx = window.row_index(spark.range(10).coalesce(1), "i").collect()
    assert [r.i for r in idx] == list(range(10))
