import pytest
from pyspark.sql import functions as F

from laneway.plans import reports
from laneway.sources.reports import split_report
from oracle import assert_same, duck

HEADER = "CP           RKZ        RKSJ                       CKZ        CKSJ                       CX  ZS  ZZ    VTNAME"
RULER = "------------ ---------- -------------------------- ---------- -------------------------- --- --- ----- ------"


def _report_rows():
    # A made-up two-page exit report, as GBK bytes per line.
    lines = [
        "",
        HEADER,
        RULER,
        "豫A12345     平堡西     2024-03-30-01.28.55.421628 临庄东     2024-03-30-02.58.51.421628 11  5   12604 普通车   ",
        "皖M0HCYB     西山东站   2000-01-01-00.00.00.000000 明湾西     2024-03-30-06.50.42.470113 4   2   2247       ",
        "合计: 2",
        "",
        HEADER,
        RULER,
        " 鲁B54540    河寨       2024-03-29-23.59.59.999999 南桥       2024-03-30-00.10.00.000000 1   2   1800  绿通车 ",
        "豫A12345     平堡西     2024-03-30-01.28.55.421628 临庄东     2024-03-30-02.58.51.421628 11  5   12604 普通车   ",
        "   ",
    ]
    rows = [("r/20240330/a.txt.gz", i + 1, s.encode("gbk")) for i, s in enumerate(lines)]
    rows.append(("r/20240330/a.txt.gz", len(lines) + 1, b"\xff\xfe bad"))
    return rows


@pytest.fixture()
def report_df(spark):
    return spark.createDataFrame(_report_rows(), "file_name string, line_no bigint, line binary")


def test_split_report_keeps_nine_field_records(report_df):
    split = split_report(report_df)
    assert split.columns == reports.REPORT_COLUMNS
    recs = split.records.orderBy("line_no").collect()
    assert [r.line_no for r in recs] == [4, 11]
    assert recs[0].VTNAME == "普通车" and recs[0].RKZ == "平堡西"
    rejected = {r.line_no: r.n_tokens for r in split.rejected.collect()}
    # blank lines: one empty token; line 10 has a leading space so 10 tokens; line 5 has no type name.
    assert rejected == {1: 1, 5: 8, 6: 2, 7: 1, 10: 10, 12: 0, 13: 2}
    total = split.records.count() + len(rejected) + 4
    assert total == report_df.count()


def test_typed_passages(report_df):
    p = reports.typed_passages(split_report(report_df).records).orderBy("line_no").collect()
    assert p[0].entry_time.isoformat() == "2024-03-30T01:28:55.421628"
    assert p[0].weight_kg == 12604 and p[0].axles == 5 and p[0].vehicle_class == 11


def test_times_parse_without_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10-02.30.00.000001",), ("2024-02-30-01.00.00.000000",), ("2024-03-10-02.30.00",)], "t string")
        got = [r[0] for r in df.select(reports._parse_time("t")).collect()]
        assert got[0].isoformat() == "2024-03-10T02:30:00.000001" and got[1] is None and got[2] is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_undecodable_bytes_become_replacement_chars(spark, report_df):
    from laneway.sources.reports import decode_lines
    last = decode_lines(report_df).where("line_no = 13").first().text
    assert "�" in last and last.endswith(" bad")


ORACLES = {
    "report_file_inventory": reports.REPORT_FILE_INVENTORY_SQL,
    "skip_leading_lines": reports.SKIP_LEADING_LINES_SQL,
    "drop_repeated_headers": reports.DROP_REPEATED_HEADERS_SQL,
}


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_line_jobs_match_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(reports, name)(spark, data_dir), duck(data_dir), ORACLES[name])


def test_report_jobs_on_data(spark, sf_small):
    kept = reports.report_records(spark, sf_small).count()
    rejected = reports.rejected_report_lines(spark, sf_small).count()
    lines = reports.report_lines(spark, sf_small).count()
    assert kept > 0 and kept + rejected < lines
    wh = reports.toll_report_to_warehouse(spark, sf_small)
    assert wh.columns == reports.REPORT_COLUMNS and wh.count() == kept
    mix = reports.vehicle_type_mix_by_station(spark, sf_small)
    entries = reports.type_count_entries(spark, sf_small)
    per_station = {r.exit_station: r.n for r in entries.groupBy("exit_station").agg(F.sum("passages").alias("n")).collect()}
    direct = reports.typed_toll_passages(spark, sf_small).where("exit_time is not null").groupBy("exit_station").count()
    assert per_station == {r.exit_station: r["count"] for r in direct.collect()}
    assert mix.count() == len(per_station)
    archive = reports.archive_report_text_bzip2(spark, sf_small)
    assert archive.count() == lines
    q = reports.approx_weight_quantiles(spark, sf_small).collect()
    assert all(r.p50_kg <= r.p90_kg for r in q)
    d = {r.column_name: r for r in reports.describe_toll_weights(spark, sf_small).collect()}
    assert set(d) == {"vehicle_class", "axles", "weight_kg"}
    assert reports.format_passage_times(spark, sf_small).where("exit_time_text is null").count() >= 0
    assert reports.trip_duration_by_station_pair(spark, sf_small).where("mean_duration_s < 0").count() == 0
    assert reports.station_daily_passages(spark, sf_small).count() > 0


def test_hourly_profile_adds_up_to_daily(spark, sf_small):
    hourly = reports.station_hourly_exit_profile(spark, sf_small).groupBy("exit_station").agg(F.sum("passages").alias("n"))
    daily = reports.station_daily_passages(spark, sf_small).groupBy("exit_station").agg(F.sum("passages").alias("n"))
    assert sorted(map(tuple, hourly.collect())) == sorted(map(tuple, daily.collect()))


def test_line_cuts_leave_the_lines_in_place(spark, sf_small):
    for job in (reports.skip_leading_lines, reports.drop_repeated_headers):
        plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
