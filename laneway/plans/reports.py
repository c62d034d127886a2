"""Jobs over the toll exit reports: loading records, typed passages and per-station statistics.

The reports arrive as ``toll_report_lines`` (file name, 1-based line number, raw GBK bytes of the line).
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laneway import tables
from laneway.functions.collections import add_maps
from laneway.functions.udf import apply_function, subtract_counts
from laneway.operators import aggregate
from laneway.operators.layout import staged
from laneway.session import scratch_dir, unique_name
from laneway.sinks import files as file_sinks
from laneway.sinks import warehouse
from laneway.sources.reports import decode_lines, split_report

REPORT_COLUMNS = ["CP", "RKZ", "RKSJ", "CKZ", "CKSJ", "CX", "ZS", "ZZ", "VTNAME"]
TIME_PATTERN = "yyyy-MM-dd-HH.mm.ss.SSSSSS"
UNKNOWN_TIME = "2000-01-01-00.00.00.000000"  # written by the toll system when the entry time is unknown


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "toll_report_lines")


def report_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept 9-field records with their file name and line number."""
    return split_report(report_lines(spark, data_dir)).records


def toll_report_to_warehouse(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Load the report records as string columns named by the header into a warehouse table (append)."""
    split = split_report(report_lines(spark, data_dir))
    name = table or unique_name("toll_report")
    warehouse.append_table(split.records.select(*split.columns), name)
    return spark.table(name)


def rejected_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the loader rejects for having other than nine fields, with their token count."""
    rej = split_report(report_lines(spark, data_dir)).rejected
    return rej.select("file_name", "line_no", F.col("text").alias("line_text"), F.col("n_tokens").cast("int"))


_TIME_REGEX = r"^\d{4}-\d{2}-\d{2}-\d{2}\.\d{2}\.\d{2}\.\d{6}$"


def _parse_time(c):
    """``yyyy-MM-dd-HH.mm.ss.SSSSSS`` text to a timestamp without time zone (null when it does not
    parse). Parsing never goes through the session time zone, so wall-clock times in a daylight-saving
    gap stay as written. One regular expression checks the shape; the ISO text is cut from fixed
    positions and cast, which also rejects impossible dates and times."""
    t = F.col(c)
    iso = F.concat(F.substring(t, 1, 10), F.lit(" "), F.substring(t, 12, 2), F.lit(":"), F.substring(t, 15, 2),
                   F.lit(":"), F.substring(t, 18, 2), F.lit("."), F.substring(t, 21, 6))
    return F.when(t.rlike(_TIME_REGEX), iso.try_cast("timestamp_ntz"))


def typed_passages(records: DataFrame) -> DataFrame:
    """Report records as typed passages: parsed times (unknown entry time as null) and integers."""
    return records.select(
        "file_name", "line_no",
        F.col("CP").alias("plate"),
        F.col("RKZ").alias("entry_station"),
        F.when(F.col("RKSJ") != UNKNOWN_TIME, _parse_time("RKSJ")).alias("entry_time"),
        F.col("CKZ").alias("exit_station"),
        _parse_time("CKSJ").alias("exit_time"),
        F.col("CX").try_cast("int").alias("vehicle_class"),
        F.col("ZS").try_cast("int").alias("axles"),
        F.col("ZZ").try_cast("int").alias("weight_kg"),
        F.col("VTNAME").alias("vehicle_type"),
    )


def typed_toll_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_passages(report_records(spark, data_dir))


def format_passage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passage times as 'yyyy-MM-dd HH:mm:ss' text (fractions dropped)."""
    p = typed_toll_passages(spark, data_dir)
    return p.select("file_name", "line_no",
                    F.substring(F.col("entry_time").cast("string"), 1, 19).alias("entry_time_text"),
                    F.substring(F.col("exit_time").cast("string"), 1, 19).alias("exit_time_text"))


def describe_toll_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of vehicle class, axles and weight."""
    return aggregate.describe_columns(typed_toll_passages(spark, data_dir),
                                      ["vehicle_class", "axles", "weight_kg"])


def station_daily_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages and mean weight per exit station and exit date."""
    p = typed_toll_passages(spark, data_dir).where(F.col("exit_time").isNotNull())
    return (p.groupBy("exit_station", F.to_date("exit_time").alias("exit_date"))
            .agg(F.count(F.lit(1)).alias("passages"), F.avg("weight_kg").alias("mean_weight_kg")))


def trip_duration_by_station_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean and maximum duration in seconds per (entry station, exit station)."""
    p = typed_toll_passages(spark, data_dir).where(
        F.col("entry_time").isNotNull() & F.col("exit_time").isNotNull()
        & (F.col("exit_time") >= F.col("entry_time")))
    dur = F.timestamp_diff("MICROSECOND", F.col("entry_time"), F.col("exit_time")) / F.lit(1e6)
    return (p.groupBy("entry_station", "exit_station")
            .agg(F.count(F.lit(1)).alias("trips"), F.avg(dur).alias("mean_duration_s"),
                 F.max(dur).alias("max_duration_s")))


def half_month_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exit station, a map of passages by vehicle type for days 1-15 of a month and one for day 16 on.

    The per-(station, half, type) counts are combined map-side; each collected map holds one entry per
    vehicle type, a small fixed vocabulary.
    """
    p = typed_toll_passages(spark, data_dir).where(F.col("exit_time").isNotNull())
    half = F.when(F.dayofmonth("exit_time") <= 15, 1).otherwise(2)
    counts = p.groupBy("exit_station", half.alias("half"), "vehicle_type").agg(
        F.count(F.lit(1)).alias("n"))
    def half_map(h):
        # collect_list skips the nulls of the other half
        return F.map_from_entries(F.collect_list(F.when(F.col("half") == h, F.struct("vehicle_type", "n"))))

    return counts.groupBy("exit_station").agg(half_map(1).alias("first_half"), half_map(2).alias("second_half"))


def vehicle_type_mix_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exit station, passages by vehicle type over both halves of the month."""
    return half_month_type_counts(spark, data_dir).select("exit_station", add_maps("first_half", "second_half").alias("type_counts"))


def vehicle_type_shift_by_station(spark: SparkSession, data_dir: str,
                                  combine: Callable[[pd.Series, pd.Series], pd.Series] = subtract_counts) -> DataFrame:
    """Per exit station, how its passages by vehicle type changed from the first to the second half of the month.

    ``combine`` gets the maps of the second and the first half and returns one map for each station.
    """
    halves = half_month_type_counts(spark, data_dir)
    return apply_function(halves, combine, ["second_half", "first_half"], "type_shift", "map<string,bigint>").select("exit_station", "type_shift")


def type_count_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station type-count maps as (station, vehicle type, passages) rows."""
    m = vehicle_type_mix_by_station(spark, data_dir)
    return m.select("exit_station", F.explode("type_counts").alias("vehicle_type", "passages"))


def station_hourly_exit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages per exit station and hour of day (0-23) over all report days, for staffing by hour."""
    p = typed_toll_passages(spark, data_dir).where(F.col("exit_time").isNotNull())
    return (p.groupBy("exit_station", F.hour("exit_time").alias("exit_hour"))
            .agg(F.count(F.lit(1)).alias("passages"), F.countDistinct(F.to_date("exit_time")).alias("days")))


def approx_weight_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of weight per vehicle class (rank error about n/accuracy)."""
    p = typed_toll_passages(spark, data_dir).where(
        F.col("vehicle_class").isNotNull() & F.col("weight_kg").isNotNull())
    q = F.percentile_approx("weight_kg", [0.5, 0.9], accuracy)
    return (p.groupBy("vehicle_class").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("vehicle_class", "n", F.col("q")[0].alias("p50_kg"), F.col("q")[1].alias("p90_kg")))


def report_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, bytes (line ends excluded) and blank lines per report file."""
    lines = report_lines(spark, data_dir)
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.octet_length("line")).cast("bigint").alias("n_bytes"),
        F.count(F.when(F.octet_length("line") == 0, 1)).alias("n_blank"))


def first_lines(lines: DataFrame, n: int) -> DataFrame:
    """The first n lines of each file by line number.

    The filter on ``row_number`` plans as a ``WindowGroupLimit``: every task keeps at most n lines per
    file before the shuffle, so a large file is never gathered into one task.
    """
    w = Window.partitionBy("file_name").orderBy("line_no")
    return lines.withColumn("__pos", F.row_number().over(w)).where(F.col("__pos") <= n).drop("__pos")


def skip_leading_lines(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Drop the first n lines of each report file by position; later equal lines stay.

    The cuts, one row per file, are measured before the join, so the planner can broadcast them and leave the lines in place.
    """
    lines = report_lines(spark, data_dir)
    cut = staged(first_lines(lines.select("file_name", "line_no"), n).groupBy("file_name").agg(F.max("line_no").alias("__cut")), "line-cuts")
    return (lines.join(cut, "file_name", "left")
            .where(F.col("__cut").isNull() | (F.col("line_no") > F.col("__cut")))
            .select("file_name", "line_no", "line"))


def drop_repeated_headers(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Drop every line equal to one of the first n lines of its file, wherever it occurs.

    Those lines, at most n per file, are measured before the join, as in ``skip_leading_lines``.
    """
    lines = report_lines(spark, data_dir)
    header_set = staged(first_lines(lines, n).select("file_name", "line").distinct(), "header-lines")
    return lines.join(header_set, ["file_name", "line"], "left_anti").select("file_name", "line_no", "line")


def archive_report_text_bzip2(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Decode every report line and archive it as bzip2-compressed UTF-8 text; returns the archive read back."""
    decoded = decode_lines(report_lines(spark, data_dir)).select(F.col("text").alias("value"))
    path = target or scratch_dir(spark, "report-archive")
    file_sinks.write_text(decoded, path, compression="bzip2", mode="errorifexists")
    return spark.read.option("lineSep", "\n").text(path)


# Expected results of the byte-level line jobs as SQL (DuckDB dialect, tables as views).

REPORT_FILE_INVENTORY_SQL = """
SELECT file_name, COUNT(*) AS n_lines, CAST(SUM(octet_length(line)) AS BIGINT) AS n_bytes,
       COUNT(*) FILTER (WHERE octet_length(line) = 0) AS n_blank
FROM toll_report_lines GROUP BY file_name
"""

SKIP_LEADING_LINES_SQL = """
SELECT file_name, line_no, line FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS pos FROM toll_report_lines)
WHERE pos > 3
"""

DROP_REPEATED_HEADERS_SQL = """
WITH h AS (SELECT DISTINCT file_name, line FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS pos FROM toll_report_lines) WHERE pos <= 3)
SELECT l.file_name, l.line_no, l.line FROM toll_report_lines l
WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.file_name = l.file_name AND h.line = l.line)
"""


def passages_with_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages with a known exit time and the day of it."""
    return typed_toll_passages(spark, data_dir).where(F.col("exit_time").isNotNull()).select(
        "file_name", "line_no", "plate", "entry_station", "exit_station", "vehicle_type", F.to_date("exit_time").alias("exit_day"))


def append_passages_by_day(spark: SparkSession, data_dir: str, table: str, after: str = "2024-03-15") -> DataFrame:
    """Append the passages that left after a day to a table partitioned by exit_day, and return the whole table."""
    warehouse.append_to_partitions(passages_with_day(spark, data_dir).where(F.col("exit_day") > F.lit(after).cast("date")), table)
    return spark.table(table)


def peak_vehicles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles on the network in each clock hour, and the most at the same moment.

    A passage counts from its entry until before its exit; records equal in all fields are one passage. Entries and exits are
    netted per moment and run up within each minute, then minutes within the hour, so that no task holds more than a minute.
    """
    once = report_records(spark, data_dir).dropDuplicates(REPORT_COLUMNS)
    trips = typed_passages(once).where("exit_time > entry_time").select("entry_time", "exit_time")
    last = F.date_trunc("hour", F.expr("exit_time - INTERVAL 1 MICROSECOND"))
    hours = F.sequence(F.date_trunc("hour", "entry_time").cast("timestamp_ntz"), last.cast("timestamp_ntz"), F.expr("INTERVAL 1 HOUR"))
    touched = trips.select("entry_time", F.explode(hours).alias("hour_start")).groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("passages"), F.count_if(F.col("entry_time") < F.col("hour_start")).alias("carried"))

    # A vehicle that leaves at the very start of an hour is not carried into it, so its exit changes nothing there.
    entries = trips.select(F.col("entry_time").alias("at"), F.lit(1).alias("change"))
    exits = trips.where(F.col("exit_time") != F.date_trunc("hour", "exit_time")).select("exit_time", F.lit(-1))
    moments = entries.union(exits).groupBy("at").agg(F.sum("change").alias("change")).withColumn("minute", F.date_trunc("minute", "at"))
    run = F.sum("change").over(Window.partitionBy("minute").orderBy("at"))
    minutes = moments.withColumn("run", run).groupBy("minute").agg(F.sum("change").alias("change"), F.max("run").alias("top")) \
        .withColumn("hour_start", F.date_trunc("hour", "minute").cast("timestamp_ntz"))
    earlier = Window.partitionBy("hour_start").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    tops = minutes.withColumn("top", F.col("top") + F.coalesce(F.sum("change").over(earlier), F.lit(0))).groupBy("hour_start").agg(F.max("top").alias("top"))
    peak = F.col("carried") + F.greatest(F.lit(0), F.col("top"))
    return touched.join(tops, "hour_start", "left").select("hour_start", "passages", peak.alias("peak"))
