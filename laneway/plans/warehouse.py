"""Jobs that write to the warehouse and to files: daily new users, partitioned visit counts, aligned
appends, CSV export, and small jobs over the station and comment dictionaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneway import tables
from laneway.functions.text import collapse_doubled_quotes
from laneway.functions.udf import at_least, code_point_length, register_sql_function
from laneway.plans import visits
from laneway.schemas import ROUTE_FREQ
from laneway.session import scratch_dir, unique_name
from laneway.sinks import files as file_sinks
from laneway.sinks import warehouse


def insert_daily_new_users(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Append the daily new-user counts by position into (first_day date, new_users bigint), created if absent."""
    name = table or unique_name("daily_new_users")
    warehouse.insert_select(visits.new_users_per_day(spark, data_dir), name, "first_day DATE, new_users BIGINT")
    return spark.table(name)


def partitioned_append_visits(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Append per-day, per-user visit counts to a table partitioned by day, created on first use."""
    name = table or unique_name("visits_by_day")
    warehouse.append_partitioned(visits.count_visits_by_day_user(spark, data_dir), name, ["day"])
    return spark.table(name).select("day", "user_id", "visits")


def reload_day_partitions(spark: SparkSession, data_dir: str, table: str, days: Sequence[str]) -> DataFrame:
    """Recompute the visit counts of the given days and overwrite only those day partitions of ``table``."""
    fresh = visits.count_visits_by_day_user(spark, data_dir, days)
    # insertInto matches by position: the partition column goes last, as in the table.
    warehouse.overwrite_partitions(fresh.select("user_id", "visits", "day"), table)
    return spark.table(table).select("day", "user_id", "visits")


ALIGNED_TARGET_DDL = ("id BIGINT, en_raw_name STRING, ex_raw_name STRING, remark STRING, "
                      "province_code STRING, trips BIGINT")


def append_with_missing_columns(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Append routes by column name to a table with an extra ``remark`` column, which stays null."""
    name = table or unique_name("route_remarks")
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE {name} ({ALIGNED_TARGET_DDL}) USING parquet")
    warehouse.append_aligned(tables.load(spark, data_dir, "route_freq"), name)
    return spark.table(name)


def export_routes_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Overwrite a folder with header-less CSV of the route table; returns the folder read back as text."""
    path = target or scratch_dir(spark, "routes-csv")
    file_sinks.write_csv(tables.load(spark, data_dir, "route_freq"), path, mode="overwrite")
    schema = ", ".join(f"{f.name} string" for f in ROUTE_FREQ.fields)
    return (spark.read.schema(schema).option("header", False)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("multiLine", True).option("lineSep", "\n").option("escape", "\"")
            .option("emptyValue", "").option("nullValue", "\0").csv(path))


def unescape_comment_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column comments with every pair of consecutive double quotes collapsed to one."""
    c = tables.load(spark, data_dir, "column_comments")
    return c.select("table_name", "column_name", collapse_doubled_quotes("comments").alias("comments"))


def station_name_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct station aliases with the length of the raw name in code points."""
    s = tables.load(spark, data_dir, "toll_stations").distinct()
    return s.withColumn("raw_length", F.length("raw_name"))


def apply_scalar_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers two vectorised scalar functions for SQL and applies them to the route table:
    ``str_len`` (code points of a name) and ``is_busy`` (trips at least a threshold)."""
    register_sql_function(spark, "str_len", code_point_length, "int")
    register_sql_function(spark, "is_busy", at_least(100), "boolean")
    tables.load(spark, data_dir, "route_freq").createOrReplaceTempView("route_freq_for_functions")
    return spark.sql("""
        SELECT id, en_raw_name, str_len(en_raw_name) AS en_name_length,
               ex_raw_name, str_len(ex_raw_name) AS ex_name_length, trips, is_busy(trips) AS is_busy
        FROM route_freq_for_functions""")


# Expected results as SQL (DuckDB dialect, tables as views).

UNESCAPE_COMMENT_QUOTES_SQL = """
SELECT table_name, column_name, replace(comments, '""', '"') AS comments FROM column_comments
"""

STATION_NAME_LENGTHS_SQL = """
SELECT DISTINCT raw_name, province_code, station_name, CAST(length(raw_name) AS INT) AS raw_length FROM toll_stations
"""

INSERT_DAILY_NEW_USERS_SQL = visits.NEW_USERS_PER_DAY_SQL
PARTITIONED_APPEND_VISITS_SQL = visits.VISITS_BY_DAY_USER_SQL

APPEND_WITH_MISSING_COLUMNS_SQL = """
SELECT id, en_raw_name, ex_raw_name, CAST(NULL AS VARCHAR) AS remark, province_code, trips FROM route_freq
"""

EXPORT_ROUTES_CSV_SQL = """
SELECT CAST(id AS VARCHAR) AS id, en_raw_name, ex_raw_name, province_code, CAST(trips AS VARCHAR) AS trips
FROM route_freq
"""
