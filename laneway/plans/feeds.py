"""Jobs that load files delivered by other systems: place lists and gzipped exit reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneway.schemas import SERVICE_AREAS, STATION_LOCATIONS
from laneway.operators.layout import compute_once
from laneway.session import enable_legacy_charsets, unique_name
from laneway.sinks.warehouse import append_table, table_exists
from laneway.sources.files import file_inventory, scan_json, scan_named_csv, scan_whole_files, table_from_header_text
from laneway.sources.reports import path_below, report_head, scan_report_files, split_report


def load_place_feeds(spark: SparkSession, station_files: str, area_files: str, table: str | None = None) -> DataFrame:
    """Load station positions (CSV with headers) and service areas (JSON lines) into one table of places.

    Nothing is merged: a station listed under two ids gives two rows.
    """
    stations = scan_named_csv(spark, station_files, STATION_LOCATIONS.names)
    areas = scan_json(spark, area_files, SERVICE_AREAS)
    position = [F.col(c).try_cast("double").alias(c) for c in ("lng", "lat")]
    places = stations.select(F.lit("station").alias("kind"), "id", F.col("station").alias("name"), F.col("province").alias("province_code"), *position)
    places = places.union(areas.select(F.lit("service_area"), F.col("id").cast("string"), "name", "province_code", *position))
    name = table or unique_name("places")
    append_table(places, name)
    return spark.table(name)


def load_report_folder(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Load the gzipped exit reports at any depth below ``folder`` into a warehouse table, each file once.

    ``table`` gets the records, with their file's path below the folder; ``<table>_rejected`` gets the other lines and
    ``<table>_files`` the files that are done. Later runs load only files that are not done. A run that broke
    off can be repeated: a file whose records or rejected lines are already there adds none again.
    """
    name = table or unique_name("toll_report_files")
    done, rejected = f"{name}_files", f"{name}_rejected"
    files = file_inventory(spark, folder).select("path")
    pending = [r.path for r in (files.join(spark.table(done), "path", "left_anti") if table_exists(spark, done) else files).orderBy("path").collect()]
    if pending:
        lines = scan_report_files(spark, folder, pending)
        split = split_report(lines, head=report_head(spark, folder, pending))
        for target, rows in ((name, split.records.select("file_name", *split.columns)),
                             (rejected, split.rejected.select("file_name", F.col("text").alias("line_text"), F.col("n_tokens").cast("int")))):
            if table_exists(spark, target):
                rows = rows.join(spark.table(target).select("file_name").distinct(), "file_name", "left_anti")
            append_table(rows, target)
        append_table(spark.createDataFrame([(path,) for path in pending], "path string"), done)
    return spark.table(name)


def check_report_completeness(spark: SparkSession, folder: str, charset: str = "GBK") -> DataFrame:
    """Compare the row count in the footer of each report below ``folder`` with its lines, to find reports that arrived incomplete.

    A footer is a last line such as ``(1200 行)``. Lines are those before it. Without a footer, the declared number and the verdict are null.
    """
    enable_legacy_charsets(spark)
    files = compute_once(scan_whole_files(spark, folder, recursive=True), {"text": F.decode(F.col("content").cast("binary"), charset)})
    ended = F.when(F.col("text").endswith("\n"), F.expr("substring(text, 1, char_length(text) - 1)")).otherwise(F.col("text"))
    breaks = F.char_length("body") - F.char_length(F.replace("body", F.lit("\n"), F.lit("")))
    lines = F.when(F.col("text") == "", 0).otherwise(breaks + 1)
    footer = F.regexp_extract(F.substring_index("body", "\n", -1), r"\A\(([0-9]+) 行\)\z", 1)
    read = files.withColumn("body", ended).select(
        path_below(spark, folder, "path").alias("file_name"), lines.cast("long").alias("lines"), F.nullif(footer, F.lit("")).try_cast("long").alias("declared_lines"))
    n_lines = F.col("lines") - F.col("declared_lines").isNotNull().cast("long")
    return read.select("file_name", n_lines.alias("n_lines"), "declared_lines", (n_lines == F.col("declared_lines")).alias("complete"))


def load_alias_exports(spark: SparkSession, exports: str) -> DataFrame:
    """Station aliases from text exports whose first line names the columns; the line may be repeated anywhere."""
    return table_from_header_text(spark, exports)
