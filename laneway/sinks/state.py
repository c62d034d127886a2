"""Current-state tables maintained by upsert: the latest version per key wins, deleted keys leave the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneway.operators.changes import latest_per_key
from laneway.operators.layout import materialize
from laneway.sinks.warehouse import overwrite_partitions, table_exists


def upsert_latest(candidates: DataFrame, table: str, keys: Sequence[str], order: Sequence[str],
                  deleted_col: str = "deleted", buckets: int = 16) -> DataFrame:
    """Merge candidate versions into ``table`` and return it.

    The table is partitioned by a hash of the keys, and only partitions in which a key changes are written again.
    ``<table>_deleted`` keeps the last version of deleted keys, so that an older version that arrives late does not bring
    one back. It is written first: after a run that broke off between the two, a repeated run gives the right
    state. Running again over the same candidates writes nothing. ``buckets`` must stay the same for a table; large ones need more.
    """
    spark = candidates.sparkSession
    gone = f"{table}_deleted"
    fields = [c for c in candidates.columns if c != deleted_col]
    bucket = F.pmod(F.hash(*keys), F.lit(buckets)).alias("bucket")
    for name in (table, gone):
        if not table_exists(spark, name):
            candidates.limit(0).select(*fields, bucket).write.format("parquet").partitionBy("bucket").saveAsTable(name)

    new = candidates.select(*fields, bucket, deleted_col, F.lit(0).alias("__stored"))
    versions = new
    for name, deleted in ((table, False), (gone, True)):
        versions = versions.unionByName(spark.table(name).withColumns({deleted_col: F.lit(deleted), "__stored": F.lit(1)}))
    # Of equal versions the stored one wins, the deletion among these, so only real changes count as new.
    latest = latest_per_key(versions.select("bucket", *keys, *order, deleted_col, "__stored"), ["bucket", *keys], [*order, "__stored", deleted_col])
    both = spark.table(table).join(spark.table(gone), list(keys), "left_semi").select("bucket")  # left by a run that broke off
    touched = [r.bucket for r in latest.where("__stored = 0").select("bucket").union(both).distinct().collect()]
    if touched:
        merged = materialize(latest_per_key(versions.where(F.col("bucket").isin(touched)), ["bucket", *keys], [*order, "__stored", deleted_col]), checkpoint=True)
        for name, rows in ((gone, merged.where(deleted_col)), (table, merged.where(~F.col(deleted_col)))):
            overwrite_partitions(rows.select(*fields, "bucket"), name)
            left = {r.bucket for r in rows.select("bucket").distinct().collect()}
            if empty := sorted(set(touched) - left):
                spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(f'PARTITION (bucket = {b})' for b in empty)}")
    return spark.table(table).drop("bucket")
