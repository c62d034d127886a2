"""Table layout: partition counts, where rows sit, and keeping or cutting a reused table's lineage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneway.session import ensure_checkpoint_dir, scratch_dir, shared_root


def rebalance(df: DataFrame, n: int, shuffle: bool = True, keys: Sequence[str] | None = None) -> DataFrame:
    """Change the partition count: with a shuffle (optionally hash-partitioned by ``keys``) or, when
    only reducing, by merging neighbouring partitions without one."""
    if not shuffle:
        return df.coalesce(n)
    return df.repartition(n, *keys) if keys else df.repartition(n)


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per partition id; empty partitions are absent."""
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("rows"))


def balanced_partitions(df: DataFrame, key: str, n: int, frequent: float = 0.01) -> DataFrame:
    """Spread the rows over ``n`` partitions of even size although single values of ``key`` may hold a large share.

    The rows of a value stay together unless it has more than ``frequent`` of all rows; such values fill up the partitions that
    the others leave short. At most 20 / ``frequent`` values, and as many groups of rare ones, are counted in the driver. Rows are
    placed by their content, so a repeated task places them alike.
    """
    groups = int(20 / frequent)
    bucket = -1 - F.pmod(F.xxhash64(key), F.lit(groups))
    counts = df.groupBy(F.struct(F.col(key).alias("value")).alias("v")).agg(F.count(F.lit(1)).alias("rows"))
    total = df.count()
    known = counts.where(F.col("rows") * groups > total).select(F.xxhash64("v.value").alias("hash"), "v", "rows")
    single = known.orderBy(F.desc("rows"), "hash").collect()
    rest = counts.where(F.col("rows") * groups <= total).groupBy((-1 - F.pmod(F.xxhash64("v.value"), F.lit(groups))).alias("bucket")).agg(F.sum("rows").alias("rows")).collect()

    load = [0] * n
    placed: dict = {}
    units = [(r.rows, i) for i, r in enumerate(single) if r.rows <= frequent * total] + [(r.rows, r.bucket) for r in rest]
    for rows, unit in sorted(units, reverse=True):  # the largest first, each to the emptiest partition
        placed[unit] = load.index(min(load))
        load[placed[unit]] += rows
    room = [max(0.0, total / n - x) for x in load]
    ends = [sum(room[: k + 1]) / max(sum(room), 1e-9) for k in range(n)]

    share = F.pmod(F.xxhash64(*df.columns, F.lit(7)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    spread = F.least(F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end <= share)), F.lit(n - 1))
    spark = df.sparkSession
    units_of = spark.createDataFrame([(r.v.value, i, placed.get(i)) for i, r in enumerate(single)],
                                     f"`__value` {df.schema[key].dataType.simpleString()}, __unit int, __place int")
    rare = F.create_map(*(F.lit(x) for r in rest for x in (int(r.bucket), placed[r.bucket]))) if rest else F.lit(None).cast("map<int,int>")
    tagged = df.join(F.broadcast(units_of), F.col(key).eqNullSafe(F.col("__value")), "left")
    place = F.when(F.col("__unit").isNull(), rare[bucket.cast("int")]).otherwise(F.coalesce("__place", spread))
    return tagged.select(*df.columns, place.cast("int").alias("__place")).repartitionById(n, F.col("__place")).drop("__place")


def materialize(df: DataFrame, checkpoint: bool = False,
                level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Keep a reused table cached, or write it to the session's checkpoint folder to cut its lineage.

    The checkpoint is a reliable one in the shared folder named by ``spark.checkpoint.dir`` (set to a
    folder under the shared warehouse root only if the session names none), so it survives the loss
    of an executor.
    """
    if checkpoint:
        spark = df.sparkSession
        ensure_checkpoint_dir(spark, f"{shared_root(spark)}/laneway-checkpoints")
        return df.checkpoint(eager=True)
    return df.persist(level)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a frame as Parquet to the folder that all executors share, and read it back.

    Later steps neither recompute it nor depend on the executors that made it. The planner also knows the exact size of
    what it reads, which decides whether a join may broadcast it.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def compute_once(df: DataFrame, columns: dict) -> DataFrame:
    """Add costly derived columns so that each is evaluated once per row.

    Filters on derived columns are normally pushed below the projection that computes them, and the
    optimizer then pastes the defining expression into every predicate that uses it, so a decode or
    parse runs several times per row. Producing the columns through a one-element ``inline`` generator
    stops that: predicates on a generator's output stay above it, and the work below runs once.
    """
    names = list(columns)
    packed = F.array(F.struct(*[columns[n].alias(n) for n in names]))
    return df.select("*", F.inline(packed))
