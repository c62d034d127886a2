"""Jobs over the visit message log: new and active users per day, visit counts, tokens and id pairs.

A visit message carries user ids as space-separated digit strings in ``value``; (topic, kafka_partition,
msg_offset) identifies a message and re-read copies of a message must count once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laneway import tables
from laneway.functions.text import count_char, space_tokens, user_ids
from laneway.functions.udf import map_batches
from laneway.operators import aggregate, window
from laneway.operators.layout import balanced_partitions
from laneway.session import scratch_dir

MESSAGE_KEY = ["topic", "kafka_partition", "msg_offset"]
#: Visits (a user id in a message) that one task groups into sessions.
VISITS_PER_TASK = 250_000


def visit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "visit_messages")


def day_user_ids(visits: DataFrame, keep_message_key: bool = False) -> DataFrame:
    """One row per (message, id carried): the calendar day of msg_ts and the user id."""
    cols = [F.to_date("msg_ts").alias("day"), F.explode(user_ids("value")).alias("user_id")]
    if keep_message_key:
        cols = MESSAGE_KEY + cols
    return visits.select(*cols)


def day_user_messages(visits: DataFrame) -> DataFrame:
    """Distinct (message, user id) rows with the message day: copies and repeated ids within a message once.

    The shuffle is keyed by the message key, which spreads evenly even when one user dominates the log.
    """
    return day_user_ids(visits, keep_message_key=True).dropDuplicates(MESSAGE_KEY + ["user_id"])


def partition_sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number, rows and distinct values of one partition, whose rows are sorted by ``value``."""
    number, rows, values, last = None, 0, 0, pd.Series([], dtype=object)
    for batch in batches:
        if len(batch):
            number, rows = batch["partition_index"].iloc[0], rows + len(batch)
            value = pd.concat([last, batch["value"]], ignore_index=True)
            before = value.shift(1)
            new = ~((value == before) | (value.isna() & before.isna()))
            values += int(new.iloc[len(last):].sum()) + (0 if len(last) or new.iloc[0] else 1)
            last = value.tail(1)
    if number is not None:
        yield pd.DataFrame({"partition": [number], "n_rows": [rows], "n_values": [values]})


def balance_visit_partitions(spark: SparkSession, data_dir: str, n: int = 16, path: str | None = None) -> DataFrame:
    """Write the visit log in ``n`` even partitions, and compare their sizes with a layout by value.

    By value, the partition with the most frequent user holds far more rows than others; the balanced layout spreads
    the rows of such users.
    """
    log = visit_log(spark, data_dir)
    balanced = balanced_partitions(log, "value", n)
    balanced.write.parquet(path or scratch_dir(spark, "balanced-visits"))
    sizes = None
    for layout, rows in (("by_value", log.repartition(n, "value")), ("balanced", balanced)):
        counted = map_batches(rows.select("value").sortWithinPartitions("value"), partition_sizes, "partition int, n_rows bigint, n_values bigint", with_partition_index=True)
        every = spark.range(n).select(F.lit(layout).alias("layout"), F.col("id").cast("int").alias("partition")).join(counted, "partition", "left") \
            .select("layout", "partition", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.coalesce("n_values", F.lit(0)).alias("n_values"))
        sizes = every if sizes is None else sizes.unionByName(every)
    return sizes


def replay_start_offsets(spark: SparkSession, data_dir: str, since: str = "2024-03-20 00:00:00") -> DataFrame:
    """The offset in each topic partition from which a replay misses nothing since a time, and how many messages follow.

    -1 means that there is nothing to replay, as in Kafka's starting offsets; see ``streaming.sources.offsets_by_partition``.
    """
    log = visit_log(spark, data_dir).groupBy(*MESSAGE_KEY).agg(F.max("msg_ts").alias("msg_ts"))
    recent = F.when(F.col("msg_ts") >= F.lit(since).cast("timestamp_ntz"), F.col("msg_offset"))
    starts = log.groupBy("topic", "kafka_partition").agg(F.coalesce(F.min(recent), F.lit(-1)).alias("start_offset"))
    after = (F.col("start_offset") >= 0) & (F.col("msg_offset") >= F.col("start_offset"))
    return log.join(F.broadcast(starts), ["topic", "kafka_partition"]).groupBy("topic", "kafka_partition", "start_offset").agg(
        F.count_if(after).alias("messages"))  # one row per topic partition is small


def visit_sessions(spark: SparkSession, data_dir: str, minutes: int = 30) -> DataFrame:
    """The visits of each user in sessions that end after more than ``minutes`` without a message.

    Messages are grouped within each user and hour first. What is left of a user, a few parts for each hour, is then joined across
    hours, so a user with a large share of all messages doesn't fill one task. The number of tasks grows with the log, so that the
    memory of each does not.
    """
    log = visit_log(spark, data_dir)
    visits = log.agg(F.sum(F.size(user_ids("value")).cast("long"))).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, visits // VISITS_PER_TASK + 1)
    ids = log.select(*MESSAGE_KEY, "msg_ts", F.explode(user_ids("value")).alias("user_id")).repartition(
        tasks, *MESSAGE_KEY, "user_id").dropDuplicates([*MESSAGE_KEY, "user_id"])
    gap = F.expr(f"INTERVAL {int(minutes)} MINUTES")

    def numbered(rows: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(start, end)
        opens = F.coalesce(F.col(start) > F.lag(end).over(order) + gap, F.lit(True))
        return rows.withColumn("__opens", opens.cast("int")).withColumn("__session", F.sum("__opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))

    hours = ids.select("user_id", "msg_ts", F.date_trunc("hour", "msg_ts").alias("__hour")).repartition(tasks, "user_id", "__hour")
    parts = numbered(hours, ["user_id", "__hour"], "msg_ts", "msg_ts").groupBy("user_id", "__hour", "__session").agg(
        F.min("msg_ts").alias("first"), F.max("msg_ts").alias("last"), F.count(F.lit(1)).alias("n")).drop("__session")
    return numbered(parts.repartition(tasks, "user_id"), ["user_id"], "first", "last").groupBy("user_id", "__session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("messages")).drop("__session")


def new_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users counted on the calendar day they first appear in the visit log."""
    return aggregate.new_users_per_day(day_user_ids(visit_log(spark, data_dir)), "user_id", "day")


def count_visits_by_day_user(spark: SparkSession, data_dir: str, days: Sequence[str] | None = None) -> DataFrame:
    """Distinct messages per (day, user id), of all days or the given ones.

    Days are chosen by ranges of ``msg_ts``, so the log is filtered where it is read.
    """
    log = visit_log(spark, data_dir)
    if days is not None:
        log = log.where(reduce(or_, (
            (F.col("msg_ts") >= F.lit(day).cast("timestamp_ntz"))
            & (F.col("msg_ts") < F.date_add(F.lit(day).cast("date"), 1).cast("timestamp_ntz")) for day in days), F.lit(False)))
    return day_user_messages(log).groupBy("day", "user_id").agg(F.count(F.lit(1)).alias("visits"))


def distinct_day_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct (day, user id) pairs of the visit log."""
    return day_user_ids(visit_log(spark, data_dir)).select("day", "user_id").distinct()


def daily_active_and_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: distinct active users, users first seen that day and distinct users seen so far."""
    pairs = day_user_ids(visit_log(spark, data_dir)).select("day", "user_id").distinct()
    active = pairs.groupBy("day").agg(F.count(F.lit(1)).alias("active_users"))
    new = aggregate.new_users_per_day(pairs, "user_id", "day").withColumnRenamed("first_day", "day")
    # One row per calendar day remains, so the running sum over days is a small single-partition window.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (active.join(new, "day", "left")
            .select("day", "active_users",
                    F.coalesce("new_users", F.lit(0)).alias("new_users"))
            .withColumn("cumulative_users", F.sum("new_users").over(running)))


def new_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the users first seen on each day, how many are seen again each number of days later.

    The days of a user form one array with at most one entry for each calendar day of the log; it is collected
    within each task before the only shuffle of user ids.
    """
    users = day_user_ids(visit_log(spark, data_dir)).groupBy("user_id").agg(
        F.min("day").alias("first_day"), F.collect_set("day").alias("days"))
    seen = users.select("first_day", F.explode("days").alias("day"))
    counts = seen.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(
        F.count(F.lit(1)).alias("users"))
    all_users = F.max("users").over(Window.partitionBy("first_day"))  # all are seen on day 0
    return counts.select("first_day", "days_later", "users", (F.col("users") / all_users).alias("retained_share"))


def approx_daily_unique_users(spark: SparkSession, data_dir: str, rsd: float = 0.01,
                              exact_below: int = 200) -> DataFrame:
    """Distinct users per day estimated with HyperLogLog++; days with few users are counted exactly.

    The sketch is combined map-side, so only one small sketch per day and task is shuffled. Days whose
    estimate is at most ``exact_below`` are recounted exactly over their own rows only.
    """
    ids = day_user_ids(visit_log(spark, data_dir))
    approx = ids.groupBy("day").agg(F.approx_count_distinct("user_id", rsd).alias("estimate"))
    small_days = approx.where(F.col("estimate") <= exact_below).select("day")
    # small_days holds at most one row per calendar day, so broadcasting it is bounded by the date range.
    exact = (ids.join(F.broadcast(small_days), "day").select("day", "user_id").distinct()
             .groupBy("day").agg(F.count(F.lit(1)).alias("exact")))
    return (approx.join(exact, "day", "left")
            .select("day", F.coalesce("exact", "estimate").cast("bigint").alias("approx_users")))


def visit_tokens(visits: DataFrame) -> DataFrame:
    """Tokens of each message, copies once: single-space split, trailing empty pieces removed."""
    return (visits.dropDuplicates(MESSAGE_KEY)
            .select(F.explode(space_tokens("value")).alias("token")))


def visit_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every token over all visit messages (case-sensitive; empty token included)."""
    return aggregate.word_count(visit_tokens(visit_log(spark, data_dir)), "token")


def adjacent_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered neighbouring id pairs within each message, counted over all messages."""
    msgs = visit_log(spark, data_dir).dropDuplicates(MESSAGE_KEY)
    return aggregate.adjacent_pair_count(msgs.select(user_ids("value").alias("ids")), "ids")


def lucky_user_ids(spark: SparkSession, data_dir: str, digit: str = "8", at_least: int = 3) -> DataFrame:
    """User ids containing ``digit`` at least ``at_least`` times, with their distinct message counts."""
    msgs = day_user_messages(visit_log(spark, data_dir))
    return (msgs.where(count_char("user_id", digit) >= at_least)
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("messages")))


def visit_day_frame_extrema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over distinct visit days, descending: max and min day of each day and the next two."""
    days = visit_log(spark, data_dir).select(F.to_date("msg_ts").alias("day")).distinct()
    return window.frame_extrema(days, "day", following=2).select(
        "day", F.col("frame_max"), F.col("frame_min"))


def late_visit_messages(spark: SparkSession, data_dir: str, block: int = 100_000) -> DataFrame:
    """Messages produced earlier (by msg_ts) than some message at a lower offset of the same partition.

    The running maximum of msg_ts along offsets is computed in blocks of ``block`` offsets: the maximum
    of each block, a prefix maximum over the (few) block rows of a partition, and a window within each
    block. No topic partition is ever gathered into one task. Copies of a message count once.
    """
    msgs = visit_log(spark, data_dir).select(*MESSAGE_KEY, "msg_ts").dropDuplicates(MESSAGE_KEY) \
        .withColumn("__blk", F.floor(F.col("msg_offset") / block))
    part = ["topic", "kafka_partition"]
    blocks = msgs.groupBy(*part, "__blk").agg(F.max("msg_ts").alias("__bmax"))
    before_blocks = Window.partitionBy(*part).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    prior_blocks = blocks.withColumn("__pmax", F.max("__bmax").over(before_blocks)).drop("__bmax")
    within = Window.partitionBy(*part, "__blk").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.greatest(F.col("__pmax"), F.max("msg_ts").over(within))
    out = msgs.join(prior_blocks, [*part, "__blk"], "left").withColumn("prior_max_ts", prior)
    return (out.where(F.col("msg_ts") < F.col("prior_max_ts"))
            .select(*MESSAGE_KEY, "msg_ts", "prior_max_ts",
                    (F.timestamp_diff("MICROSECOND", F.col("msg_ts"), F.col("prior_max_ts")) / F.lit(1e6))
                    .alias("lateness_s")))


# Expected results of the visit jobs as SQL (DuckDB dialect, tables as views).

_IDS_SQL = """
    SELECT topic, kafka_partition, msg_offset, msg_ts, CAST(msg_ts AS DATE) AS day,
           unnest(list_filter(string_split(value, ' '), lambda x: x <> '')) AS user_id
    FROM visit_messages
"""

NEW_USERS_PER_DAY_SQL = f"""
SELECT first_day, COUNT(*) AS new_users
FROM (SELECT user_id, MIN(day) AS first_day FROM ({_IDS_SQL}) GROUP BY user_id)
GROUP BY first_day
"""

VISITS_BY_DAY_USER_SQL = f"""
SELECT day, user_id, COUNT(DISTINCT (topic, kafka_partition, msg_offset)) AS visits
FROM ({_IDS_SQL}) GROUP BY day, user_id
"""

NEW_USER_RETENTION_SQL = f"""
WITH ids AS (SELECT DISTINCT day, user_id FROM ({_IDS_SQL})),
firsts AS (SELECT user_id, MIN(day) AS first_day FROM ids GROUP BY user_id),
sizes AS (SELECT first_day, COUNT(*) AS n FROM firsts GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INT) AS days_later, COUNT(*) AS users, COUNT(*) / any_value(n) AS retained_share
FROM ids JOIN firsts USING (user_id) JOIN sizes USING (first_day) GROUP BY first_day, day
"""

DISTINCT_DAY_USERS_SQL = f"SELECT DISTINCT day, user_id FROM ({_IDS_SQL})"

DAILY_ACTIVE_AND_NEW_USERS_SQL = f"""
WITH ids AS ({_IDS_SQL}),
firsts AS (SELECT user_id, MIN(day) AS first_day FROM ids GROUP BY user_id),
active AS (SELECT day, COUNT(DISTINCT user_id) AS active_users FROM ids GROUP BY day),
fresh AS (SELECT first_day AS day, COUNT(*) AS new_users FROM firsts GROUP BY first_day)
SELECT a.day, a.active_users, COALESCE(f.new_users, 0) AS new_users,
       CAST(SUM(COALESCE(f.new_users, 0)) OVER (ORDER BY a.day) AS BIGINT) AS cumulative_users
FROM active a LEFT JOIN fresh f ON a.day = f.day
"""

_TOKENS_SQL = """
    SELECT unnest(CASE WHEN value = '' THEN ['']
                       WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ' '), ' ') END) AS token
    FROM (SELECT DISTINCT topic, kafka_partition, msg_offset, value FROM visit_messages)
    WHERE value IS NOT NULL
"""

VISIT_WORD_COUNT_SQL = f"SELECT token, COUNT(*) AS count FROM ({_TOKENS_SQL}) GROUP BY token"

ADJACENT_USER_PAIRS_SQL = """
WITH msgs AS (
    SELECT list_filter(string_split(value, ' '), lambda x: x <> '') AS ids
    FROM (SELECT DISTINCT topic, kafka_partition, msg_offset, value FROM visit_messages)
    WHERE value IS NOT NULL
), pairs AS (
    SELECT ids[i] AS first_token, ids[i + 1] AS second_token
    FROM msgs, range(1, len(ids)) AS r(i)
)
SELECT first_token, second_token, COUNT(*) AS pairs FROM pairs GROUP BY ALL
"""

LUCKY_USER_IDS_SQL = f"""
SELECT user_id, COUNT(DISTINCT (topic, kafka_partition, msg_offset)) AS messages
FROM ({_IDS_SQL})
WHERE length(user_id) - length(replace(user_id, '8', '')) >= 3
GROUP BY user_id
"""

VISIT_DAY_FRAME_EXTREMA_SQL = """
SELECT day,
       MAX(day) OVER w AS frame_max,
       MIN(day) OVER w AS frame_min
FROM (SELECT DISTINCT CAST(msg_ts AS DATE) AS day FROM visit_messages)
WINDOW w AS (ORDER BY day DESC ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
"""

LATE_VISIT_MESSAGES_SQL = """
SELECT topic, kafka_partition, msg_offset, msg_ts, prior_max_ts,
       (epoch_us(prior_max_ts) - epoch_us(msg_ts)) / 1e6 AS lateness_s
FROM (SELECT *, MAX(msg_ts) OVER (PARTITION BY topic, kafka_partition ORDER BY msg_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts
      FROM (SELECT DISTINCT ON (topic, kafka_partition, msg_offset) topic, kafka_partition, msg_offset, msg_ts
            FROM visit_messages))
WHERE msg_ts < prior_max_ts
"""

REPLAY_START_OFFSETS_SQL = """
WITH log AS (SELECT topic, kafka_partition, msg_offset, MAX(msg_ts) AS msg_ts FROM visit_messages GROUP BY ALL),
starts AS (SELECT topic, kafka_partition, COALESCE(MIN(msg_offset) FILTER (WHERE msg_ts >= TIMESTAMP '2024-03-20 00:00:00'), -1) AS start_offset
           FROM log GROUP BY ALL)
SELECT topic, kafka_partition, start_offset, COUNT(*) FILTER (WHERE start_offset >= 0 AND msg_offset >= start_offset) AS messages
FROM log JOIN starts USING (topic, kafka_partition) GROUP BY ALL
"""

VISIT_SESSIONS_SQL = f"""
WITH m AS (SELECT DISTINCT topic, kafka_partition, msg_offset, msg_ts, user_id FROM ({_IDS_SQL})),
opened AS (SELECT *, COALESCE(msg_ts > LAG(msg_ts) OVER (PARTITION BY user_id ORDER BY msg_ts) + INTERVAL 30 MINUTE, TRUE) AS opens FROM m),
numbered AS (SELECT *, SUM(CAST(opens AS INT)) OVER (PARTITION BY user_id ORDER BY msg_ts) AS session FROM opened)
SELECT user_id, MIN(msg_ts) AS session_start, MAX(msg_ts) AS session_end, COUNT(*) AS messages FROM numbered GROUP BY user_id, session
"""
