"""Property checks on generated visit logs: results do not depend on partitioning, and daily new users
add up to the distinct users."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from laneway.functions.text import space_tokens, user_ids
from laneway.operators import aggregate
from laneway.schemas import MESSAGE_LOG

# Generated values: a few ids (one very frequent), odd spacing, empty and null values.
ids = st.sampled_from(["1", "1", "1", "22", "808", "8888", "30"])
values = st.one_of(st.none(), st.just(""), st.just(" "),
                   st.lists(ids, min_size=1, max_size=4).map(" ".join),
                   st.lists(ids, min_size=1, max_size=3).map(lambda x: " " + "  ".join(x) + " "))
rows = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 40), st.integers(1, 5), values), min_size=1, max_size=60)


def _frame(spark, data):
    seen, out = set(), []
    for part, off, day, v in data:
        if (part, off) in seen:
            continue
        seen.add((part, off))
        out.append(("visits", part, off, dt.datetime(2024, 3, day, 12), v))
    return spark.createDataFrame(out, MESSAGE_LOG)


def _python_tokens(v):
    if v is None:
        return []
    if v == "":
        return [""]
    pieces = v.split(" ")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows, st.integers(1, 5))
def test_new_users_independent_of_partitioning(spark, data, n):
    df = _frame(spark, data)
    pairs = df.select(F.to_date("msg_ts").alias("day"), F.explode(user_ids("value")).alias("user_id"))
    a = sorted(map(tuple, aggregate.new_users_per_day(pairs, "user_id", "day").collect()))
    b = sorted(map(tuple, aggregate.new_users_per_day(pairs.repartition(n), "user_id", "day").collect()))
    assert a == b
    distinct = {u for r in df.collect() if r.value for u in r.value.split(" ") if u}
    assert sum(x[1] for x in a) == len(distinct)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows)
def test_space_tokens_follow_java_split(spark, data):
    df = _frame(spark, data)
    got = [r.t for r in df.select(space_tokens("value").alias("t"), "value").orderBy("kafka_partition", "msg_offset").collect()]
    want = [_python_tokens(r.value) for r in df.orderBy("kafka_partition", "msg_offset").collect()]
    assert [g or [] for g in got] == want
