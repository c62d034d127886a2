import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from laneway.plans import visits
from oracle import assert_same, duck

ORACLES = {
    "new_users_per_day": visits.NEW_USERS_PER_DAY_SQL,
    "count_visits_by_day_user": visits.VISITS_BY_DAY_USER_SQL,
    "distinct_day_users": visits.DISTINCT_DAY_USERS_SQL,
    "daily_active_and_new_users": visits.DAILY_ACTIVE_AND_NEW_USERS_SQL,
    "new_user_retention": visits.NEW_USER_RETENTION_SQL,
    "visit_word_count": visits.VISIT_WORD_COUNT_SQL,
    "adjacent_user_pairs": visits.ADJACENT_USER_PAIRS_SQL,
    "lucky_user_ids": visits.LUCKY_USER_IDS_SQL,
    "visit_day_frame_extrema": visits.VISIT_DAY_FRAME_EXTREMA_SQL,
}


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_visit_jobs_match_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(visits, name)(spark, data_dir), duck(data_dir), ORACLES[name])


def test_new_users_add_up_to_distinct_users(spark, sf_small):
    total = visits.new_users_per_day(spark, sf_small).groupBy().sum("new_users").first()[0]
    distinct = visits.distinct_day_users(spark, sf_small).select("user_id").distinct().count()
    assert total == distinct


def test_approx_daily_users_within_bound(spark, sf_mid):
    exact = {r.day: r.active_users for r in visits.daily_active_and_new_users(spark, sf_mid).collect()}
    approx = {r.day: r.approx_users for r in visits.approx_daily_unique_users(spark, sf_mid).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        if n <= 100:
            assert approx[day] == n
        else:
            assert abs(approx[day] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("block", [7, 100_000])
def test_late_messages_match_sql_for_any_block(spark, request, which, block):
    data_dir = request.getfixturevalue(which)
    assert_same(visits.late_visit_messages(spark, data_dir, block), duck(data_dir), visits.LATE_VISIT_MESSAGES_SQL)


def test_tasks_for_sessions_grow_with_the_log(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(visits, "VISITS_PER_TASK", 40)
    start = dt.datetime(2024, 3, 1)  # each user comes at 0:00, 0:20 and 1:00, so the last message opens a session
    rows = [("visits", 0, 3 * n + k, start + dt.timedelta(minutes=m), f"{n} {n + 1000}") for n in range(200) for k, m in enumerate((0, 20, 60))]
    schema = "topic string, kafka_partition int, msg_offset long, msg_ts timestamp_ntz, value string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "visit_messages.parquet"))
    found = visits.visit_sessions(spark, str(tmp_path)).withColumn("task", F.spark_partition_id()).collect()
    assert Counter((r.session_start, r.session_end, r.messages) for r in found) == {
        (start, start + dt.timedelta(minutes=20), 2): 400, (start + dt.timedelta(hours=1),) * 2 + (1,): 400}
    assert len({r.task for r in found}) > 20
