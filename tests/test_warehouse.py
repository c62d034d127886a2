import pytest

from laneway.plans import warehouse
from laneway.session import unique_name
from oracle import assert_same, duck

ORACLES = {
    "unescape_comment_quotes": warehouse.UNESCAPE_COMMENT_QUOTES_SQL,
    "station_name_lengths": warehouse.STATION_NAME_LENGTHS_SQL,
    "insert_daily_new_users": warehouse.INSERT_DAILY_NEW_USERS_SQL,
    "partitioned_append_visits": warehouse.PARTITIONED_APPEND_VISITS_SQL,
    "append_with_missing_columns": warehouse.APPEND_WITH_MISSING_COLUMNS_SQL,
    "export_routes_csv": warehouse.EXPORT_ROUTES_CSV_SQL,
}


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_warehouse_jobs_match_sql(spark, request, name, which):
    d = request.getfixturevalue(which)
    assert_same(getattr(warehouse, name)(spark, d), duck(d), ORACLES[name])


def test_insert_twice_appends_again(spark, sf_small):
    name = unique_name("t")
    n = warehouse.insert_daily_new_users(spark, sf_small, name).count()
    assert warehouse.insert_daily_new_users(spark, sf_small, name).count() == 2 * n


def test_reload_replaces_only_given_days(spark, sf_small):
    from pyspark.sql import functions as F
    from laneway.plans import visits
    name = unique_name("v")
    counts = visits.count_visits_by_day_user(spark, sf_small)
    stale = counts.withColumn("visits", F.when(F.col("day").between("2024-03-10", "2024-03-12"), F.lit(0).cast("bigint"))
                              .otherwise(F.col("visits")))
    stale.write.partitionBy("day").format("parquet").saveAsTable(name)
    after = warehouse.reload_day_partitions(spark, sf_small, name, ["2024-03-10", "2024-03-11", "2024-03-12"])
    assert sorted(map(tuple, after.collect())) == sorted(map(tuple, counts.select("day", "user_id", "visits").collect()))


def test_scalar_functions(spark, sf_small):
    rows = warehouse.apply_scalar_function(spark, sf_small).collect()
    for r in rows:
        assert r.en_name_length == len(r.en_raw_name)
        assert r.ex_name_length == (None if r.ex_raw_name is None else len(r.ex_raw_name))
        assert r.is_busy == (r.trips >= 100)


def test_day_reload_filters_the_log_where_it_is_read(spark, sf_small):
    from laneway.plans import visits
    plan = visits.count_visits_by_day_user(spark, sf_small, ["2024-03-10"])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [" in plan and "GreaterThanOrEqual(msg_ts,2024-03-10T00:00)" in plan
