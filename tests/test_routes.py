import pytest

from laneway.plans import routes
from oracle import assert_same, duck

ORACLES = {
    "top3_routes_per_province": routes.TOP3_ROUTES_PER_PROVINCE_SQL,
    "top10_routes": routes.TOP10_ROUTES_SQL,
    "sort_routes_by_trips": routes.SORT_ROUTES_BY_TRIPS_SQL,
    "rows_at_min_trips": routes.ROWS_AT_MIN_TRIPS_SQL,
    "sum_trips_by_route": routes.SUM_TRIPS_BY_ROUTE_SQL,
    "min_trips_by_province": routes.MIN_TRIPS_BY_PROVINCE_SQL,
    "route_trip_totals": routes.ROUTE_TRIP_TOTALS_SQL,
    "routes_with_unknown_station": routes.ROUTES_WITH_UNKNOWN_STATION_SQL,
    "raw_names_without_station": routes.RAW_NAMES_WITHOUT_STATION_SQL,
    "routes_in_provinces": routes.ROUTES_IN_PROVINCES_SQL,
    "route_endpoints": routes.ROUTE_ENDPOINTS_SQL,
    "route_endpoint_coordinates": routes.ROUTE_ENDPOINT_COORDINATES_SQL,
    "route_endpoint_distance": routes.ROUTE_ENDPOINT_DISTANCE_SQL,
    "routes_with_placeholder_names": routes.ROUTES_WITH_PLACEHOLDER_NAMES_SQL,
}


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_route_jobs_match_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(routes, name)(spark, data_dir), duck(data_dir), ORACLES[name])


def test_sorted_positions_are_a_total_order(spark, sf_mid):
    rows = sorted(routes.sort_routes_by_trips(spark, sf_mid).collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r.trips, r.id) for r in rows]
    assert keys == sorted(keys)


def test_distance_is_symmetric_and_zero_on_equal_points(spark):
    from pyspark.sql import functions as F
    from laneway.functions.geo import haversine_m
    df = spark.createDataFrame([(116.0, 39.0, 117.0, 40.0), (1.0, 2.0, 1.0, 2.0), (None, 1.0, 2.0, 3.0)],
                               "a double, b double, c double, d double")
    r = df.select(haversine_m("a", "b", "c", "d").alias("x"), haversine_m("c", "d", "a", "b").alias("y")).collect()
    assert r[0].x == pytest.approx(r[0].y) and r[0].x > 100000
    assert r[1].x == 0.0
    assert r[2].x is None
