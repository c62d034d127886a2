"""Jobs over the route frequency table and the station alias and location dimensions.

Routes name their entry and exit stations by raw names; ``toll_stations`` maps a raw name within a
province to a standard station name and ``station_locations`` gives a standard station's map position.
Dimension joins are left to the planner, which broadcasts a side only when its measured size is under
the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneway import tables
from laneway.functions.geo import haversine_m
from laneway.operators import aggregate, relational, window
from laneway.operators.relational import sql_over_views

ROUTE_COLUMNS = ["id", "en_raw_name", "ex_raw_name", "province_code", "trips"]


def routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "route_freq")


def aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "toll_stations")


def locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "station_locations")


def top3_routes_per_province(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k routes with the most trips in each province (ties broken by id)."""
    r = routes(spark, data_dir)
    ranked = r.withColumn("rank", window.rank_within(["province_code"],
                                                     [F.col("trips").desc(), F.col("id").asc()]))
    return ranked.where(F.col("rank") <= k).select("province_code", F.col("rank").cast("int"), "id", "trips")


def top10_routes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k routes with the most trips overall (ties broken by id)."""
    r = routes(spark, data_dir)
    best = r.orderBy(F.col("trips").desc_nulls_last(), F.col("id").asc()).limit(k)
    return window.global_position(best, [F.col("trips").desc_nulls_last(), F.col("id").asc()], "rank") \
        .select(F.col("rank").cast("int"), "id", "trips")


def sort_routes_by_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every route with its 1-based place: trips descending (nulls last), then id ascending."""
    r = routes(spark, data_dir).select("id", "trips", "province_code")
    return window.global_position(r, [F.col("trips").desc_nulls_last(), F.col("id").asc_nulls_last()]) \
        .select("position", "id", "trips", "province_code")


def rows_at_min_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole route rows at the fewest trips of their (province, entry name) group; ties all stay."""
    return relational.rows_at_group_min(routes(spark, data_dir), ["province_code", "en_raw_name"], "trips")


def sum_trips_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total trips and number of ids per (province, entry, exit); a null exit is its own group."""
    return aggregate.sum_by_keys(routes(spark, data_dir), ["province_code", "en_raw_name", "ex_raw_name"],
                                 "trips", "total_trips", "routes")


def min_trips_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate.min_by_keys(routes(spark, data_dir), ["province_code"], "trips", "min_trips")


def route_trip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: number of routes, total and maximum trips, and whether the table is empty."""
    t = aggregate.global_aggregate(routes(spark, data_dir), "trips")
    return t.select(F.col("n").alias("n_routes"), F.col("total").alias("total_trips"),
                    F.col("max").alias("max_trips"), "is_empty")


def _alias_keys(a: DataFrame) -> DataFrame:
    return a.select("raw_name", "province_code").distinct()


def routes_with_unknown_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes whose entry or exit raw name has no alias in its province: 'entry', 'exit' or 'both'."""
    r = routes(spark, data_dir)
    keys = _alias_keys(aliases(spark, data_dir)).withColumn("__known", F.lit(True))
    en = keys.select(F.col("raw_name").alias("en_raw_name"), "province_code", F.col("__known").alias("en_ok"))
    ex = keys.select(F.col("raw_name").alias("ex_raw_name"), "province_code", F.col("__known").alias("ex_ok"))
    flagged = (r.join(en, ["en_raw_name", "province_code"], "left")
               .join(ex, ["ex_raw_name", "province_code"], "left"))
    en_bad, ex_bad = F.col("en_ok").isNull(), F.col("ex_ok").isNull()
    return (flagged.where(en_bad | ex_bad)
            .select("id", "en_raw_name", "ex_raw_name", "province_code",
                    F.when(en_bad & ex_bad, "both").when(en_bad, "entry").otherwise("exit")
                    .alias("unknown_end")))


def raw_names_without_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null (raw name, province) pairs used by routes that the alias table lacks."""
    r = routes(spark, data_dir)
    used = (r.select(F.col("en_raw_name").alias("raw_name"), "province_code")
            .union(r.select(F.col("ex_raw_name").alias("raw_name"), "province_code"))
            .where(F.col("raw_name").isNotNull() & F.col("province_code").isNotNull()))
    return relational.except_distinct(used, _alias_keys(aliases(spark, data_dir)))


def routes_in_provinces(spark: SparkSession, data_dir: str,
                        provinces: Sequence[str] = ("24", "26", "2600")) -> DataFrame:
    """Routes of the listed provinces whose entry name is a known alias there."""
    r = relational.filter_in(routes(spark, data_dir), "province_code", provinces)
    keys = _alias_keys(aliases(spark, data_dir)).withColumnRenamed("raw_name", "en_raw_name")
    return relational.semi_join(r, keys, ["en_raw_name", "province_code"])


def resolve_endpoints(r: DataFrame, a: DataFrame) -> DataFrame:
    """Standard names of both ends, matched on exact raw name and province; one row per distinct pair."""
    names = a.select("raw_name", "province_code", "station_name").distinct()
    en = names.select(F.col("raw_name").alias("en_raw_name"), "province_code",
                      F.col("station_name").alias("en_station_name"))
    ex = names.select(F.col("raw_name").alias("ex_raw_name"), "province_code",
                      F.col("station_name").alias("ex_station_name"))
    return (r.join(en, ["en_raw_name", "province_code"])
            .join(ex, ["ex_raw_name", "province_code"])
            .select("id", "en_raw_name", "ex_raw_name", "province_code", "en_station_name", "ex_station_name"))


def route_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route's ends resolved to standard station names within its province."""
    return resolve_endpoints(routes(spark, data_dir), aliases(spark, data_dir))


def locate_endpoints(ends: DataFrame, loc: DataFrame) -> DataFrame:
    """Map ids and coordinates of both ends; one row per route and distinct pair of location ids."""
    l1 = loc.select(F.col("station").alias("en_station_name"), F.col("province").alias("province_code"),
                    F.col("id").alias("station_id1"), F.col("lng").alias("lng1"), F.col("lat").alias("lat1"))
    l2 = loc.select(F.col("station").alias("ex_station_name"), F.col("province").alias("province_code"),
                    F.col("id").alias("station_id2"), F.col("lng").alias("lng2"), F.col("lat").alias("lat2"))
    return (ends.join(l1, ["en_station_name", "province_code"])
            .join(l2, ["ex_station_name", "province_code"])
            .select("id", "lng1", "lat1", "lng2", "lat2", "station_id1", "station_id2")
            .dropDuplicates(["id", "station_id1", "station_id2"]))


def route_endpoint_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return locate_endpoints(route_endpoints(spark, data_dir), locations(spark, data_dir))


def route_endpoint_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle distance in metres (4 places) between the located ends of every route."""
    c = route_endpoint_coordinates(spark, data_dir)
    return c.select("id", "station_id1", "station_id2",
                    F.round(haversine_m("lng1", "lat1", "lng2", "lat2"), 4).alias("distance_m"))


#: Views that reports on routes can use, beside ``routes`` and ``endpoints``.
ROUTE_REPORT_VIEWS = {
    "resolved": "SELECT DISTINCT id FROM endpoints",
    "analysed": "SELECT r.*, e.id IS NOT NULL AS is_resolved FROM routes r LEFT JOIN resolved e ON r.id = e.id",
}
PROVINCE_ROUTE_QUERY = """
SELECT province_code, count(*) AS routes, sum(trips) AS trips, count_if(is_resolved) AS resolved_routes,
       coalesce(sum(trips) FILTER (WHERE is_resolved), 0) AS resolved_trips,
       count_if(NOT is_resolved AND trips >= :min_trips) AS urgent_routes
FROM analysed GROUP BY province_code
"""


def province_route_report(spark: SparkSession, data_dir: str, query: str = PROVINCE_ROUTE_QUERY, min_trips: int = 100) -> DataFrame:
    """Per province, all routes and those between known stations, and the busy ones (``min_trips``) whose names need mending first.

    ``query`` may be any SQL over the views ``routes``, ``endpoints``, ``resolved`` and ``analysed``.
    """
    return sql_over_views(spark, query, {"min_trips": min_trips}, ROUTE_REPORT_VIEWS,
                          routes=routes(spark, data_dir), endpoints=route_endpoints(spark, data_dir))


def routes_with_placeholder_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes whose entry or exit raw name contains an ASCII digit (placeholder stations)."""
    r = routes(spark, data_dir)
    return r.where(F.col("en_raw_name").rlike("[0-9]") | F.col("ex_raw_name").rlike("[0-9]"))


# Expected results of the route jobs as SQL (DuckDB dialect, tables as views).

TOP3_ROUTES_PER_PROVINCE_SQL = """
SELECT province_code, rank, id, trips FROM (
  SELECT province_code, CAST(row_number() OVER (PARTITION BY province_code ORDER BY trips DESC, id) AS INT) AS rank,
         id, trips FROM route_freq) WHERE rank <= 3
"""

TOP10_ROUTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY trips DESC NULLS LAST, id) AS INT) AS rank, id, trips
FROM route_freq ORDER BY trips DESC NULLS LAST, id LIMIT 10
"""

SORT_ROUTES_BY_TRIPS_SQL = """
SELECT row_number() OVER (ORDER BY trips DESC NULLS LAST, id) AS position, id, trips, province_code FROM route_freq
"""

ROWS_AT_MIN_TRIPS_SQL = """
SELECT r.id, r.en_raw_name, r.ex_raw_name, r.province_code, r.trips
FROM route_freq r JOIN (SELECT province_code, en_raw_name, MIN(trips) AS m FROM route_freq
                        WHERE province_code IS NOT NULL AND en_raw_name IS NOT NULL GROUP BY ALL) g
  ON r.province_code = g.province_code AND r.en_raw_name = g.en_raw_name AND r.trips = g.m
"""

SUM_TRIPS_BY_ROUTE_SQL = """
SELECT province_code, en_raw_name, ex_raw_name, CAST(SUM(trips) AS BIGINT) AS total_trips, COUNT(*) AS routes
FROM route_freq GROUP BY ALL
"""

MIN_TRIPS_BY_PROVINCE_SQL = "SELECT province_code, MIN(trips) AS min_trips FROM route_freq GROUP BY province_code"

ROUTE_TRIP_TOTALS_SQL = """
SELECT COUNT(*) AS n_routes, CAST(SUM(trips) AS BIGINT) AS total_trips, MAX(trips) AS max_trips,
       COUNT(*) = 0 AS is_empty FROM route_freq
"""

ROUTES_WITH_UNKNOWN_STATION_SQL = """
WITH k AS (SELECT DISTINCT raw_name, province_code FROM toll_stations),
f AS (SELECT r.*,
        NOT EXISTS (SELECT 1 FROM k WHERE k.raw_name = r.en_raw_name AND k.province_code = r.province_code) AS en_bad,
        NOT EXISTS (SELECT 1 FROM k WHERE k.raw_name = r.ex_raw_name AND k.province_code = r.province_code) AS ex_bad
      FROM route_freq r)
SELECT id, en_raw_name, ex_raw_name, province_code,
       CASE WHEN en_bad AND ex_bad THEN 'both' WHEN en_bad THEN 'entry' ELSE 'exit' END AS unknown_end
FROM f WHERE en_bad OR ex_bad
"""

RAW_NAMES_WITHOUT_STATION_SQL = """
SELECT raw_name, province_code FROM (
  SELECT en_raw_name AS raw_name, province_code FROM route_freq
  UNION SELECT ex_raw_name, province_code FROM route_freq) u
WHERE raw_name IS NOT NULL AND province_code IS NOT NULL
EXCEPT SELECT raw_name, province_code FROM toll_stations
"""

ROUTES_IN_PROVINCES_SQL = """
SELECT * FROM route_freq r WHERE province_code IN ('24', '26', '2600')
  AND EXISTS (SELECT 1 FROM toll_stations s WHERE s.raw_name = r.en_raw_name AND s.province_code = r.province_code)
"""

ROUTE_ENDPOINTS_SQL = """
SELECT DISTINCT r.id, r.en_raw_name, r.ex_raw_name, r.province_code,
       a.station_name AS en_station_name, b.station_name AS ex_station_name
FROM route_freq r
JOIN toll_stations a ON a.raw_name = r.en_raw_name AND a.province_code = r.province_code
JOIN toll_stations b ON b.raw_name = r.ex_raw_name AND b.province_code = r.province_code
"""

ROUTE_ENDPOINT_COORDINATES_SQL = f"""
SELECT DISTINCT ON (e.id, l1.id, l2.id) e.id, l1.lng AS lng1, l1.lat AS lat1, l2.lng AS lng2, l2.lat AS lat2,
       l1.id AS station_id1, l2.id AS station_id2
FROM ({ROUTE_ENDPOINTS_SQL}) e
JOIN station_locations l1 ON l1.station = e.en_station_name AND l1.province = e.province_code
JOIN station_locations l2 ON l2.station = e.ex_station_name AND l2.province = e.province_code
"""

ROUTE_ENDPOINT_DISTANCE_SQL = f"""
SELECT id, station_id1, station_id2,
  CASE WHEN lng1 IS NOT NULL AND lat1 IS NOT NULL AND lng2 IS NOT NULL AND lat2 IS NOT NULL THEN
  round(2 * 6378137.0 * asin(sqrt(least(1.0, pow(sin(radians(lat2 - lat1) / 2), 2)
        + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lng2 - lng1) / 2), 2)))), 4) END AS distance_m
FROM ({ROUTE_ENDPOINT_COORDINATES_SQL})
"""

ROUTES_WITH_PLACEHOLDER_NAMES_SQL = """
SELECT * FROM route_freq WHERE regexp_matches(en_raw_name, '[0-9]') OR regexp_matches(ex_raw_name, '[0-9]')
"""


def enrich_endpoints(df: DataFrame, dim: DataFrame) -> DataFrame:
    """Look up both ends of each route in an alias dimension by (raw name, province); routes missing
    either end are dropped."""
    return resolve_endpoints(df, dim)


PROVINCE_ROUTE_REPORT_SQL = f"""
SELECT province_code, COUNT(*) AS routes, SUM(trips) AS trips, COUNT(*) FILTER (WHERE known) AS resolved_routes,
       COALESCE(SUM(trips) FILTER (WHERE known), 0) AS resolved_trips, COUNT(*) FILTER (WHERE NOT known AND trips >= 100) AS urgent_routes
FROM (SELECT *, id IN (SELECT id FROM ({ROUTE_ENDPOINTS_SQL})) AS known FROM route_freq)
GROUP BY province_code
"""
