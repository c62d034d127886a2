"""Jobs over stored direction responses: path point lists, segment profiles, overlap of alternatives,
service areas near routes and the route line table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneway import tables
from laneway.ml import models
from laneway.operators.layout import compute_once, materialize
from laneway.operators.routes import extract_polylines, places_near_routes, route_overlap, segment_profile, unserved_stretches
from laneway.plans import routes
from laneway.session import unique_name
from laneway.sinks import warehouse
from laneway.sources.directions import (
    fetch_directions, latest_successful, parse_response, path_point_texts, successful_paths, to_points)


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "direction_responses")


def explode_paths(ok: DataFrame) -> DataFrame:
    """One row per path of each successful response: path_index (0-based) and its point texts."""
    return ok.select("*", F.posexplode("paths").alias("path_index", "__path")) \
        .withColumn("point_texts", path_point_texts(F.col("__path"))).drop("__path", "paths")


def extract_route_polylines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each response's alternative paths as de-duplicated (lng, lat) point lists."""
    r = responses(spark, data_dir).select("trip_id", "requested_at", "response_xml")
    return extract_polylines(r).select("trip_id", "requested_at", "path_index", "points", "n_points")


def route_segment_profile(spark: SparkSession, data_dir: str, k: int = 5, threshold_m: float = 200.0) -> DataFrame:
    """Per path: number of segments, the k longest (descending) and the share longer than the threshold.

    Everything is computed within a path's own row with array functions; nothing is shuffled.
    """
    p = segment_profile(extract_route_polylines(spark, data_dir), "points", k, threshold_m)
    return p.select("trip_id", "requested_at", "path_index", "n_segments", "longest_m", "share_over_200m")


def route_alternative_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per path: the share of its points that occur in every alternative path of the same response.

    A response's alternatives sit in one row after parsing, so the common points are an array
    intersection folded over the paths of that row.
    """
    ok = successful_paths(responses(spark, data_dir)).withColumn(
        "__pts", F.transform("paths", lambda p: to_points(path_point_texts(p))))
    return route_overlap(ok.select("trip_id", "requested_at", "__pts"), "__pts")


def tokenize_step_instructions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step instructions tokenised by whitespace and by non-word characters, lower-cased (ML tokenizers)."""
    paths = successful_paths(responses(spark, data_dir)).select(
        "trip_id", "requested_at", F.posexplode("paths").alias("path_index", "__path"))
    steps = paths.select("trip_id", "requested_at", F.col("path_index").cast("int"),
                         F.posexplode("__path.steps.step").alias("step_index", "__step")) \
        .select("trip_id", "requested_at", "path_index", F.col("step_index").cast("int"),
                F.col("__step.instruction").alias("instruction")) \
        .where(F.col("instruction").isNotNull())
    tokens = models.tokenize(steps, "instruction", "ws_tokens")
    return models.regex_tokenize(tokens, "instruction", "word_tokens", pattern="\\W").drop("instruction")


def service_area_places(spark: SparkSession, data_dir: str) -> DataFrame:
    sa = tables.load(spark, data_dir, "service_areas")
    return sa.select(F.col("id").alias("place_id"), F.col("lng").alias("place_lng"),
                     F.col("lat").alias("place_lat"))


def service_areas_near_routes(spark: SparkSession, data_dir: str, radius_m: float = 10_000.0) -> DataFrame:
    """Service areas whose nearest vertex of a path (latest successful response per trip) is within
    ``radius_m``, with that nearest distance."""
    latest = latest_successful(responses(spark, data_dir))
    verts = (explode_paths(latest)
             .select("trip_id", F.col("path_index").cast("int"),
                     F.explode(to_points(F.col("point_texts"))).alias("p"))
             .select("trip_id", "path_index", F.col("p.lng").alias("lng"), F.col("p.lat").alias("lat")))
    near = places_near_routes(verts, service_area_places(spark, data_dir), radius_m)
    return near.groupBy("trip_id", "path_index", F.col("place_id").alias("service_area_id")) \
        .agg(F.min("distance_m").alias("min_distance_m"))


def located_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes with the positions of both end stations, and the id of their line."""
    return routes.route_endpoint_coordinates(spark, data_dir).where(
        F.col("lng1").isNotNull() & F.col("lat1").isNotNull() & F.col("lng2").isNotNull() & F.col("lat2").isNotNull()
    ).select("id", F.concat_ws("_", "station_id1", "station_id2").alias("lineId"),
             F.col("station_id1").alias("stationId1"), F.col("station_id2").alias("stationId2"), "lng1", "lat1", "lng2", "lat2")


def line_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The points, as text, of the first path of each route's latest successful response.

    They are kept in the session's checkpoint folder, so that jobs that use them twice parse the responses once.
    """
    latest = latest_successful(responses(spark, data_dir))
    return materialize(latest.select(F.col("trip_id").alias("id"), path_point_texts(F.col("paths")[0]).alias("__pts")), checkpoint=True)


def areas_near_lines(spark: SparkSession, data_dir: str, points: DataFrame, radius_m: float) -> DataFrame:
    """The distinct pairs of a route (``id``) and a service area (``place_id``) near one of its points."""
    vertices = points.select("id", F.explode(to_points(F.col("__pts"))).alias("p")).select("id", "p.lng", "p.lat")
    return places_near_routes(vertices, service_area_places(spark, data_dir), radius_m).select("id", "place_id").distinct()


LINE_COLUMNS = ["lineId", "points", "stationId1", "stationId2", "serviceIds"]


def build_route_lines(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The route line table: first driving path of each located route, no service areas filled in."""
    latest = latest_successful(responses(spark, data_dir)).select(
        F.col("trip_id").alias("id"), F.array_join(path_point_texts(F.col("paths")[0]), ";").alias("points"))
    lines = located_routes(spark, data_dir).join(latest, "id").withColumn("serviceIds", F.lit("")).select(*LINE_COLUMNS)
    name = table or unique_name("route_line")
    warehouse.append_table(lines, name)
    return spark.table(name)


def route_lines_with_service_areas(spark: SparkSession, data_dir: str, table: str | None = None,
                                   radius_m: float = 10_000.0) -> DataFrame:
    """Route lines with ``serviceIds``: ids of service areas within ``radius_m`` of a point of the line,
    ascending, joined with ';'."""
    points = line_points(spark, data_dir)
    near = areas_near_lines(spark, data_dir, points, radius_m).groupBy("id").agg(
        F.array_join(F.array_sort(F.collect_list("place_id")).cast("array<string>"), ";").alias("serviceIds"))
    lines = located_routes(spark, data_dir).join(points, "id").join(near, "id", "left")
    name = table or unique_name("route_line")
    warehouse.append_table(lines.withColumns({
        "points": F.array_join("__pts", ";"), "serviceIds": F.coalesce("serviceIds", F.lit(""))}).select(*LINE_COLUMNS), name)
    return spark.table(name)


def route_line_service_area_counts(spark: SparkSession, data_dir: str, radius_m: float = 10_000.0) -> DataFrame:
    """How many service areas lie within ``radius_m`` of a point of each route line, to size rest-stop coverage."""
    points = line_points(spark, data_dir)
    counts = areas_near_lines(spark, data_dir, points, radius_m).groupBy("id").agg(F.count(F.lit(1)).alias("n_service_areas"))
    lines = located_routes(spark, data_dir).join(points.select("id"), "id").join(counts, "id", "left")
    return lines.select("id", "lineId", "stationId1", "stationId2", F.coalesce("n_service_areas", F.lit(0)).alias("n_service_areas"))


def route_rest_gaps(spark: SparkSession, data_dir: str, radius_m: float = 10_000.0) -> DataFrame:
    """The stretches of each route line without a service area within ``radius_m``, to place new rest stops."""
    points = line_points(spark, data_dir).select("id", to_points(F.col("__pts")).alias("points"))
    vertices = points.select("id", F.posexplode("points").alias("position", "p")).select("id", "position", "p.lng", "p.lat")
    served = places_near_routes(vertices, service_area_places(spark, data_dir), radius_m).groupBy("id").agg(F.collect_set("position").alias("served"))
    gaps = unserved_stretches(points.join(served, "id", "left"))
    return located_routes(spark, data_dir).join(gaps, "id").select(
        "id", "lineId", "stationId1", "stationId2", "length_m", "unserved_m", "longest_gap_m")


def service_area_traffic(spark: SparkSession, data_dir: str, radius_m: float = 10_000.0) -> DataFrame:
    """Routes that pass each service area and the sum of their trips, to plan its capacity."""
    near = areas_near_lines(spark, data_dir, line_points(spark, data_dir), radius_m)
    passing = near.join(located_routes(spark, data_dir).select("id"), "id", "left_semi")
    totals = passing.join(tables.load(spark, data_dir, "route_freq").select("id", "trips"), "id").groupBy("place_id").agg(
        F.count(F.lit(1)).alias("routes"), F.sum("trips").alias("trips"))
    areas = tables.load(spark, data_dir, "service_areas").where("lng is not null and lat is not null")
    return areas.select(F.col("id").alias("place_id"), "name").join(totals, "place_id", "left").select(
        F.col("place_id").alias("service_area_id"), "name",
        F.coalesce("routes", F.lit(0)).alias("routes"), F.coalesce("trips", F.lit(0)).alias("trips"))


def fetch_missing_route_lines(spark: SparkSession, data_dir: str, open_fetcher: Callable[[], Callable[[str, str], str | None]],
                              table: str | None = None) -> DataFrame:
    """Fetch directions for located routes that have no usable stored response, and append their lines to ``table``.

    ``open_fetcher`` is described at ``fetch_directions``. Returns every such route, with ``fetched`` and the
    points of the first path (null if the request failed).
    """
    answered = successful_paths(responses(spark, data_dir)).select(F.col("trip_id").alias("id"))
    missing = located_routes(spark, data_dir).join(answered, "id", "left_anti").select(
        "id", "lineId", "stationId1", "stationId2",
        F.concat_ws(",", "lng1", "lat1").alias("origin"), F.concat_ws(",", "lng2", "lat2").alias("destination"))
    response = parse_response(F.col("response_xml"))
    answers = compute_once(fetch_directions(missing, open_fetcher), {"__r": response})
    first = F.get(F.col("__r.route.paths.path"), F.lit(0))
    ok = F.coalesce((F.trim("__r.status") == "1") & first.isNotNull(), F.lit(False))
    lines = answers.select("id", "lineId", "stationId1", "stationId2", ok.alias("fetched"), F.when(ok, path_point_texts(first)).alias("__pts"))
    warehouse.append_table(lines.where("fetched").select(
        "lineId", F.array_join("__pts", ";").alias("points"), "stationId1", "stationId2", F.lit("").alias("serviceIds")),
        table or unique_name("route_line"))
    return lines.select("id", "lineId", "stationId1", "stationId2", "fetched", to_points(F.col("__pts")).alias("points"))
