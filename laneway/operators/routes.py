"""Route geometry operators over parsed direction responses.

``paths`` columns hold the parsed ``route/paths/path`` array of a response (see
``laneway.sources.directions``); point lists are arrays of (lng, lat) structs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneway.functions.geo import haversine_m
from laneway.operators.layout import compute_once
from laneway.sources.directions import parse_response, path_point_texts, to_points

METRES_PER_DEGREE_LAT_MIN = 110_574.0  # shortest length of one degree of latitude (at the equator)
METRES_PER_DEGREE_LNG_EQUATOR = 111_320.0  # length of one degree of longitude at the equator


def extract_polylines(df: DataFrame, xml_col: str = "response_xml") -> DataFrame:
    """One row per alternative path of each successful response: ``path_index`` (0-based), ``points``
    (de-duplicated, in order) and ``n_points``. Failed responses and responses without paths give none."""
    r = compute_once(df, {"__r": parse_response(F.col(xml_col))})
    paths = F.col("__r.route.paths.path")
    ok = r.where((F.trim(F.col("__r.status")) == "1") & (F.size(paths) > 0))
    out = ok.select(*[c for c in df.columns if c != xml_col], F.posexplode(paths).alias("path_index", "__p"))
    texts = path_point_texts(F.col("__p"))
    return out.select(*[c for c in df.columns if c != xml_col], F.col("path_index").cast("int"),
                      to_points(texts).alias("points"), F.size(texts).alias("n_points"))


def segment_lengths(points: Column) -> Column:
    """Great-circle lengths of the segments joining consecutive points of an array."""
    n = F.greatest(F.size(points) - 1, F.lit(0))
    return F.zip_with(F.slice(points, 1, n), F.slice(points, 2, n),
                      lambda a, b: haversine_m(a["lng"], a["lat"], b["lng"], b["lat"]))


def unserved_stretches(df: DataFrame, points: str = "points", served: str = "served") -> DataFrame:
    """Adds the length of each line and of its stretches away from any place, in metres.

    ``served`` holds the 0-based positions of the points that have a place nearby (null: none). A stretch is a run of
    points between two of them. Adds ``length_m``, ``unserved_m`` (all stretches) and ``longest_gap_m`` (the
    longest one); segments that end at a served point belong to no stretch. Each row's segments are measured and added
    up once, so the work grows with the number of points.
    """
    def add_up(lengths: Column) -> Column:
        return F.aggregate(lengths, F.lit(0.0), lambda total, d: total + d)

    size = F.size(points)
    near = F.sort_array(F.array_distinct(F.coalesce(served, F.array().cast("array<int>"))))
    measured = compute_once(df, {"__seg": segment_lengths(F.col(points)), "__from": F.concat(F.array(F.lit(-1)), near), "__to": F.concat(near, F.array(size))})
    gaps = F.zip_with("__from", "__to", lambda a, b: add_up(F.slice("__seg", a + 2, F.greatest(b - a - 2, F.lit(0)))))
    summed = compute_once(measured, {"length_m": add_up(F.col("__seg")), "__gaps": gaps})
    return summed.withColumns({
        "unserved_m": F.least("length_m", add_up(F.col("__gaps"))),  # sums in another order may differ in the last digit
        "longest_gap_m": F.least("length_m", F.array_max("__gaps")),
    }).drop("__seg", "__from", "__to", "__gaps")


def segment_profile(df: DataFrame, points: str = "points", k: int = 5, threshold_m: float = 200.0) -> DataFrame:
    """Adds ``n_segments``, ``longest_m`` (the k longest segments, descending) and ``share_over_200m``
    (segments strictly longer than the threshold over all segments; null without segments).

    Computed within each row with array functions; nothing is shuffled.
    """
    seg = segment_lengths(F.col(points))
    out = df.withColumn("__seg", seg)
    n = F.size("__seg")
    return out.withColumns({
        "n_segments": n,
        "longest_m": F.slice(F.sort_array("__seg", asc=False), 1, k),
        "share_over_200m": F.when(n > 0, F.size(F.filter("__seg", lambda d: d > threshold_m)) / n),
    }).drop("__seg")


def route_overlap(df: DataFrame, paths: str, path_index: str = "path_index", share: str = "share") -> DataFrame:
    """One row per alternative of the point arrays in ``paths`` (the alternatives of one response): its
    0-based ``path_index`` and ``share``, the fraction of its points that occur in every alternative.

    Points are compared as text: Spark intersects arrays of strings by hashing, so the work grows with the number
    of points, while arrays of structs are compared pair by pair.
    """
    keys = F.transform(paths, lambda path: F.transform(path, lambda p: F.concat_ws(
        ",", (p["lng"] + F.lit(0.0)).cast("string"), (p["lat"] + F.lit(0.0)).cast("string"))))
    others = [c for c in df.columns if c != paths]
    pts = F.col("__keys")
    rest = F.slice(pts, 2, F.greatest(F.size(pts) - 1, F.lit(0)))
    keyed = compute_once(df.select(*others, keys.alias("__keys")), {
        "__common": F.aggregate(rest, F.array_distinct(F.get(pts, F.lit(0))), lambda acc, p: F.array_intersect(acc, p))})
    exploded = keyed.select(*others, "__common", F.posexplode(pts).alias(path_index, "__p"))
    # Only where a path writes one point in two ways must its points be looked up one by one.
    common = F.when(F.size(F.array_distinct("__p")) == F.size("__p"), F.size(F.array_intersect("__p", "__common"))) \
        .otherwise(F.size(F.filter("__p", lambda x: F.array_contains("__common", x))))
    return exploded.select(*others, F.col(path_index).cast("int"), (common / F.size("__p")).alias(share))


def _cell_sizes(radius_m: float, max_abs_lat: float) -> tuple[float, float]:
    """Grid cell sizes in degrees, each at least one radius wide up to latitude ``max_abs_lat``."""
    lat_deg = radius_m / METRES_PER_DEGREE_LAT_MIN
    edge = min(89.0, max_abs_lat + lat_deg)
    lng_deg = min(360.0, radius_m / (METRES_PER_DEGREE_LNG_EQUATOR * math.cos(math.radians(edge))))
    return lat_deg, lng_deg


def places_near_routes(points: DataFrame, places: DataFrame, radius_m: float = 10_000.0) -> DataFrame:
    """Pairs (point row, place) closer than ``radius_m``, by an equi-join on grid cells.

    ``points`` has ``lng``, ``lat`` and any key columns; ``places`` has ``place_id``, ``place_lng``,
    ``place_lat``. Each place is copied into the 3x3 cells around its own, with cells at least one
    radius wide, so every point within the radius shares a cell with one copy; longitude cells wrap at
    180 degrees. The largest absolute latitude of the places (one number) sizes the longitude cells.
    Group the result by your keys and take ``min(distance_m)`` for the nearest vertex.
    """
    places = places.where(F.col("place_lng").isNotNull() & F.col("place_lat").isNotNull())
    max_lat = places.agg(F.max(F.abs("place_lat"))).first()[0] or 0.0
    lat_deg, lng_deg = _cell_sizes(radius_m, float(max_lat))
    n_lng = max(1, int(360.0 / lng_deg))  # whole cells, so that the one beside longitude 180 is as wide as the others
    lng_deg = 360.0 / n_lng

    def lat_cell(c):
        return F.floor(F.col(c) / lat_deg).cast("long")

    def lng_cell(c):
        return F.pmod(F.floor((F.col(c) + 180.0) / lng_deg).cast("long"), F.lit(n_lng))

    offsets = F.array(*[F.struct(F.lit(a).alias("dy"), F.lit(b).alias("dx"))
                        for a in (-1, 0, 1) for b in (-1, 0, 1)])
    copies = (places.select("*", F.explode(offsets).alias("__o"))
              .withColumn("__cy", lat_cell("place_lat") + F.col("__o.dy"))
              .withColumn("__cx", F.pmod(lng_cell("place_lng") + F.col("__o.dx"), F.lit(n_lng)))
              .drop("__o").dropDuplicates(["place_id", "__cy", "__cx"]))
    pts = (points.where(F.col("lng").isNotNull() & F.col("lat").isNotNull())
           .withColumn("__cy", lat_cell("lat")).withColumn("__cx", lng_cell("lng")))
    joined = pts.join(copies, ["__cy", "__cx"]).drop("__cy", "__cx")
    d = haversine_m("lng", "lat", "place_lng", "place_lat")
    return joined.withColumn("distance_m", d).where(F.col("distance_m") < radius_m)
