"""Stored driving-direction responses (XML) parsed into path point lists with ``from_xml``.

A response holds ``status`` (1 ok) and ``route/paths/path`` alternatives; each path has ``steps/step``
elements whose direct ``polyline`` child is ``lng,lat;lng,lat;...``. Polylines nested deeper (traffic
``tmcs``) are not part of the schema and so are ignored.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laneway.operators.layout import compute_once, materialize

RESPONSE_SCHEMA = (
    "status STRING, "
    "route STRUCT<paths: STRUCT<path: ARRAY<STRUCT<steps: STRUCT<step: "
    "ARRAY<STRUCT<instruction: STRING, road: STRING, polyline: STRING>>>>>>>"
)


def parse_response(xml: Column) -> Column:
    return F.from_xml(xml, RESPONSE_SCHEMA)


def path_point_texts(path: Column) -> Column:
    """A path's points as text, step polylines in order, every repeat of an earlier point removed."""
    steps = path["steps"]["step"]
    pieces = F.flatten(F.transform(F.filter(steps, lambda s: s["polyline"].isNotNull()),
                                   lambda s: F.split(s["polyline"], ";")))
    return F.array_distinct(F.filter(pieces, lambda p: p != ""))


def to_points(texts: Column) -> Column:
    """``lng,lat`` texts to (lng, lat) double structs."""
    return F.transform(texts, lambda p: F.struct(
        F.split(p, ",").getItem(0).try_cast("double").alias("lng"),
        F.split(p, ",").getItem(1).try_cast("double").alias("lat")))


def successful_paths(responses: DataFrame, xml_col: str = "response_xml") -> DataFrame:
    """Responses with status 1 and at least one path, with ``paths``: the parsed path array."""
    parsed = compute_once(responses, {"__r": parse_response(F.col(xml_col))})
    paths = F.col("__r.route.paths.path")
    return (parsed.where((F.trim(F.col("__r.status")) == "1") & (F.size(paths) > 0))
            .withColumn("paths", paths).drop("__r"))


def latest_successful(responses: DataFrame, key: str = "trip_id", time_col: str = "requested_at") -> DataFrame:
    """Each key's latest successful response.

    ``max_by`` over a struct is an ordinary aggregate, combined map-side, so a key fetched many times
    is reduced per task before the shuffle.
    """
    ok = successful_paths(responses)
    cols = [c for c in ok.columns if c != key]
    latest = ok.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(time_col)).alias("__l"))
    return latest.select(key, "__l.*")


def fetch_directions(trips: DataFrame, open_fetcher: Callable[[], Callable[[str, str], str | None]],
                     origin: str = "origin", destination: str = "destination") -> DataFrame:
    """Fetch a direction response for each row and keep it beside the row, in a ``response_xml`` column.

    ``open_fetcher`` is called once for each task and returns a function of (origin, destination), each "lng,lat",
    which returns the response's XML; so one connection serves many rows. A request that raises an exception leaves a null
    response, and the others go on. The result is kept in the session's checkpoint folder, so that later
    steps do not ask again.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fetch = open_fetcher()

        def attempt(start: str, end: str) -> str | None:
            try:
                return fetch(start, end)
            except Exception as error:
                logging.getLogger(__name__).warning("no directions from %s to %s: %s", start, end, error)
                return None

        for rows in batches:
            yield rows.assign(response_xml=[attempt(o, d) for o, d in zip(rows[origin], rows[destination])])

    schema = T.StructType([*trips.schema.fields, T.StructField("response_xml", T.StringType())])
    return materialize(trips.mapInPandas(run, schema), checkpoint=True)
