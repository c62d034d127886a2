import os
import tempfile

import pytest

from laneway.plans.warehouse import export_routes_csv
from laneway.schemas import ROUTE_FREQ
from laneway.sinks import files as file_sinks


def test_text_sink_bzip2_round_trip(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="bz-"), "out")
    rows = [("",), ("第一行",), ("tail  ",), ("one\rtwo\r",)]
    file_sinks.write_text(spark.createDataFrame(rows, "value string").coalesce(1), path, compression="bzip2")
    assert any(f.endswith(".bz2") for f in os.listdir(path))
    assert [r.value for r in spark.read.option("lineSep", "\n").text(path).collect()] == [r[0] for r in rows]


def test_csv_keeps_line_ends_quotes_and_empty_names(spark, tmp_path):
    names = ["a\nb", "c\rd", "", None, ' x "q",\\ ', "e\r\nf"]
    data = str(tmp_path / "data")
    routes = spark.createDataFrame([(n, name, "exit", "33", n) for n, name in enumerate(names)], ROUTE_FREQ)
    routes.write.parquet(f"{data}/route_freq.parquet")
    found = export_routes_csv(spark, data, str(tmp_path / "csv")).collect()
    assert {int(r.id): r.en_raw_name for r in found} == dict(enumerate(names))
