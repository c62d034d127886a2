import os
import tempfile

import pytest

from laneway.__main__ import main, resolve


def test_resolve_rejects_unknown_jobs():
    assert callable(resolve("visits.new_users_per_day"))
    with pytest.raises(SystemExit):
        resolve("visits.no_such_job")
    with pytest.raises(SystemExit):
        resolve("new_users_per_day")


def test_runs_a_job_into_a_new_folder(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    main(["routes.min_trips_by_province", sf_small, "--out", out])
    assert spark.read.parquet(out).columns == ["province_code", "min_trips"]
