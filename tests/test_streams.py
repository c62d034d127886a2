import os
import shutil
import tempfile

import pytest
from laneway.plans import visits
from laneway.streaming import visits as vs
from laneway.streaming.sources import log_folder_stream

ONCE = {"availableNow": True}


def _split_files(spark, table_path, n):
    """Write the table as n Parquet files ordered by offset, returned in order."""
    out = tempfile.mkdtemp(prefix="log-split-")
    (spark.read.parquet(table_path).repartitionByRange(n, "msg_offset", "kafka_partition")
     .sortWithinPartitions("kafka_partition", "msg_offset").write.mode("overwrite").parquet(out + "/all"))
    return sorted(os.path.join(out, "all", f) for f in os.listdir(out + "/all") if f.endswith(".parquet"))


def _run_in_two_parts(spark, files, start):
    """Land the first half of the files, run to completion, land the rest and restart from the checkpoint."""
    live, run = tempfile.mkdtemp(prefix="live-"), tempfile.mkdtemp(prefix="run-")
    half = len(files) // 2
    for part in (files[:half], files[half:]):
        for f in part:
            shutil.copy(f, live)
        q = start(log_folder_stream(spark, live, max_files_per_trigger=1), run + "/out", run + "/ckpt")
        q.awaitTermination()
        assert q.exception() is None
    return run + "/out"


@pytest.fixture(scope="module")
def visit_files(spark, sf_mid):
    return _split_files(spark, f"{sf_mid}/visit_messages.parquet", 6)


@pytest.fixture(scope="module")
def visit_table(spark, sf_mid):
    return spark.read.parquet(f"{sf_mid}/visit_messages.parquet")


def test_running_word_count_equals_batch_count(spark, sf_mid, visit_files):
    out = _run_in_two_parts(spark, visit_files, lambda s, o, c: vs.start_running_word_count(s, o, c, ONCE))
    got = {r.token: r["count"] for r in vs.latest_word_counts(spark, out).collect()}
    want = {r.token: r["count"] for r in visits.visit_word_count(spark, sf_mid).collect()}
    assert got == want
