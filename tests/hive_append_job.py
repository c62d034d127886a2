"""Run in its own process: a Hive-enabled session appends with dynamic partitions to a Hive-format table."""

import json
import os
import sys

from laneway.session import local_session

base = sys.argv[1]
spark = local_session("hive-append", cores=2, shuffle_partitions=2, extra={
    "spark.sql.catalogImplementation": "hive",
    "spark.sql.warehouse.dir": os.path.join(base, "warehouse"),
    "spark.hadoop.javax.jdo.option.ConnectionURL": f"jdbc:derby:;databaseName={os.path.join(base, 'metastore')};create=true",
})
spark.sql("CREATE TABLE exits (station STRING, passages INT) PARTITIONED BY (day STRING) STORED AS PARQUET")
rows = spark.createDataFrame([("mill", 31, "mon"), ("lake", 12, "tue")], "station string, passages int, day string")
out = sorted(tuple(r) for r in spark.table("exits").collect())
parts = sorted(r[0] for r in spark.sql("SHOW PARTITIONS exits").collect())
print(json.dumps({"rows": out, "parts": parts}))
spark.stop()
