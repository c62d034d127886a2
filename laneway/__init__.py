"""laneway: composable Spark DataFrame and Structured Streaming jobs for toll-road operations data.

Subpackages:

* ``sources``   - readers for awkward files (padded GBK reports, LIBSVM, header text), JDBC and catalog tables.
* ``sinks``     - file, warehouse-table and JDBC writers.
* ``functions`` - column expressions (tokenising, great-circle distance, map and JSON helpers, UDF registration).
* ``operators`` - DataFrame -> DataFrame building blocks (filters, joins, aggregates, windows, layout).
* ``streaming`` - Structured Streaming jobs over message logs (running counts, change routing).
* ``ml``        - feature engineering and model fitting on ``pyspark.ml``.
* ``plans``     - the named jobs over the operations data set; each takes ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
