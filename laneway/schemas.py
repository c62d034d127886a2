"""Declared schemas of the operations data set, so readers never infer types."""

from pyspark.sql import types as T

MESSAGE_LOG = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampNTZType()),
    T.StructField("value", T.StringType()),
])

REPORT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.BinaryType()),
])

ROUTE_FREQ = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("en_raw_name", T.StringType()),
    T.StructField("ex_raw_name", T.StringType()),
    T.StructField("province_code", T.StringType()),
    T.StructField("trips", T.LongType()),
])

TOLL_STATIONS = T.StructType([
    T.StructField("raw_name", T.StringType()),
    T.StructField("province_code", T.StringType()),
    T.StructField("station_name", T.StringType()),
])

STATION_LOCATIONS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("station", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])

DIRECTION_RESPONSES = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("response_xml", T.StringType()),
])

SERVICE_AREAS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("province_code", T.StringType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])

TASK_QUEUE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("is_deal", T.IntegerType()),
    T.StructField("payload", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

COLUMN_COMMENTS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("comments", T.StringType()),
])

SAMPLE_LINES = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

DECLARED = {
    "visit_messages": MESSAGE_LOG,
    "change_messages": MESSAGE_LOG,
    "toll_report_lines": REPORT_LINES,
    "route_freq": ROUTE_FREQ,
    "toll_stations": TOLL_STATIONS,
    "station_locations": STATION_LOCATIONS,
    "direction_responses": DIRECTION_RESPONSES,
    "service_areas": SERVICE_AREAS,
    "task_queue": TASK_QUEUE,
    "column_comments": COLUMN_COMMENTS,
    "sample_lines": SAMPLE_LINES,
}
