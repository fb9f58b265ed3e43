"""Declared schemas of every table the library reads or writes.

Every reader passes one of these to ``spark.read.schema(...)`` so that no job
infers a schema from the data, and every writer emits columns in this order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seven fields of one access-log record, in their published order.
LOG_FIELDS = (
    "timestamp",
    "ip",
    "endpoint",
    "user_agent",
    "status_code",
    "response_time",
    "bytes_sent",
)

# One message of the web-logs topic, as a Kafka source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Raw ingest output: the payload's fields, event time still text.
RAW_LOG_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("response_time", T.DoubleType()),
        T.StructField("bytes_sent", T.IntegerType()),
    ]
)

# Curated request log: typed UTC event time plus its UTC date.
CURATED_LOG_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("ip", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("response_time", T.DoubleType()),
        T.StructField("bytes_sent", T.IntegerType()),
        T.StructField("event_date", T.DateType()),
    ]
)

WINDOW_TYPE = T.StructType(
    [
        T.StructField("start", T.TimestampType()),
        T.StructField("end", T.TimestampType()),
    ]
)

# Stored per-(window, endpoint) metrics, as earlier metric jobs wrote them.
ENDPOINT_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("window", WINDOW_TYPE),
        T.StructField("endpoint", T.StringType()),
        T.StructField("request_count", T.LongType()),
        T.StructField("avg_response_time", T.DoubleType()),
        T.StructField("total_requests", T.LongType()),
        T.StructField("response_time_sum", T.DoubleType()),
        T.StructField("response_time_count", T.LongType()),
        T.StructField("event_date", T.DateType()),
    ]
)

# Window metrics with the window flattened, as this library writes them.
ENDPOINT_WINDOW_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("request_count", T.LongType()),
        T.StructField("avg_response_time", T.DoubleType()),
        T.StructField("total_requests", T.LongType()),
        T.StructField("response_time_sum", T.DoubleType()),
        T.StructField("response_time_count", T.LongType()),
        T.StructField("event_date", T.DateType()),
    ]
)

# A listing of a folder with file bytes, the shape of the binaryFile source.
LANDED_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# Saved k-means model: one row per cluster centre.
CENTRES_SCHEMA = T.StructType(
    [
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("request_count", T.DoubleType()),
        T.StructField("avg_response_time", T.DoubleType()),
    ]
)

# Rows of a landed raw-log part file, plus the optional trace column some
# writers add.
PART_FILE_ROW_SCHEMA = T.StructType(
    list(RAW_LOG_SCHEMA.fields) + [T.StructField("trace_id", T.StringType())]
)
