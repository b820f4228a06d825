"""Column layout of the click log and its companion tables."""

from pyspark.sql import types as T

# The eight columns of the click log, in table order.
EVENT_COLUMNS = [
    "event_time",
    "event_type",
    "product_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
]

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_session", T.StringType()),
    ]
)

# Columns a correction batch carries besides the event itself.
UPDATE_EXTRA_COLUMNS = ["batch_id", "batch_time", "change_reason"]

# Landed lines: the file and line they came from, then every event field as text.
LANDING_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in EVENT_COLUMNS]
)

# The event types the funnel knows, in funnel order.
FUNNEL_STEPS = ["view", "cart", "purchase"]
