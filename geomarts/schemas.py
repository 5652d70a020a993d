"""Declared schemas and column lists shared by every stage.

Nothing is inferred from data: raw feeds are read with these schemas so that a
day with missing fields or a malformed file cannot change the shape of what
later stages see.
"""

from pyspark.sql import types as T

# The event payload fields, in the order the feeds deliver them.
PAYLOAD_FIELDS = [
    ("datetime", T.StringType()),
    ("message", T.StringType()),
    ("message_from", T.LongType()),
    ("message_group", T.LongType()),
    ("message_id", T.LongType()),
    ("message_to", T.LongType()),
    ("message_ts", T.StringType()),
    ("reaction_from", T.StringType()),
    ("reaction_type", T.StringType()),
    ("subscription_channel", T.LongType()),
    ("user", T.StringType()),
]
PAYLOAD_NAMES = [name for name, _ in PAYLOAD_FIELDS]
INT_PAYLOAD_NAMES = [name for name, t in PAYLOAD_FIELDS if isinstance(t, T.LongType)]

PAYLOAD_TYPE = T.StructType([T.StructField(n, t) for n, t in PAYLOAD_FIELDS])

# Raw delivery: nested payload plus type, position and delivery day.
RAW_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event", PAYLOAD_TYPE),
        T.StructField("event_type", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("date", T.DateType()),
    ]
)

# Event-store row: the payload unnested to one column per field.
STORE_COLUMNS = PAYLOAD_NAMES + ["event_type", "lat", "lon", "date"]
STORE_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in PAYLOAD_FIELDS]
    + [
        T.StructField("event_type", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("date", T.DateType()),
    ]
)

EVENT_LINES_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("line", T.StringType())]
)

CITIES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("geo_lat", T.StringType()),
        T.StructField("geo_lon", T.StringType()),
        T.StructField("timezone", T.StringType()),
    ]
)

# The three event types the marts understand.
KNOWN_TYPES = ["message", "reaction", "subscription"]

# Flat, typed event: one row per deduplicated event of a known type.
FLAT_COLUMNS = [
    "event_type",
    "date",
    "user_id",
    "event_ts",
    "message_id",
    "peer_id",
    "group_id",
    "channel_id",
    "lat",
    "lon",
]

GEOCODED_COLUMNS = [
    "user_id",
    "message_id",
    "date",
    "event_ts",
    "effective_ts",
    "lat",
    "lon",
    "city",
]

# Event order of a user's located messages: ascending on these, NULLs first.
EVENT_ORDER = ["effective_ts", "message_id", "date", "lat", "lon"]
