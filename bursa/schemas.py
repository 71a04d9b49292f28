"""Declared schemas of the stock topic, the company topic and the two bar collections.

Topic columns are upper case, as the topics declare them; collection columns are lower case.
Spark resolves names case-insensitively by default, so jobs rename in a single ``select`` and
never hold both spellings at once.
"""

from pyspark.sql import types as T

# Record metadata carried beside every topic record: the broker partition and offset.
PARTITION = "kafka_partition"
OFFSET = "kafka_offset"

STOCK_PAYLOAD = T.StructType(
    [
        T.StructField("STOCKID", T.StringType()),
        T.StructField("TICKER", T.StringType()),
        T.StructField("DATE", T.StringType()),
        T.StructField("OPEN", T.DoubleType()),
        T.StructField("HIGH", T.DoubleType()),
        T.StructField("LOW", T.DoubleType()),
        T.StructField("CLOSE", T.DoubleType()),
        T.StructField("VOLUME", T.LongType()),
    ]
)

COMPANY_PAYLOAD = T.StructType(
    [
        T.StructField("COMPANYID", T.StringType()),
        T.StructField("TICKER", T.StringType()),
        T.StructField("NAME", T.StringType()),
        T.StructField("LOGO", T.StringType()),
    ]
)

_METADATA = [
    T.StructField(PARTITION, T.IntegerType()),
    T.StructField(OFFSET, T.LongType()),
]

STOCK_TOPIC = T.StructType(
    [T.StructField("EVENT_TIME", T.TimestampNTZType())] + STOCK_PAYLOAD.fields + _METADATA
)

COMPANY_TOPIC = T.StructType(
    [T.StructField("EVENT_TIME", T.TimestampNTZType())] + COMPANY_PAYLOAD.fields + _METADATA
)

# The keyed bar collection; ``_id`` is the key (declared, not enforced by the store).
STOCK_DOCS = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)
STOCK_DOCS_KEY = "_id"

# A second bar collection written upstream: ``id`` looks like a key but is not unique.
STOCK_PREVIEW = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
    ]
)

# Records as a message queue delivers them (the Kafka source's columns).
RAW_VALUES = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Writer schemas by id, as a schema registry serves them.
SCHEMA_REGISTRY = T.StructType(
    [
        T.StructField("schema_id", T.IntegerType()),
        T.StructField("subject", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("schema", T.StringType()),
    ]
)

# Rename map from topic columns to lower case, in the collection's column order. The key
# keeps its topic name (``stockid``); writing to the collection maps it to ``_id`` by position.
TOPIC_TO_COLLECTION = [
    ("STOCKID", "stockid"),
    ("TICKER", "ticker"),
    ("DATE", "date"),
    ("OPEN", "open"),
    ("HIGH", "high"),
    ("LOW", "low"),
    ("CLOSE", "close"),
    ("VOLUME", "volume"),
]
