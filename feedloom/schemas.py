"""Declared schemas of the stored tables and the shapes the jobs produce.

Tables are always read with these schemas, never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

TRADE_COLUMNS = ["symbol", "direction", "quantity", "price", "exchange", "timestamp"]
TRADE_KEY = ["exchange", "direction", "symbol", "timestamp"]

# The stored trade table: price is a double, the id a time-based UUID in text.
TRADE = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

TRADE_DDL = "symbol string, direction string, quantity int, price double, exchange string, timestamp string"

# A received feed line (trade feed and phrase feed share it).
FEED_LINE = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("feed", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

TRADE_WRITE = T.StructType(
    [T.StructField("write_id", T.LongType()), T.StructField("written_at", T.TimestampType())] + list(TRADE.fields)
)

PARAMS = T.MapType(T.StringType(), T.DoubleType())

ITEM = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("params", PARAMS),
    ]
)

SERIES_ITEM = T.StructType(
    [
        T.StructField("collection", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("params", PARAMS),
    ]
)

SERIES_COMMAND = T.StructType(
    [
        T.StructField("put_id", T.LongType()),
        T.StructField("issued_at", T.TimestampType()),
        T.StructField("op", T.StringType()),
        T.StructField("collection", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("items", T.ArrayType(ITEM)),
    ]
)

ITEM_SET = T.StructType(
    [
        T.StructField("set_id", T.LongType()),
        T.StructField("issued_at", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("params", PARAMS),
    ]
)

LOOKUP_REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("symbol", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "trade_lines": FEED_LINE,
    "phrase_lines": FEED_LINE,
    "trade_table": TRADE,
    "trade_writes": TRADE_WRITE,
    "series_items": SERIES_ITEM,
    "series_puts": SERIES_COMMAND,
    "item_sets": ITEM_SET,
    "lookup_requests": LOOKUP_REQUEST,
}
