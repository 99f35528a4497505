"""Schemas of the landed inputs and of the three stored market tables."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE = DecimalType(12, 2)
RETURN = DecimalType(8, 4)

LANDED_LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)

LISTINGS = StructType([StructField("symbol", StringType()), StructField("sector", StringType())])

TRACKED_INDICES = StructType([StructField("index_name", StringType())])

SECTOR_INDICES = StructType([StructField("sector", StringType()), StructField("index_name", StringType())])

CORPORATE_ACTIONS = StructType(
    [
        StructField("symbol", StringType()),
        StructField("ex_date", DateType()),
        StructField("action", StringType()),
        StructField("amount", DecimalType(12, 4)),
        StructField("announced_at", TimestampType()),
    ]
)

STOCK_MASTER = StructType(
    [StructField("symbol", StringType()), StructField("sector", StringType())]
)

DAILY_PRICES = StructType(
    [
        StructField("symbol", StringType()),
        StructField("trade_date", DateType()),
        StructField("open", PRICE),
        StructField("high", PRICE),
        StructField("low", PRICE),
        StructField("close", PRICE),
        StructField("volume", LongType()),
        StructField("daily_return_pct", RETURN),
    ]
)

SECTOR_INDEX_PRICES = StructType(
    [
        StructField("index_name", StringType()),
        StructField("trade_date", DateType()),
        StructField("open", PRICE),
        StructField("high", PRICE),
        StructField("low", PRICE),
        StructField("close", PRICE),
        StructField("daily_return_pct", RETURN),
    ]
)
