"""Processed CSV output: the hand-off format between cleaning and loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from sectorlens.schemas import DAILY_PRICES, SECTOR_INDEX_PRICES

CSV_OPTIONS = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# An empty field is NULL and a quoted empty one is empty text; the reader tells them apart only
# if NULL has a mark of its own, which no field holds.
READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\ufffe", "multiLine": "true"}


def write_processed_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a header-bearing CSV folder, replacing earlier content.

    Dates are ``yyyy-MM-dd``, decimals keep their scale, NULL is an empty
    field and text with commas or quotes is quoted (quotes doubled).
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_processed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`write_processed_csv` with the table's schema.

    Columns are found by the names in the header, whatever their order; others are left out.
    """
    header = spark.read.options(**READ_OPTIONS).csv(path).columns
    missing = set(schema.names) - set(header)
    if missing:
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    found = StructType([schema[c] if c in schema.names else StructField(c, StringType()) for c in header])
    return spark.read.options(**READ_OPTIONS).schema(found).csv(path).select(*schema.names)


def write_cleaned_tables(
    spark: SparkSession, stock_bars: DataFrame, index_bars: DataFrame, out_dir: str
) -> DataFrame:
    """Write both cleaned tables as CSV folders; returns ``folder, rows`` per folder."""
    outputs = [
        ("daily_prices", stock_bars, DAILY_PRICES),
        ("sector_index_prices", index_bars, SECTOR_INDEX_PRICES),
    ]
    rows = []
    for folder, df, schema in outputs:
        path = f"{out_dir.rstrip('/')}/{folder}"
        write_processed_csv(df, path)
        rows.append((folder, read_processed_csv(spark, path, schema).count()))
    return spark.createDataFrame(rows, "folder string, rows bigint")
