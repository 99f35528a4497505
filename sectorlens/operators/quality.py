"""Constraint checks of the stored market tables.

Parquet enforces no keys, so the stored tables' constraints are checked with
queries before a load publishes anything.  Each rule is one aggregate; all
ten are returned together, zero when nothing breaks the rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOL_MAX = 20
SECTOR_MAX = 50
INDEX_NAME_MAX = 50


def _count_if(df: DataFrame, table: str, rule: str, cond: Column) -> DataFrame:
    return df.agg(F.count_if(cond).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations"
    )


def _repeated_rows(df: DataFrame, table: str, rule: str, keys: list[str]) -> DataFrame:
    """Rows whose non-NULL key occurs more than once."""
    cond = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    groups = df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return groups.where(F.col("_n") > 1).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations")
    ).select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations")


def check_constraints(master: DataFrame, stocks: DataFrame, indices: DataFrame) -> DataFrame:
    """``(table_name, rule, violations)`` for the ten key, not-null, reference and length rules."""
    in_master = stocks.select("symbol").join(
        master.select("symbol").where(F.col("symbol").isNotNull()), "symbol", "left_anti"
    )
    parts = [
        _count_if(master, "stock_master", "symbol_not_null", F.col("symbol").isNull()),
        _count_if(master, "stock_master", "sector_not_null", F.col("sector").isNull()),
        _repeated_rows(master, "stock_master", "symbol_unique", ["symbol"]),
        _count_if(master, "stock_master", "symbol_length", F.char_length("symbol") > SYMBOL_MAX),
        _count_if(master, "stock_master", "sector_length", F.char_length("sector") > SECTOR_MAX),
        _count_if(
            stocks,
            "daily_prices",
            "key_not_null",
            F.col("symbol").isNull() | F.col("trade_date").isNull(),
        ),
        _repeated_rows(stocks, "daily_prices", "key_unique", ["symbol", "trade_date"]),
        in_master.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit("daily_prices").alias("table_name"), F.lit("symbol_in_master").alias("rule"), "violations"
        ),
        _repeated_rows(indices, "sector_index_prices", "key_unique", ["index_name", "trade_date"]),
        _count_if(
            indices, "sector_index_prices", "name_length", F.char_length("index_name") > INDEX_NAME_MAX
        ),
    ]
    return reduce(DataFrame.unionByName, parts)
