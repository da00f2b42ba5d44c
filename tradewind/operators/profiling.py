"""Table profiles: row counts, column types and null counts, and repeated rows.

Each profile of a table is one global aggregate (one pass, bounded per-task state), and the
per-table results are stacked into rows with ``stack`` rather than collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame, name: str, name_column: str = "relation") -> DataFrame:
    """One row: the relation's name and its number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias(name_column), "rows"
    )


def row_counts(tables: dict[str, DataFrame], name_column: str = "relation") -> DataFrame:
    """Row counts of several relations, one row each."""
    return reduce(
        DataFrame.unionByName,
        [row_count(df, name, name_column) for name, df in tables.items()],
    )


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: type as read, the table's row count and the column's null count."""
    columns = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__nulls_{i}") for i, c in enumerate(columns)],
    )
    types = dict(df.dtypes)
    stacked = wide.select(
        F.col("__rows").alias("rows"),
        F.stack(
            F.lit(len(columns)),
            *[
                x
                for i, c in enumerate(columns)
                for x in (F.lit(c), F.lit(types[c]), F.col(f"__nulls_{i}"))
            ],
        ).alias("column_name", "data_type", "nulls"),
    )
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "data_type",
        "rows",
        F.col("nulls").cast("bigint").alias("nulls"),
    )


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName, [profile_table(df, name) for name, df in tables.items()]
    )


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct whole rows (nulls equal) and repeated rows of one table.

    Grouping on every column counts each distinct row once; partial aggregation removes most
    repeats before the shuffle.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.agg(
        F.sum("copies").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        (F.coalesce(F.col("raw_rows"), F.lit(0)) - F.col("distinct_rows"))
        .cast("bigint")
        .alias("repeated_rows"),
    )


def duplicate_raw_rows(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName, [duplicate_rows(df, name) for name, df in tables.items()]
    )
