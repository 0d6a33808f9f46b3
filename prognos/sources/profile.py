"""Table profiles and schema listings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and top-level column count of each named table (one job per table)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table"), F.col("row_count"), F.lit(len(df.columns)).cast("int").alias("column_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def schema_describe(spark: SparkSession, df: DataFrame, column: str | None = None) -> DataFrame:
    """One row per column: 0-based position, exact name, SQL type name and nullability."""
    rows = [
        (i, f.name, f.dataType.simpleString(), bool(f.nullable))
        for i, f in enumerate(df.schema.fields)
        if column is None or f.name == column
    ]
    schema = T.StructType([
        T.StructField("position", T.IntegerType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
        T.StructField("nullable", T.BooleanType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def control_totals(stored: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: its type, rows, values present, and the sum of its numbers or the characters of its texts."""
    parts = []
    for name, df in stored.items():
        figures, entries = [F.count(F.lit(1)).alias("rows")], []
        for i, f in enumerate(df.schema.fields):
            text, c = isinstance(f.dataType, T.StringType), F.col(f"`{f.name}`")
            figures += [F.count(c).alias(f"present{i}"),
                        (F.coalesce(F.sum(F.char_length(c)), F.lit(0)) if text else F.sum(c.cast("double"))).alias(f"sum{i}")]
            entries.append(F.struct(
                F.lit(name).alias("table"), F.lit(f.name).alias("column"), F.lit(i).alias("position"),
                F.lit(f.dataType.simpleString()).alias("type"), "rows", F.col(f"present{i}").alias("present"),
                (F.lit(None) if text else F.col(f"sum{i}")).cast("double").alias("total"),
                (F.col(f"sum{i}") if text else F.lit(None)).cast("bigint").alias("characters")))
        parts.append(df.agg(*figures).select(F.inline(F.array(*entries))))
    return reduce(DataFrame.unionByName, parts)
