"""Profiling a table as loaded: column types and how many values each column holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_table(df: DataFrame) -> DataFrame:
    """Each column's position, simple SQL type and non-NULL count, with the table's row count.

    All counts come from one aggregation; names and types come from the schema.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
    items = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"c{i}").alias("non_null_count"),
                F.col("__rows").alias("row_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.explode(items).alias("p")).select("p.*")
