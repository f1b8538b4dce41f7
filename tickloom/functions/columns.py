"""Helpers for adding columns in cases that ``withColumns`` does not cover."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Predicate pushdown copies a projected column's expression into any filter on that column.
    Such filters cannot be pushed past a generator, so the columns are emitted by a single-row generator.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return (
        rows.withColumn("_values", values)
        .selectExpr("*", "inline(array(_values))")
        .drop("_values")
    )
