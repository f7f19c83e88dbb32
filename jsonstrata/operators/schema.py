"""Declared table shapes: conforming rows, adding new columns, filling defaults, declaring tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def add_missing_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Add every declared column the frame lacks, as a typed NULL (old rows read NULL)."""
    missing = {f.name: F.lit(None).cast(f.dataType) for f in schema if f.name not in df.columns}
    return df.withColumns(missing) if missing else df


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows in the declared column order and types; missing columns are added as NULL."""
    df = add_missing_columns(df, schema)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def backfill_defaults(df: DataFrame, defaults: Mapping[str, Column | object]) -> DataFrame:
    """Replace NULLs left by older writers with defaults (a value or a column expression)."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), v if isinstance(v, Column) else F.lit(v)) for c, v in defaults.items()}
    )


def with_comments(schema: T.StructType, comments: Mapping[str, str]) -> T.StructType:
    """The schema with column comments in the field metadata."""
    return T.StructType(
        [
            T.StructField(f.name, f.dataType, f.nullable, {**f.metadata, "comment": comments[f.name]})
            if f.name in comments
            else f
            for f in schema
        ]
    )


def declare_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    path: str,
    required: Sequence[str] = (),
    description: str | None = None,
) -> None:
    """Register a Parquet table at ``path`` in the session catalog if it is not there yet.

    Parquet does not enforce NOT NULL, so ``required`` columns are marked
    non-nullable in the declared schema only; writers check them with the
    gates before publishing.
    """
    if spark.catalog.tableExists(name):
        return
    declared = T.StructType(
        [T.StructField(f.name, f.dataType, f.name not in set(required), f.metadata) for f in schema]
    )
    spark.catalog.createTable(name, path=path, source="parquet", schema=declared, description=description)
