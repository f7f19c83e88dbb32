"""Laying out files so that lookups by any of several columns skip most of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each column is cut into 2**BITS ranges with about as many rows each.
BITS = 6


def _range_number(column: str, cuts: list) -> Column:
    """Number of cuts below the value; missing values belong to the first range."""
    return F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c < F.col(column))) if cuts else F.lit(0)


def clustered(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` dealt and sorted for writing so that each file covers a small range of every column.

    With one column, files hold consecutive ranges of it.  With several, rows follow
    a space-filling curve that takes a bit of each column's range number in turn
    (Z-order), so a filter on any one of them skips most files.
    """
    if len(columns) == 1:
        return df.repartitionByRange(*columns).sortWithinPartitions(*columns)
    shares = [i / 2**BITS for i in range(1, 2**BITS)]
    quantiles = df.agg(*[F.percentile_approx(c, shares, 10_000).alias(c) for c in columns]).first()
    numbers = [_range_number(c, sorted(set(quantiles[c] or []))) for c in columns]
    bits = [F.shiftleft(F.shiftright(n, b).bitwiseAND(1), b * len(columns) + i) for b in range(BITS) for i, n in enumerate(numbers)]
    placed = df.withColumn("_curve", sum(bits[1:], bits[0]))
    return placed.repartitionByRange("_curve", *columns).sortWithinPartitions("_curve", *columns).drop("_curve")
