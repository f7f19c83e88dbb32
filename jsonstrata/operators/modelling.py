"""Dimensional-modelling operators: nesting, pivots, products, buckets, dense pairs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nest_sorted(df: DataFrame, keys: Sequence[str], fields: Mapping[str, Column], alias: str) -> DataFrame:
    """Children collected into an array of structs sorted by its fields left to right.

    Duplicates are kept.  Use only for bounded child sets (a handful per key).
    """
    item = F.struct(*[c.alias(n) for n, c in fields.items()])
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(item)).alias(alias))


def pivot_with_total(df: DataFrame, key: str, name: str, value: str, names: Mapping[str, str], total: str) -> DataFrame:
    """Named values as columns (by MAX) plus the sum over all of a key's rows.

    One aggregation with a CASE per column: a single shuffle, where ``pivot``
    would plan an extra job to find the distinct names.
    """
    return df.groupBy(key).agg(
        *[F.max(F.when(F.col(name) == F.lit(n), F.col(value))).alias(c) for n, c in names.items()],
        F.sum(value).alias(total),
    )


def group_product(df: DataFrame, keys: Sequence[str], weight: str, alias: str) -> DataFrame:
    """Product of a group's weights as DOUBLE (2 x 2 = 4, 2 x 0.5 = 1, any 0 gives 0)."""
    return df.groupBy(*keys).agg(F.product(F.col(weight).cast(T.DoubleType())).alias(alias))


def collect_buckets(df: DataFrame, key: str, item: Column, buckets: Mapping[str, Column]) -> DataFrame:
    """One sorted array per bucket predicate; rows in no bucket are left out; empty is []."""
    return df.groupBy(key).agg(
        *[F.sort_array(F.collect_list(F.when(pred, item))).alias(name) for name, pred in buckets.items()]
    )


def dense_pairs(domain: DataFrame, left_prefix: str, right_prefix: str) -> DataFrame:
    """Every ordered pair of domain rows, self-pairs included (n squared rows).

    The dense matrix is the product being published, so every pair is wanted.
    Spark broadcasts one side only when it knows that it is small.
    """
    left = domain.select(*[F.col(c).alias(f"{left_prefix}{c}") for c in domain.columns])
    right = domain.select(*[F.col(c).alias(f"{right_prefix}{c}") for c in domain.columns])
    return left.crossJoin(right)
