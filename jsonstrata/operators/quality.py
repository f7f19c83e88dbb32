"""Data-quality counts, gates and referential checks.

Every check is one grouped scan: counts per key first (partial aggregation),
then a global sum, so a gate reads its table once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jsonstrata.functions.columns import any_null


def count_null_rows(df: DataFrame, required: Sequence[str]) -> Column:
    """Aggregate: rows (not cells) with a NULL in any required column."""
    return F.count_if(any_null(*required))


def count_violations(predicate: Column) -> Column:
    """Aggregate: rows where ``predicate`` is true; an unknown (NULL) result passes."""
    return F.count_if(F.coalesce(predicate, F.lit(False)))


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def count_surplus_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: sum of ``n - 1`` over repeated keys (three copies count 2)."""
    return key_counts(df, keys).agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("surplus_count"))


def count_repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: number of keys occurring more than once (three copies count 1)."""
    return key_counts(df, keys).agg(F.count_if(F.col("n") > 1).alias("repeated_key_count"))


def check_table(
    df: DataFrame,
    required: Sequence[str],
    range_broken: Column | None,
    keys: Sequence[str],
    duplicates: str = "surplus",
) -> DataFrame:
    """Gate counts of one table in a single grouped scan.

    Returns one row with ``technical_null_count``, ``range_violation_count`` and
    ``duplicate_count``.  ``duplicates`` is ``"surplus"`` (sum of n - 1) or
    ``"repeated"`` (keys with n > 1).  Empty input gives zeros.
    """
    broken = F.coalesce(range_broken, F.lit(False)) if range_broken is not None else F.lit(False)
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(any_null(*required)).alias("nulls"),
        F.count_if(broken).alias("ranges"),
    )
    dup = F.sum(F.col("n") - 1) if duplicates == "surplus" else F.count_if(F.col("n") > 1)
    return per_key.agg(
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("bigint").alias("technical_null_count"),
        F.coalesce(F.sum("ranges"), F.lit(0)).cast("bigint").alias("range_violation_count"),
        F.coalesce(dup, F.lit(0)).cast("bigint").alias("duplicate_count"),
    )


def find_orphans(left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str], skip_nulls: bool = False) -> DataFrame:
    """Rows of ``left`` with no matching row in ``right`` (a NULL key never matches)."""
    if skip_nulls:
        left = left.where(~any_null(*left_keys))
    r = right.select(*[F.col(rk).alias(lk) for lk, rk in zip(left_keys, right_keys)]).distinct()
    return left.join(r, list(left_keys), "left_anti")


def check_cardinality(parents: DataFrame, children: DataFrame, key: str, expected: int) -> DataFrame:
    """Parents whose number of child rows is not ``expected`` (zero children included)."""
    counts = children.groupBy(key).agg(F.count(F.lit(1)).alias("child_count"))
    return (
        parents.join(counts, key, "left")
        .withColumn("child_count", F.coalesce("child_count", F.lit(0)))
        .where(F.col("child_count") != expected)
    )


def rule_report(violations: dict[str, DataFrame]) -> DataFrame:
    """``rule_name, violation_count`` for each rule with at least one violating row."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("violation_count")).select(F.lit(name).alias("rule_name"), "violation_count")
        for name, df in violations.items()
    ]
    return reduce(DataFrame.unionByName, frames).where(F.col("violation_count") > 0)


def flag_duplicate_keys(df: DataFrame, keys: Sequence[str], out: str = "key_occurrences") -> DataFrame:
    """Add how many rows share each row's key; NULL keys form one group.

    Counts aggregate partially and join back on a null-safe match, so a key
    held by a large share of the rows is not gathered in one task.
    """
    tagged = [f"__k{i}" for i in range(len(keys))]
    counts = df.groupBy(*[F.col(k).alias(t) for k, t in zip(keys, tagged)]).agg(F.count(F.lit(1)).alias(out))
    cond = reduce(lambda a, b: a & b, [df[k].eqNullSafe(counts[t]) for k, t in zip(keys, tagged)])
    return df.join(counts, cond, "left").drop(*tagged)
