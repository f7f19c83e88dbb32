"""Row validation with error codes, and routing to publication or quarantine."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A row breaks the rule when ``broken`` is true; ``code`` names the breach.

    A NULL ``broken`` (an unknown comparison) counts as not broken.
    """

    code: str
    broken: Column


def required(column: str, code: str | None = None) -> Rule:
    return Rule(code or f"null_{column}", F.col(column).isNull())


def non_negative(column: str, code: str, nullable: bool = True) -> Rule:
    c = F.col(column)
    return Rule(code, (c < 0) if nullable else (c.isNull() | (c < 0)))


def in_range(column: str, low, high, code: str, nullable: bool = True) -> Rule:
    c = F.col(column)
    outside = (c < low) | (c > high)
    return Rule(code, outside if nullable else (c.isNull() | outside))


def validate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``validation_errors`` (codes in rule order, joined by ``; ``) and ``is_valid``."""
    codes = F.array_compact(
        F.array(*[F.when(F.coalesce(r.broken, F.lit(False)), F.lit(r.code)) for r in rules])
    )
    return df.withColumn("validation_errors", F.array_join(codes, "; ")).withColumn(
        "is_valid", F.col("validation_errors") == ""
    )


def split_valid(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows for publication and rejected rows for quarantine."""
    return staged.where(F.col("is_valid")), staged.where(~F.col("is_valid"))


def validity_counts(staged: DataFrame) -> DataFrame:
    """Source, valid and quarantined counts in one row (zeros on empty input)."""
    return staged.agg(
        F.count(F.lit(1)).alias("source_count"),
        F.count_if(F.col("is_valid")).alias("valid_count"),
        F.count_if(~F.col("is_valid")).alias("quarantined_count"),
    )
