"""Declared schemas and readers of the raw input tables.

Schemas are declared, never inferred, so a file with an extra or re-typed
column fails loudly instead of silently changing the jobs' results.  Every
reader takes the folder that holds the tables; nothing here names a location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One row per final outcome of fetching one detail URL in one ingestion run.
FETCH_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("run_started_at", T.TimestampType()),
        T.StructField("collector_version", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("payload_json", T.StringType()),
        T.StructField("source_observed_at", T.TimestampType()),
        T.StructField("response_bytes", T.LongType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("attempt_count", T.IntegerType()),
        T.StructField("etag", T.StringType()),
        T.StructField("last_modified", T.StringType()),
        T.StructField("error_type", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("is_retriable", T.BooleanType()),
    ]
)

# One row per fetched list page of an endpoint.
LIST_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# Battle rulesets that scope the published battle products.
RULESET_SCHEMA = T.StructType(
    [
        T.StructField("ruleset_id", T.StringType()),
        T.StructField("version_group_name", T.StringType()),
        T.StructField("battle_format", T.StringType()),
        T.StructField("level", T.IntegerType()),
        T.StructField("iv", T.IntegerType()),
        T.StructField("ev_policy", T.StringType()),
        T.StructField("nature_policy", T.StringType()),
        T.StructField("terastalization_enabled", T.BooleanType()),
        T.StructField("rule_version", T.IntegerType()),
    ]
)

# Recorded battles between two creatures.
BATTLE_SCHEMA = T.StructType(
    [
        T.StructField("battle_id", T.LongType()),
        T.StructField("fought_at", T.TimestampType()),
        T.StructField("ruleset_id", T.StringType()),
        T.StructField("first_pokemon_id", T.LongType()),
        T.StructField("second_pokemon_id", T.LongType()),
        T.StructField("first_won", T.BooleanType()),
        T.StructField("turn_count", T.IntegerType()),
    ]
)

# Responses of the detail endpoints (grows with the number of resources) and of
# the small shared lookup endpoints; both have the fetch layout above.
FETCH_TABLES = ("responses", "lookup_responses")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Read one Parquet table under a declared schema."""
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def read_fetches(spark: SparkSession, base_dir: str, tables=FETCH_TABLES) -> DataFrame:
    """All fetch outcomes of the detail and lookup endpoints as one frame.

    Both tables share one layout, so they are read by a single scan: the plan
    has one source instead of a union that the optimizer would duplicate
    joins into.
    """
    return spark.read.schema(FETCH_SCHEMA).parquet(*[table_path(base_dir, t) for t in tables])


def read_list_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "list_pages", LIST_PAGE_SCHEMA)


def read_rulesets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rulesets", RULESET_SCHEMA)


def read_battles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "battles", BATTLE_SCHEMA)
