"""What changed in the content of resources from one stored version to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonstrata.functions.json_values import field_hashes
from jsonstrata.operators.ordered import previous_value
from jsonstrata.plans.silver import NEWEST_ORDER


def payload_field_changes(history: DataFrame) -> DataFrame:
    """Top-level fields that each new version of a URL added, removed or changed in value.

    Every body is reduced to a hash of each field's value before versions are compared,
    so bodies are neither shuffled nor sorted.  A version that says the same in
    other words has no rows, nor has a URL's first version.
    """
    rows = history.select(
        "source_url", "payload_sha256", "endpoint", "source_observed_at", "ingested_at", field_hashes("payload_json").alias("now")
    )
    pairs = previous_value(rows, ["source_url"], NEWEST_ORDER, "now", "before").where("before is not null")
    names = lambda fields: F.transform(fields, lambda f: f["name"])
    differing = names(F.array_union(F.array_except("now", "before"), F.array_except("before", "now")))
    changed = pairs.select("*", F.explode(F.array_distinct(differing)).alias("key_name"))
    change = (
        F.when(~F.array_contains(names("before"), F.col("key_name")), "added")
        .when(~F.array_contains(names("now"), F.col("key_name")), "removed")
        .otherwise("changed")
    )
    return changed.select(
        "source_url", "payload_sha256", "key_name", "endpoint", change.alias("change"), F.col("source_observed_at").alias("changed_at")
    )
