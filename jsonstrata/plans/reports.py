"""Operational and analytical reports over fetches, the raw history and the products.

Each function takes DataFrames and returns one; none collects data to the
driver.  Ordered outputs (run history, previews) sort only where the order is
the feature.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jsonstrata.functions.columns import content_hash, utc_day
from jsonstrata.operators.ordered import max_before, next_value, previous_value, running_sum, with_buckets
from jsonstrata.operators.versioning import latest_per_key
from jsonstrata.plans.raw import BATCH_KEYS, first_broken_rule
from jsonstrata.plans.silver import NEWEST_ORDER

FETCH_COLUMNS = [
    "run_id", "run_started_at", "collector_version", "endpoint", "source_url", "http_status", "payload_json",
    "source_observed_at", "response_bytes", "duration_ms", "attempt_count", "etag", "last_modified",
    "error_type", "error_message", "is_retriable",
]


# ---------------------------------------------------------------- raw history


def version_counts(history: DataFrame) -> DataFrame:
    """Per endpoint: stored versions and distinct resources (URLs)."""
    return history.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("versions"), F.count_distinct("source_url").alias("resources")
    )


def null_profile(fetches: DataFrame, columns: Sequence[str] = FETCH_COLUMNS) -> DataFrame:
    """Per endpoint and column: the endpoint's row count and the column's NULL count.

    One grouped scan computes every column's count; the wide row is then
    unpivoted into one row per column.
    """
    wide = fetches.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.col(c).isNull()).alias(f"n__{c}") for c in columns],
    )
    return wide.unpivot(["endpoint", "row_count"], [f"n__{c}" for c in columns], "column_name", "null_count").select(
        "endpoint", F.regexp_replace("column_name", "^n__", "").alias("column_name"), "row_count", "null_count"
    )


def resource_version_history(history: DataFrame) -> DataFrame:
    """Validity interval of every stored version: from its observation to the next version's.

    Numbering and the next version come from bucketed ordered operators, so a
    URL with very many versions is not ordered inside one task.
    """
    rows = history.select("source_url", "payload_sha256", "endpoint", *[c for c in NEWEST_ORDER if c != "payload_sha256"])
    rows, hot = with_buckets(rows.withColumn("__one", F.lit(1)), ["source_url"], NEWEST_ORDER)
    numbered = running_sum(rows, ["source_url"], NEWEST_ORDER, "__one", "version_number", bucketed=True, hot=hot)
    nxt = numbered.withColumn("__me", F.struct("source_observed_at", "payload_sha256"))
    with_next = next_value(nxt, ["source_url"], NEWEST_ORDER, "__me", "__next", bucketed=True, hot=hot).withColumns(
        {"valid_to": F.col("__next.source_observed_at"), "__next_sha": F.col("__next.payload_sha256")}
    )
    return with_next.select(
        "source_url",
        "payload_sha256",
        "endpoint",
        F.col("version_number").cast(T.IntegerType()).alias("version_number"),
        F.col("source_observed_at").alias("valid_from"),
        "valid_to",
        F.col("__next_sha").isNull().alias("is_current"),
    )


DEFAULT_AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def latest_state_as_of(history: DataFrame, instant: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per URL, the newest stored version observed at or before ``instant``."""
    rows = history.where(F.col("source_observed_at") <= F.lit(instant)).select(
        "source_url", "endpoint", "payload_sha256", "source_observed_at", "ingested_at"
    )
    return latest_per_key(rows, ["source_url"], NEWEST_ORDER).select(
        "source_url", "endpoint", "payload_sha256", "source_observed_at"
    )


def duplicate_id_urls(newest: DataFrame) -> DataFrame:
    """Payload ids carried by the ``newest`` versions of more than one URL of an endpoint."""
    idv = F.from_json("payload_json", "id VARIANT").getField("id")
    is_int = F.schema_of_variant(idv).isin("TINYINT", "SMALLINT", "INT", "BIGINT")
    ids = newest.select("endpoint", "source_url", F.when(is_int, F.variant_get(idv, "$", "bigint")).alias("id"))
    return (
        ids.where(F.col("id").isNotNull())
        .groupBy("endpoint", "id")
        .agg(F.count(F.lit(1)).alias("url_count"), F.sort_array(F.collect_list("source_url")).alias("urls"))
        .where(F.col("url_count") > 1)
    )


def localized_text_coverage(newest: DataFrame) -> DataFrame:
    """Per endpoint and language: current resources with a name in it, and name entries."""
    names = F.from_json("payload_json", "names ARRAY<STRUCT<language: STRUCT<name: STRING>>>").getField("names")
    entries = newest.select("endpoint", "source_url", F.explode(names).alias("n")).select(
        "endpoint", "source_url", F.col("n.language.name").alias("language_code")
    )
    return (
        entries.where(F.col("language_code").isNotNull())
        .groupBy("endpoint", "language_code")
        .agg(F.count_distinct("source_url").alias("resources"), F.count(F.lit(1)).alias("entries"))
    )


def payload_key_drift(history: DataFrame) -> DataFrame:
    """Top-level JSON keys per endpoint: versions carrying each, first and last seen."""
    keys = F.array_distinct(F.json_object_keys("payload_json"))
    return (
        history.select("endpoint", "source_observed_at", F.explode(keys).alias("key_name"))
        .groupBy("endpoint", "key_name")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("source_observed_at").alias("first_seen"),
            F.max("source_observed_at").alias("last_seen"),
        )
    )


# ---------------------------------------------------------------- fetch outcomes


def fetch_health_by_endpoint(fetches: DataFrame) -> DataFrame:
    """Daily (UTC) fetch reliability per endpoint."""
    return (
        fetches.where(F.col("source_observed_at").isNotNull())
        .groupBy("endpoint", utc_day("source_observed_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("error_type").isNotNull()).alias("failures"),
            F.count_if(F.col("is_retriable")).alias("retriable_failures"),
            F.count_if(F.col("http_status") == 429).alias("rate_limited"),
            F.sum(F.col("attempt_count").cast(T.LongType()) - 1).alias("extra_attempts"),
            F.avg("duration_ms").alias("mean_duration_ms"),
        )
    )


def stale_resources(fetches: DataFrame) -> DataFrame:
    """URLs whose latest fetch failed, with the latest successful observation.

    One grouped pass: the latest row per URL is a ``max`` over
    ``(observed, is_failure, ...)`` so a failure wins a tie.
    """
    failed = F.col("error_type").isNotNull()
    per_url = (
        fetches.where(F.col("source_observed_at").isNotNull())
        .groupBy("source_url")
        .agg(
            F.max(F.struct("source_observed_at", failed.alias("failed"), "error_type", "endpoint")).alias("last"),
            F.max(F.when(~failed, F.col("source_observed_at"))).alias("last_success_at"),
        )
    )
    return per_url.where("last.failed").select(
        "source_url",
        F.col("last.endpoint").alias("endpoint"),
        F.col("last.error_type").alias("last_error_type"),
        F.col("last.source_observed_at").alias("last_attempt_at"),
        "last_success_at",
    )


def distinct_resources_approx(fetches: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct URLs and distinct (URL, body) pairs per endpoint (HyperLogLog++)."""
    ok = fetches.where(F.col("error_type").isNull())
    return ok.groupBy("endpoint").agg(
        F.approx_count_distinct("source_url", relative_error).alias("urls"),
        F.approx_count_distinct(F.xxhash64("source_url", "payload_json"), relative_error).alias("bodies"),
    )


def fetch_latency_quantiles(fetches: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 fetch duration per endpoint, with the exact sample count."""
    q = F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        fetches.where(F.col("duration_ms").isNotNull())
        .groupBy("endpoint")
        .agg(F.count(F.lit(1)).alias("samples"), q.alias("q"))
        .select(
            "endpoint",
            "samples",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p95"),
            F.col("q")[2].alias("p99"),
        )
    )


def reverted_versions(fetches: DataFrame) -> DataFrame:
    """URLs whose observed body went back to an earlier text.

    Consecutive equal bodies collapse into one sighting, so every sighting of
    a hash after its first is a return to an earlier, non-adjacent body:
    ``revert_count = sightings - distinct hashes``.
    """
    ok = fetches.where(F.col("error_type").isNull() & F.col("source_observed_at").isNotNull()).select(
        "source_url", "endpoint", "source_observed_at", content_hash("payload_json").alias("h")
    )
    # Previous body of the same URL, balanced even for a URL fetched far more often than others.
    starts = previous_value(ok, ["source_url"], ["source_observed_at", "h"], "h", "prev").withColumn(
        "starts", F.col("prev").isNull() | (F.col("prev") != F.col("h"))
    )
    per_url = starts.groupBy("source_url").agg(
        F.first("endpoint").alias("endpoint"),
        F.count_if("starts").alias("sightings"),
        F.count_distinct("h").alias("distinct_bodies"),
    )
    return per_url.select(
        "source_url", "endpoint", (F.col("sightings") - F.col("distinct_bodies")).alias("revert_count"), "distinct_bodies"
    ).where(F.col("revert_count") > 0)


def change_rate_by_run(fetches: DataFrame) -> DataFrame:
    """Per run and endpoint: fetched bodies that were new, changed, unchanged or failed.

    A success is compared with the last success of the same URL in an earlier
    run (by ``run_started_at``).  Successes are first collapsed to one row per
    (URL, run) holding that run's last body, so the ordered step runs over
    runs, not fetches.
    """
    ok = fetches.where(F.col("error_type").isNull()).select(
        "run_id", "endpoint", "source_url", "run_started_at", "source_observed_at", content_hash("payload_json").alias("h")
    )
    per_run = ok.groupBy("source_url", "run_id", "run_started_at").agg(
        F.max(F.struct("source_observed_at", "h")).alias("last")
    )
    # Most recent success (by observation) among runs that started strictly earlier; balanced
    # even for a URL that a watcher fetches in many more runs than the others.
    prev = max_before(
        per_run.withColumn("t", F.unix_micros("run_started_at")), ["source_url"], "t", "last", "prev"
    ).select(
        "source_url",
        "run_id",
        "run_started_at",
        F.col("prev.h").alias("prev_h"),
        F.col("prev").isNotNull().alias("seen_before"),
    )
    classified = ok.join(prev, ["source_url", "run_id", "run_started_at"], "left").select(
        "run_id",
        "endpoint",
        F.when(~F.coalesce("seen_before", F.lit(False)), "new").when(F.col("h").eqNullSafe(F.col("prev_h")), "unchanged").otherwise(
            "changed"
        ).alias("kind"),
    )
    failed = fetches.where(F.col("error_type").isNotNull()).select("run_id", "endpoint", F.lit("failed").alias("kind"))
    return (
        classified.unionByName(failed)
        .groupBy("run_id", "endpoint")
        .agg(
            F.count_if(F.col("kind") == "new").alias("new_count"),
            F.count_if(F.col("kind") == "changed").alias("changed_count"),
            F.count_if(F.col("kind") == "unchanged").alias("unchanged_count"),
            F.count_if(F.col("kind") == "failed").alias("failed_count"),
        )
    )


# ---------------------------------------------------------------- ingestion ledger


def ingestion_summary(fetches: DataFrame, checks: DataFrame, history: DataFrame, discovered: DataFrame) -> DataFrame:
    """The run ledger: per run and endpoint, counts and a final status."""
    per_batch = fetches.groupBy(*BATCH_KEYS).agg(
        F.count_if(F.col("error_type").isNull()).alias("fetched_count"),
        F.count_if(F.col("error_type").isNotNull()).alias("failed_count"),
    )
    verdict = checks.select(*BATCH_KEYS, F.col("passed"), first_broken_rule(checks).alias("broken_rule"))
    inserted = history.groupBy(*BATCH_KEYS).agg(F.count(F.lit(1)).alias("inserted_count"))
    listing = discovered.select(*BATCH_KEYS, "list_count", "page_count", "discovered_count")
    joined = (
        per_batch.join(verdict, BATCH_KEYS, "left")
        .join(inserted, BATCH_KEYS, "left")
        .join(listing, BATCH_KEYS, "left")
    )
    rejected = F.coalesce(~F.col("passed"), F.lit(False))
    no_pages = F.col("page_count").isNull()
    return joined.select(
        *BATCH_KEYS,
        F.when(rejected, "FAILED").when(F.col("failed_count") > 0, "PARTIAL").otherwise("SUCCESS").alias("status"),
        F.when(no_pages, F.lit(0).cast(T.LongType())).otherwise(F.col("list_count")).alias("list_count"),
        F.coalesce("page_count", F.lit(0).cast(T.LongType())).alias("page_count"),
        F.coalesce("discovered_count", F.lit(0).cast(T.LongType())).alias("discovered_count"),
        "fetched_count",
        F.coalesce("inserted_count", F.lit(0).cast(T.LongType())).alias("inserted_count"),
        "failed_count",
        F.when(rejected, F.col("broken_rule")).alias("error_message"),
    )


def raw_load_outcome(fetches: DataFrame, checks: DataFrame, history: DataFrame, allow_partial: bool = False) -> DataFrame:
    """Per run, what its load stored and whether it ends as failed.

    An endpoint has failed when one of its fetches did or its batch is rejected.  Any such
    endpoint fails the load, unless partial loads are allowed; what the others
    store stays the same.
    """
    stored = history.groupBy(*BATCH_KEYS).agg(F.count(F.lit(1)).alias("stored"))
    batches = fetches.groupBy(*BATCH_KEYS).agg(F.count("error_type").alias("failed"))
    batches = batches.join(checks.select(*BATCH_KEYS, "passed"), BATCH_KEYS, "left").join(stored, BATCH_KEYS, "left")
    rejected = F.coalesce(~F.col("passed"), F.lit(False))
    endpoint = F.when((F.col("failed") > 0) | rejected, F.col("endpoint"))
    runs = batches.groupBy("run_id").agg(
        F.sort_array(F.collect_set(endpoint)).alias("failed_endpoints"),
        F.coalesce(F.sum("stored"), F.lit(0)).alias("stored_count"),
        F.sum("failed").alias("failed_fetch_count"),
        F.count_if(rejected).alias("rejected_count"),
    )
    raised = (F.size("failed_endpoints") > 0) & F.lit(not allow_partial)
    return runs.select("run_id", raised.alias("raised"), "failed_endpoints", "stored_count", "failed_fetch_count", "rejected_count")


def listing_gaps(list_pages: DataFrame, discovered: DataFrame, fetches: DataFrame) -> DataFrame:
    """URLs that a run listed without fetching them, or fetched without a listing.

    Only runs and endpoints with list pages are compared.  A failed fetch is an outcome too.
    """
    listed = discovered.select(*BATCH_KEYS, F.col("url").alias("source_url"), F.col("allowed").alias("_allowed"), F.lit(1).alias("_listed"))
    outcomes = fetches.select(*BATCH_KEYS, "source_url").distinct().join(list_pages.select(*BATCH_KEYS).distinct(), BATCH_KEYS, "left_semi")
    both = listed.join(outcomes.withColumn("_fetched", F.lit(1)), [*BATCH_KEYS, "source_url"], "full")
    gap = (
        F.when(F.col("_listed").isNull(), "not_listed")
        .when(F.col("_fetched").isNotNull(), None)
        .when(F.col("_allowed"), "not_fetched")
        .otherwise("not_allowed")
    )
    return both.select(*BATCH_KEYS, "source_url", gap.alias("gap")).where("gap is not null")


def fetch_outcomes(discovered: DataFrame, fetches: DataFrame) -> DataFrame:
    """What became of every URL that a run discovered: status, timing, attempts and failure.

    ``outcome`` is fetched, failed, not_allowed (on another host, never requested) or
    not_fetched.  Of repeated outcomes the latest counts.
    """
    recorded = ["http_status", "response_bytes", "duration_ms", "attempt_count", "error_type", "error_message", "is_retriable"]
    rows = fetches.select("run_id", "endpoint", F.col("source_url").alias("url"), "source_observed_at", *recorded, F.lit(True).alias("_known"))
    latest = latest_per_key(rows, ["run_id", "endpoint", "url"], ["source_observed_at"])
    found = discovered.select(*BATCH_KEYS, "url", "allowed").join(latest, [*BATCH_KEYS, "url"], "left")
    outcome = (
        F.when(F.col("_known") & F.col("error_type").isNull(), "fetched")
        .when(F.col("_known"), "failed")
        .when(F.col("allowed"), "not_fetched")
        .otherwise("not_allowed")
    )
    return found.select(*BATCH_KEYS, "url", outcome.alias("outcome"), "source_observed_at", *recorded)


def run_history(summary: DataFrame, fetches: DataFrame) -> DataFrame:
    """Ledger rows newest first (by run start), then run id and endpoint."""
    starts = fetches.groupBy("run_id").agg(F.min("run_started_at").alias("run_started_at"))
    return (
        summary.join(starts, "run_id", "left")
        .select("run_id", "endpoint", "run_started_at", "status", "fetched_count", "inserted_count", "failed_count")
        .orderBy(F.col("run_started_at").desc(), "run_id", "endpoint")
    )


def batch_check_report(checks: DataFrame) -> DataFrame:
    """The per-batch rule counts in reporting order."""
    return checks.select(
        "run_id", "endpoint", "row_count", "null_count", "status_count", "metric_count", "json_count",
        "repeat_count", "passed",
    )


# ---------------------------------------------------------------- products


def key_uniqueness(catalog: DataFrame) -> DataFrame:
    """Row count beside distinct natural and surrogate key counts."""
    return catalog.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("pokemon_id").alias("distinct_ids"),
        F.count_distinct("pokemon_key").alias("distinct_keys"),
    )


def value_histogram(matchups: DataFrame) -> DataFrame:
    """Matrix cells per multiplier and ruleset."""
    return matchups.groupBy("ruleset_key", "damage_multiplier").agg(F.count(F.lit(1)).alias("cell_count"))


def bridge_coverage(bridge: DataFrame) -> DataFrame:
    """Move-pool rows, distinct creatures and distinct moves per ruleset."""
    return bridge.groupBy("ruleset_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("pokemon_id").alias("pokemon_count"),
        F.count_distinct("move_id").alias("move_count"),
    )


def preview_top(pokemon: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` published creatures with the smallest ids, in id order."""
    return pokemon.select("pokemon_id", "pokemon_name", "height_m", "weight_kg").orderBy("pokemon_id").limit(k)


# Ruleset whose battle statistics the id lookup reports unless told otherwise.
DEFAULT_RULESET = "scarlet-violet|singles|level-50|v1"


def lookup_ids(battle_stats: DataFrame, ids: Sequence[int] | None = None, ruleset_id: str = DEFAULT_RULESET) -> DataFrame:
    """Battle-stat rows of one ruleset for the given creature ids, in id order.

    Without ``ids`` the three smallest ids present are used.
    """
    rows = battle_stats.where(F.col("ruleset_key") == F.lit(f"ruleset|{ruleset_id}")).select(
        "pokemon_id", "pokemon_name", "base_stat_total", "primary_offense"
    )
    if ids is None:
        chosen = rows.select("pokemon_id").distinct().orderBy("pokemon_id").limit(3)
        rows = rows.join(chosen, "pokemon_id", "left_semi")
    else:
        rows = rows.where(F.col("pokemon_id").isin(sorted(set(ids))))
    return rows.orderBy("pokemon_id")


def move_popularity_top(bridge: DataFrame, k: int = 50) -> DataFrame:
    """Per ruleset, the ``k`` moves learnable by the most creatures (ties: smaller move id).

    The rank filter lets Spark cut each partition to ``k`` rows per ruleset
    before the final shuffle (window group limit).
    """
    counts = bridge.groupBy("ruleset_id", "move_id").agg(
        F.count_distinct("pokemon_id").alias("learner_count"), F.min("move_name").alias("move_name")
    )
    w = Window.partitionBy("ruleset_id").orderBy(F.col("learner_count").desc(), "move_id")
    return (
        counts.withColumn("rank", F.row_number().over(w).cast(T.IntegerType()))
        .where(F.col("rank") <= k)
        .select("ruleset_id", "rank", "move_id", "move_name", "learner_count")
    )


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Rejections per entity and reason string, entity first, then largest first."""
    return (
        quarantine.groupBy("entity", "validation_errors")
        .agg(F.count(F.lit(1)).alias("rejected_count"))
        .orderBy("entity", F.col("rejected_count").desc(), "validation_errors")
    )
