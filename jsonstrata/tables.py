"""Every table, product and report as a function of ``(spark, base_dir)``.

``base_dir`` is the folder holding the raw input tables (``responses``,
``lookup_responses``, ``list_pages``, ``rulesets`` as Parquet).  Each function
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonstrata.plans import battles, changes, counters, duels, gold, listing, raw, reports, silver
from jsonstrata.plans.integrity import check_integrity as _check_integrity
from jsonstrata.plans.lakehouse import Lakehouse
from jsonstrata.sources.tables import read_battles

# Host every detail URL must be on; others are listed but never fetched.
API_HOST = "dexapi.example.test"


def _lh(spark: SparkSession, base_dir: str, materialize: bool = False) -> Lakehouse:
    return Lakehouse(spark, base_dir, materialize=materialize)


def _shared(spark: SparkSession, base_dir: str) -> Lakehouse:
    """A lakehouse whose raw history is stored once because several tables read it."""
    return Lakehouse(spark, base_dir, materialize=True)


# ---------------------------------------------------------------- raw layer


def raw_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw history computed on the fly: each distinct payload version of each URL, once."""
    return _lh(spark, base_dir).history.select(*raw.HISTORY_COLUMNS)


def ingest_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the raw-history load into a new lakehouse folder; returns the stored history.

    The history is returned in any case; ``raw_load_outcome`` and ``check_raw_table`` say what is wrong with it.
    """
    from jsonstrata.plans import jobs

    return jobs.ingest_raw(spark, _lh(spark, base_dir), _job_root(spark, "lakehouse"), API_HOST, allow_partial=True, fail_on_gate=False)


def check_raw_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule violation counts of every incoming (run, endpoint) batch."""
    return reports.batch_check_report(_lh(spark, base_dir).batch_checks)


def check_raw_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gate of the whole raw history per endpoint."""
    return raw.history_gate(_lh(spark, base_dir).history)


def log_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """The failure log: one row per failed fetch."""
    return raw.failure_log(_lh(spark, base_dir).fetches)


def version_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.version_counts(_lh(spark, base_dir).history_carrying())


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.null_profile(_lh(spark, base_dir).fetches)


def discover_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    return listing.discover_urls(_lh(spark, base_dir).list_pages, API_HOST)


def discovered_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    return listing.discovered_urls(_lh(spark, base_dir).list_pages, API_HOST)


def ingestion_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    lh = _lh(spark, base_dir)
    return reports.ingestion_summary(
        lh.fetches, lh.batch_checks, lh.history_carrying(), listing.discover_urls(lh.list_pages, API_HOST)
    )


def run_history(spark: SparkSession, base_dir: str) -> DataFrame:
    lh = _lh(spark, base_dir)
    summary = reports.ingestion_summary(
        lh.fetches, lh.batch_checks, lh.history_carrying(), listing.discover_urls(lh.list_pages, API_HOST)
    )
    return reports.run_history(summary, lh.fetches)


def raw_load_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, what its raw load stored and whether the job ends as failed."""
    lh = _lh(spark, base_dir)
    return reports.raw_load_outcome(lh.fetches, lh.batch_checks, lh.history_carrying())


def fetch_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status, timing and failure of every URL that a run discovered."""
    lh = _lh(spark, base_dir)
    return reports.fetch_outcomes(listing.discovered_urls(lh.list_pages, API_HOST), lh.fetches)


def listing_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resources that a run listed without fetching them, or fetched without a listing."""
    lh = _lh(spark, base_dir)
    return reports.listing_gaps(lh.list_pages, listing.discovered_urls(lh.list_pages, API_HOST), lh.fetches)


def resource_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.resource_version_history(_lh(spark, base_dir).history_carrying("source_observed_at"))


def latest_state_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.latest_state_as_of(_lh(spark, base_dir).history_carrying("source_observed_at"))


def reverted_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.reverted_versions(_lh(spark, base_dir).fetches)


def change_rate_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.change_rate_by_run(_lh(spark, base_dir).fetches)


def fetch_health_by_endpoint(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.fetch_health_by_endpoint(_lh(spark, base_dir).fetches)


def stale_resources(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.stale_resources(_lh(spark, base_dir).fetches)


def duplicate_id_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.duplicate_id_urls(_lh(spark, base_dir).newest)


def localized_text_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.localized_text_coverage(_lh(spark, base_dir).newest)


def payload_key_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.payload_key_drift(_lh(spark, base_dir).payload_history)


def payload_field_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields that each new version of a resource really changed."""
    return changes.payload_field_changes(_lh(spark, base_dir).payload_history)


def distinct_resources_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.distinct_resources_approx(_lh(spark, base_dir).fetches)


def fetch_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.fetch_latency_quantiles(_lh(spark, base_dir).fetches)


# ---------------------------------------------------------------- normalised layer


def _silver(name: str):
    def build(spark: SparkSession, base_dir: str) -> DataFrame:
        return _lh(spark, base_dir).silver(name)

    build.__name__ = f"silver_{name}"
    build.__doc__ = f"The published ``{name}`` table: valid rows of the newest versions."
    return build


silver_pokemon = _silver("pokemon")
silver_move = _silver("move")
silver_type = _silver("type")
silver_stat = _silver("stat")
silver_ability = _silver("ability")
silver_pokemon_species = _silver("pokemon_species")
silver_pokemon_type = _silver("pokemon_type")
silver_pokemon_stat = _silver("pokemon_stat")
silver_pokemon_ability = _silver("pokemon_ability")
silver_pokemon_move = _silver("pokemon_move")
silver_type_damage_relation = _silver("type_damage_relation")
silver_language = _silver("language")
silver_pokemon_species_translation = _silver("pokemon_species_translation")
silver_move_translation = _silver("move_translation")
silver_ability_translation = _silver("ability_translation")
silver_type_translation = _silver("type_translation")


def quarantine_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pointers to every rejected candidate row of the sixteen tables, with codes."""
    lh = _shared(spark, base_dir)
    return reduce(DataFrame.unionByName, [lh.quarantine(name) for name in silver.SPECS])


def quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.quarantine_summary(quarantine_rows(spark, base_dir))


def check_silver_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gate counts and verdict of every normalised table."""
    lh = _shared(spark, base_dir)
    frames = [
        silver.gate(spec, lh.silver(name)).select(F.lit(name).alias("table_name"), "*")
        for name, spec in silver.SPECS.items()
    ]
    return _with_status(reduce(DataFrame.unionByName, frames))


def check_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    return _check_integrity(_shared(spark, base_dir).silver)


# ---------------------------------------------------------------- products


def _gold(name: str):
    def build(spark: SparkSession, base_dir: str) -> DataFrame:
        return _shared(spark, base_dir).gold(name)

    build.__name__ = name
    build.__doc__ = f"The ``{name}`` product."
    return build


dim_pokemon = _gold("dim_pokemon")
dim_ruleset = _gold("dim_ruleset")
dim_type = _gold("dim_type")
dim_ability = _gold("dim_ability")
dim_move = _gold("dim_move")
fact_type_matchup = _gold("fact_type_matchup")
fact_pokemon_battle_stats = _gold("fact_pokemon_battle_stats")
bridge_pokemon_move = _gold("bridge_pokemon_move")


def check_gold_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gate counts and verdict of every product."""
    lh = _shared(spark, base_dir)
    frames = [gold.gate(name, lh.gold(name)).select(F.lit(name).alias("product"), "*") for name in gold.GATES]
    return _with_status(reduce(DataFrame.unionByName, frames))


def _with_status(counts: DataFrame) -> DataFrame:
    ok = (F.col("technical_null_count") == 0) & (F.col("range_violation_count") == 0) & (F.col("duplicate_count") == 0)
    return counts.withColumn("status", F.when(ok, "SUCCESS").otherwise("FAILED"))


def key_uniqueness(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.key_uniqueness(_shared(spark, base_dir).gold("dim_pokemon"))


def value_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.value_histogram(_shared(spark, base_dir).gold("fact_type_matchup"))


def bridge_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.bridge_coverage(_shared(spark, base_dir).gold("bridge_pokemon_move"))


def preview_top(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.preview_top(_lh(spark, base_dir).silver("pokemon"))


def lookup_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.lookup_ids(_shared(spark, base_dir).gold("fact_pokemon_battle_stats"))


def move_popularity_top(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.move_popularity_top(_shared(spark, base_dir).gold("bridge_pokemon_move"))


def evolution_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    from jsonstrata.plans.lineage import evolution_lineage as lineage

    return lineage(_lh(spark, base_dir).silver("pokemon_species"))


def type_matchup_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    from jsonstrata.plans.lineage import type_matchup_changes as matchup_changes

    return matchup_changes(_lh(spark, base_dir).payload_history)


def _job_root(spark: SparkSession, name: str) -> str:
    from jsonstrata.session import scratch_path

    return scratch_path(spark, name)


def normalize_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the normalisation job into a new lakehouse folder; returns its ledger rows."""
    from jsonstrata.plans import jobs

    return jobs.normalize_all(spark, _shared(spark, base_dir), _job_root(spark, "lakehouse"), raise_failures=False)


def publish_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the catalog publication job into a new lakehouse folder; returns its gate row."""
    from jsonstrata.plans import jobs

    return jobs.publish_catalog(spark, _shared(spark, base_dir), _job_root(spark, "lakehouse"), raise_failures=False)


def publish_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the battle publication job into a new lakehouse folder; returns its gate rows."""
    from jsonstrata.plans import jobs

    return jobs.publish_marts(spark, _shared(spark, base_dir), _job_root(spark, "lakehouse"), raise_failures=False)


# ---------------------------------------------------------------- battles


def _stored_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw history with bodies, computed lazily; readers store what they need of it."""
    from jsonstrata.session import checkpoint_root

    checkpoint_root(spark)
    return _lh(spark, base_dir).payload_history


def battle_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decided battles with both creatures' stats and type advantage as known when they were fought."""
    return battles.battle_features(_stored_history(spark, base_dir), read_battles(spark, base_dir))


def battle_outcome_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every decided battle with the chance of the first creature, learned from earlier battles."""
    from jsonstrata.plans.outcomes import battle_outcomes

    return battle_outcomes(battle_features(spark, base_dir))


def creature_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each creature and ruleset, the ten others whose best available move hits it hardest."""
    lh = _shared(spark, base_dir)
    return counters.creature_counters(
        lh.gold("bridge_pokemon_move"), lh.gold("fact_pokemon_battle_stats"), lh.silver("pokemon_type"), lh.silver("type_damage_relation")
    )


def simulate_battles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who would win each recorded pairing, and in how many turns, if nothing were left to chance."""
    lh = _shared(spark, base_dir)
    fighters = duels.fighters(
        lh.gold("bridge_pokemon_move"), lh.gold("fact_pokemon_battle_stats"), lh.silver("pokemon_type"), lh.silver("type_damage_relation")
    )
    return duels.simulate_battles(read_battles(spark, base_dir), lh.rulesets, fighters)


def best_movesets(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each creature and ruleset, the four available moves that together hit all types hardest."""
    from jsonstrata.plans.movesets import best_movesets as choose

    lh = _shared(spark, base_dir)
    return choose(lh.gold("bridge_pokemon_move"), lh.silver("type"), lh.silver("type_damage_relation"))


# ---------------------------------------------------------------- streams

# The resource a watcher polls on its own; its body changes raise alerts.
WATCHED_URL = f"https://{API_HOST}/api/v2/move/1/"


def ingest_raw_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw-history load run as a stream over the fetch files; returns the stored versions."""
    from jsonstrata.streaming.raw_stream import run_raw_history_stream

    loader = run_raw_history_stream(spark, base_dir, _job_root(spark, "raw-stream"))
    return loader.history().select(
        "endpoint", "resource_id", "resource_name", "source_url", "payload_sha256", "source_observed_at",
        "ingested_at", "run_id",
    )


def latest_version_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest stored version per URL, maintained by the streaming raw-history load."""
    from jsonstrata.streaming.raw_stream import run_raw_history_stream

    return run_raw_history_stream(spark, base_dir, _job_root(spark, "raw-stream")).latest()


def fetch_failure_windows_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    from jsonstrata.streaming.raw_stream import failure_windows

    return failure_windows(spark, base_dir, _job_root(spark, "failure-windows"))


def watched_change_alerts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    from jsonstrata.streaming.raw_stream import watched_change_alerts

    return watched_change_alerts(spark, base_dir, _job_root(spark, "watched-alerts"), WATCHED_URL)


def silver_pokemon_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes of the creature table after every ingestion run of the detail responses."""
    from jsonstrata.plans.replay import silver_pokemon_replay as replay
    from jsonstrata.sources.tables import FETCH_SCHEMA, read_table

    lh = _lh(spark, base_dir)
    runs = read_table(spark, base_dir, "responses", FETCH_SCHEMA).select("run_started_at", "run_id")
    return replay(lh.payload_history, runs)
