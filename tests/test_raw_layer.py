"""Raw layer against independent DuckDB statements, on regular and odd tables."""

from __future__ import annotations

import pytest

from jsonstrata import tables
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]

CASES = {
    "ingest_raw": tables.ingest_raw,
    "raw_batch_checks": tables.check_raw_batch,
    "version_counts": tables.version_counts,
    "history_gate": tables.check_raw_table,
    "resource_version_history": tables.resource_version_history,
    "latest_state_as_of": tables.latest_state_as_of,
    "failure_log": tables.log_failures,
    "fetch_health": tables.fetch_health_by_endpoint,
    "stale_resources": tables.stale_resources,
    "null_profile": tables.null_profile,
    "reverted_versions": tables.reverted_versions,
    "change_rate_by_run": tables.change_rate_by_run,
    "dim_ruleset": tables.dim_ruleset,
    "duplicate_id_urls": tables.duplicate_id_urls,
    "localized_text_coverage": tables.localized_text_coverage,
    "payload_key_drift": tables.payload_key_drift,
    "discovered_urls": tables.discovered_urls,
    "discover_urls": tables.discover_urls,
    "ingestion_summary": tables.ingestion_summary,
    "run_history": tables.run_history,
}


def test_rerun_stores_nothing(spark):
    """Loading the same fetches on top of their own history adds no version."""
    from jsonstrata.operators.versioning import append_new_versions
    from jsonstrata.plans.lakehouse import Lakehouse

    lh = Lakehouse(spark, data_dir("sf0.01"))
    history = lh.history
    again = append_new_versions(history, history, ["source_url", "payload_sha256"])
    assert again.count() == 0
