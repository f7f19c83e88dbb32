"""Plan checks: JVM-side execution, pruned scans and Cartesian products only where they are the output."""

from __future__ import annotations

import re

import pytest

from jsonstrata import tables
from jsonstrata.plans.lakehouse import PRODUCT_ENDPOINTS, Lakehouse
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")
# Products whose output is a product of small dimensions (all type pairs; every ruleset).
PRODUCTS = {"fact_type_matchup", "fact_pokemon_battle_stats", "bridge_pokemon_move", "value_histogram",
            "lookup_ids", "bridge_coverage", "move_popularity_top", "check_gold_tables"}
QUERIES = [
    "ingest_raw", "silver_pokemon", "silver_pokemon_move", "silver_type_damage_relation", "dim_pokemon",
    "dim_move", "fact_type_matchup", "fact_pokemon_battle_stats", "bridge_pokemon_move", "check_integrity",
    "reverted_versions", "change_rate_by_run", "stale_resources", "discover_urls", "null_profile",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_and_no_stray_cartesian(spark, name):
    plan = _plan(getattr(tables, name)(spark, data_dir("sf0.001")))
    assert not any(n in plan for n in PYTHON_NODES), name
    if name not in PRODUCTS:
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_endpoint_filter_and_columns_reach_the_scan(spark):
    plan = _plan(tables.silver_type(spark, data_dir("sf0.001")))
    assert "EqualTo(endpoint,type)" in plan
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans
    for cols in scans:
        assert "etag" not in cols and "last_modified" not in cols and "error_message" not in cols, cols


def test_products_store_only_the_endpoints_they_read(spark):
    for product, endpoints in PRODUCT_ENDPOINTS.items():
        lakehouse = Lakehouse(spark, data_dir("sf0.001"), materialize=True)
        lakehouse.gold(product)
        assert set(lakehouse._newest) == endpoints, product


@pytest.mark.parametrize("name", ["silver_pokemon", "silver_move_translation", "duplicate_id_urls", "ingest_raw_history"])
def test_versions_are_picked_without_their_bodies(spark, name):
    build = tables.raw_history if name == "ingest_raw_history" else getattr(tables, name)
    aggregates = re.findall(r"Aggregate\(.*", _plan(build(spark, data_dir("sf0.001"))))
    assert aggregates and not any("payload_json" in re.sub(r"sha2\([^)]*\)", "", a) for a in aggregates)
