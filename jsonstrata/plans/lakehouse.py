"""One place that wires the layers together over a folder of raw tables.

``Lakehouse(spark, base_dir)`` hands out lazily built DataFrames: the fetch
outcomes, the raw history, each normalised table and each product.  Asking
twice for a table returns the same plan object.

Products read several normalised tables, and each of those reads the newest
versions of one endpoint.  With ``materialize=True`` the newest versions of
the endpoints that a product reads, and of no others, are computed in one job
and written as a reliable checkpoint under the cluster's shared checkpoint
folder.  That cuts the lineage (every table starts from the stored copy instead
of re-running batch rules and version picking in each branch of the plan) and
survives the loss of executors, unlike a cache.
"""

from __future__ import annotations

import threading
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from jsonstrata.plans import gold, raw, silver
from jsonstrata.session import checkpoint_root, configure
from jsonstrata.sources.tables import read_fetches, read_list_pages, read_rulesets

# Endpoints whose newest versions each product reads.
_CATALOG = {"pokemon", "pokemon-species", "ability", "type"}
PRODUCT_ENDPOINTS = {
    "dim_pokemon": _CATALOG,
    "dim_ruleset": set(),
    "dim_type": {"type"},
    "dim_ability": {"ability"},
    "dim_move": {"move"},
    "fact_type_matchup": {"type"},
    "fact_pokemon_battle_stats": _CATALOG,
    "bridge_pokemon_move": _CATALOG | {"move"},
}


class Lakehouse:
    """Lazily built layers over the raw input tables in ``base_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        history: DataFrame | None = None,
        materialize: bool = False,
    ):
        self.spark = configure(spark)
        self.base_dir = base_dir
        self._history = history
        self._history_given = history is not None
        self._newest: dict[str, DataFrame] = {}
        self.materialize = materialize
        self._decoded: dict[str, DataFrame] = {}
        self._staged: dict[str, DataFrame] = {}
        self._gold: dict[str, DataFrame] = {}
        self._lock = threading.RLock()

    # ------------------------------------------------------------ raw inputs
    @cached_property
    def fetches(self) -> DataFrame:
        return read_fetches(self.spark, self.base_dir)

    @cached_property
    def list_pages(self) -> DataFrame:
        return read_list_pages(self.spark, self.base_dir)

    @cached_property
    def rulesets(self) -> DataFrame:
        return read_rulesets(self.spark, self.base_dir)

    # ------------------------------------------------------------ raw layer
    @cached_property
    def success(self) -> DataFrame:
        return raw.successful_fetches(self.fetches)

    @cached_property
    def batch_checks(self) -> DataFrame:
        return raw.batch_checks(self.success)

    @property
    def history(self) -> DataFrame:
        with self._lock:
            if self._history is None:
                self._history = raw.stored_versions(self.success, self.batch_checks)
            return self._history

    def history_carrying(self, *columns: str) -> DataFrame:
        """The raw history with only ``columns`` besides its keys, batch and ingestion time."""
        if self._history_given:
            return self.history
        return raw.stored_versions(self.success, self.batch_checks, carry=list(columns))

    @property
    def payload_history(self) -> DataFrame:
        """The raw history with only the columns the normalised tables read."""
        return self.history_carrying("payload_json", "source_observed_at")

    # ------------------------------------------------------------ normalised layer
    def prepare(self, endpoints: Iterable[str]) -> None:
        """Store the newest version per URL of those ``endpoints`` not stored yet, in one job."""
        with self._lock:
            missing = sorted(set(endpoints) - set(self._newest))
            if self.materialize and missing:
                checkpoint_root(self.spark)
                newest = self._newest_versions(missing).checkpoint(eager=True)
                self._newest.update(dict.fromkeys(missing, newest))

    def _newest_versions(self, endpoints: list[str]) -> DataFrame:
        """Newest version per URL; only the bodies of these leave the fetch tables."""
        if self._history_given:
            return silver.newest_versions(self.history, endpoints)
        return silver.newest_versions(self.history_carrying("source_observed_at"), endpoints, self.success)

    @property
    def newest(self) -> DataFrame:
        """Newest stored version of every URL with its body."""
        if self._history_given:
            return silver.newest_versions(self.history)
        return silver.newest_versions(self.history_carrying("source_observed_at"), bodies=self.success)

    def decoded(self, endpoint: str) -> DataFrame:
        with self._lock:
            if endpoint not in self._decoded:
                if self.materialize:
                    if endpoint not in self._newest:
                        self.prepare(silver.ENDPOINTS)
                    self._decoded[endpoint] = silver.decode_newest(self._newest[endpoint], endpoint)
                else:
                    self._decoded[endpoint] = silver.decode_newest(self._newest_versions([endpoint]), endpoint)
            return self._decoded[endpoint]

    def staged(self, name: str) -> DataFrame:
        with self._lock:
            if name not in self._staged:
                spec = silver.SPECS[name]
                self._staged[name] = silver.staged(spec, self.decoded(spec.endpoint))
            return self._staged[name]

    def silver(self, name: str) -> DataFrame:
        return silver.published(silver.SPECS[name], self.staged(name))

    def quarantine(self, name: str) -> DataFrame:
        return silver.quarantined(silver.SPECS[name], self.staged(name))

    # ------------------------------------------------------------ products
    def gold(self, name: str) -> DataFrame:
        if name not in self._gold:
            self.prepare(PRODUCT_ENDPOINTS[name])
            self._gold[name] = self._build_gold(name)
        return self._gold[name]

    def _build_gold(self, name: str) -> DataFrame:
        s = self.silver
        if name == "dim_pokemon":
            return gold.dim_pokemon(
                s("pokemon"), s("pokemon_species"), s("pokemon_type"), s("pokemon_stat"), s("pokemon_ability"),
                s("pokemon_species_translation"), s("ability_translation"), s("type_translation"),
            )
        if name == "dim_ruleset":
            return gold.dim_ruleset(self.rulesets)
        if name == "dim_type":
            return gold.dim_type(s("type"), s("type_translation"))
        if name == "dim_ability":
            return gold.dim_ability(s("ability"), s("ability_translation"))
        if name == "dim_move":
            return gold.dim_move(s("move"), s("move_translation"))
        if name == "fact_type_matchup":
            return gold.fact_type_matchup(s("type"), s("type_damage_relation"), self.rulesets)
        if name == "fact_pokemon_battle_stats":
            return gold.fact_pokemon_battle_stats(
                self.gold("dim_pokemon"), s("pokemon_stat"), s("pokemon_type"), s("type"),
                s("type_damage_relation"), self.rulesets,
            )
        if name == "bridge_pokemon_move":
            return gold.bridge_pokemon_move(s("pokemon_move"), self.gold("dim_pokemon"), self.gold("dim_move"), self.rulesets)
        raise KeyError(name)
