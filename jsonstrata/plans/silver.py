"""Normalised layer: sixteen typed, validated tables from the raw history.

Every table starts from the newest stored version of each URL of one endpoint
(ordered by observation time, then ingestion time, then hash), decodes the
payload under a declared contract, projects or explodes it, and validates the
rows.  Valid rows are published; the rest go to quarantine with their codes.

Each table is a :class:`TableSpec`, so its decode, rules, key and gate are
declared once.  The payload of an endpoint is decoded once under a contract
that merges every field its tables read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jsonstrata.functions.columns import collapse_breaks, first_match, probe_string_field, scale_unit, url_id
from jsonstrata.operators.quality import check_table, flag_duplicate_keys
from jsonstrata.operators.reshape import filter_locale, link_columns
from jsonstrata.operators.validation import Rule, in_range, non_negative, required, validate
from jsonstrata.operators.versioning import fetch_late, latest_per_key

LOCALE = "en"
LINEAGE = ["source_url", "source_payload_sha256", "source_observed_at"]
NEWEST_ORDER = ["source_observed_at", "ingested_at", "payload_sha256"]

_LINK = "STRUCT<name: STRING, url: STRING>"
_NAMES = f"ARRAY<STRUCT<name: STRING, language: {_LINK}>>"
_FLAVORS = f"ARRAY<STRUCT<flavor_text: STRING, language: {_LINK}>>"
_EFFECTS = f"ARRAY<STRUCT<effect: STRING, short_effect: STRING, language: {_LINK}>>"

# Payload contracts: the fields each endpoint's tables read, merged per endpoint.
CONTRACTS = {
    "pokemon": (
        f"id BIGINT, name STRING, base_experience BIGINT, height BIGINT, weight BIGINT, is_default BOOLEAN, "
        f"`order` BIGINT, species {_LINK}, "
        f"types ARRAY<STRUCT<slot: INT, type: {_LINK}>>, "
        f"stats ARRAY<STRUCT<base_stat: INT, effort: INT, stat: {_LINK}>>, "
        f"abilities ARRAY<STRUCT<is_hidden: BOOLEAN, slot: INT, ability: {_LINK}>>, "
        f"moves ARRAY<STRUCT<move: {_LINK}, version_group_details: ARRAY<STRUCT<level_learned_at: INT, "
        f"`order`: INT, move_learn_method: {_LINK}, version_group: {_LINK}>>>>"
    ),
    "move": (
        f"id BIGINT, name STRING, accuracy INT, effect_chance INT, pp INT, priority INT, power INT, "
        f"damage_class {_LINK}, type {_LINK}, generation {_LINK}, names {_NAMES}, "
        f"flavor_text_entries {_FLAVORS}, effect_entries {_EFFECTS}"
    ),
    "type": (
        f"id BIGINT, name STRING, generation {_LINK}, move_damage_class {_LINK}, "
        f"damage_relations STRUCT<double_damage_to: ARRAY<{_LINK}>, half_damage_to: ARRAY<{_LINK}>, "
        f"no_damage_to: ARRAY<{_LINK}>>, names {_NAMES}"
    ),
    "stat": f"id BIGINT, name STRING, game_index INT, is_battle_only BOOLEAN, move_damage_class {_LINK}",
    "ability": (
        f"id BIGINT, name STRING, is_main_series BOOLEAN, generation {_LINK}, names {_NAMES}, "
        f"flavor_text_entries {_FLAVORS}, effect_entries {_EFFECTS}"
    ),
    "pokemon-species": (
        f"id BIGINT, name STRING, `order` BIGINT, gender_rate INT, capture_rate INT, base_happiness INT, "
        f"hatch_counter INT, is_baby BOOLEAN, is_legendary BOOLEAN, is_mythical BOOLEAN, "
        f"has_gender_differences BOOLEAN, forms_switchable BOOLEAN, generation {_LINK}, growth_rate {_LINK}, "
        f"color {_LINK}, shape {_LINK}, habitat {_LINK}, evolves_from_species {_LINK}, names {_NAMES}, "
        f"genera ARRAY<STRUCT<genus: STRING, language: {_LINK}>>, flavor_text_entries {_FLAVORS}"
    ),
    "language": "id BIGINT, name STRING, official BOOLEAN, iso639 STRING, iso3166 STRING",
}


def newest_versions(
    history: DataFrame, endpoint: str | Sequence[str] | None = None, bodies: DataFrame | None = None
) -> DataFrame:
    """Newest stored version of each URL, of one, several or all endpoints, with its body.

    Versions are picked by their narrow columns.  ``bodies`` holds the payloads by run,
    URL and hash where ``history`` comes without them.
    """
    narrow = history.select("endpoint", "source_url", "payload_sha256", "source_observed_at", "ingested_at", "run_id")
    bodies = history if bodies is None else bodies
    if endpoint is not None:
        wanted = F.col("endpoint").isin([endpoint] if isinstance(endpoint, str) else list(endpoint))
        narrow, bodies = narrow.where(wanted), bodies.where(wanted)
    newest = latest_per_key(narrow, ["source_url"], NEWEST_ORDER)
    return fetch_late(newest, bodies, ["endpoint", "run_id", "source_url", "payload_sha256"], ["payload_json"]).drop("run_id")


def with_payload(rows: DataFrame, endpoint: str, fields: Sequence[str] | None = None) -> DataFrame:
    """Add ``payload``: the body in ``payload_json`` parsed under the contract of ``endpoint``, or only some of its ``fields``.

    A number, flag, list or structure given as another JSON type reads NULL.  Where
    text is asked for, the JSON reader turns numbers and objects into text; the names of
    the resource and of the resources it links to are therefore read with their type
    and kept only when they are strings.
    """
    contract = [f for f in T.StructType.fromDDL(CONTRACTS[endpoint]) if fields is None or f.name in fields]
    link = T.StructType.fromDDL(f"link {_LINK}")[0].dataType
    typed_link = T.StructType([T.StructField(f.name, T.VariantType() if f.name == "name" else f.dataType) for f in link])
    typed = {f.name: T.VariantType() if f.name == "name" else typed_link if f.dataType == link else f.dataType for f in contract}
    payload = F.from_json("payload_json", T.StructType([T.StructField(n, t) for n, t in typed.items()]))
    parsed = rows.withColumn("payload", payload)
    payload = F.col("payload")
    for name, kind in typed.items():
        if name == "name":
            payload = payload.withField(name, probe_string_field(F.col("payload"), name))
        elif kind == typed_link:
            payload = payload.withField(f"{name}.name", probe_string_field(F.col(f"payload.{name}"), "name"))
    return parsed.withColumn("payload", payload)


def decode_newest(newest: DataFrame, endpoint: str) -> DataFrame:
    """Parse the newest versions of ``endpoint`` under its contract.

    Columns: ``payload`` (struct) and the three lineage columns.
    """
    return with_payload(newest.where(F.col("endpoint") == endpoint), endpoint).select(
        "payload",
        "source_url",
        F.col("payload_sha256").alias("source_payload_sha256"),
        "source_observed_at",
    )


def _p(path: str) -> Column:
    return F.col(f"payload.{path}")


def _lineage() -> list[Column]:
    return [F.col(c) for c in LINEAGE]


@dataclass(frozen=True)
class TableSpec:
    """How one normalised table is built, validated and gated."""

    name: str
    endpoint: str
    stage: Callable[[DataFrame], DataFrame]
    rules: Callable[[], list[Rule]]
    key: Sequence[str]
    required: Sequence[str]
    range_broken: Callable[[], Column | None] = lambda: None
    duplicates: str = "surplus"
    unique_id: str | None = None
    columns: Sequence[str] = field(default_factory=list)


# ---------------------------------------------------------------- entities


def _stage_pokemon(d: DataFrame) -> DataFrame:
    return d.select(
        _p("id").alias("pokemon_id"),
        _p("name").alias("pokemon_name"),
        _p("base_experience").alias("base_experience"),
        _p("height").alias("height_dm"),
        scale_unit(_p("height")).alias("height_m"),
        _p("weight").alias("weight_hg"),
        scale_unit(_p("weight")).alias("weight_kg"),
        _p("is_default").alias("is_default"),
        _p("order").alias("sort_order"),
        *link_columns(_p("species"), "species"),
        *_lineage(),
        F.col("payload").isNull().alias("__contract_broken"),
    )


def _rules_pokemon() -> list[Rule]:
    return [
        Rule("invalid_json_contract", F.col("__contract_broken")),
        required("pokemon_id"),
        required("pokemon_name"),
        non_negative("height_dm", "invalid_height_dm", nullable=False),
        non_negative("weight_hg", "invalid_weight_hg", nullable=False),
        required("is_default"),
        Rule("duplicate_pokemon_id", F.col("key_occurrences") > 1),
        non_negative("base_experience", "negative_base_experience"),
    ]


def _stage_move(d: DataFrame) -> DataFrame:
    return d.select(
        _p("id").alias("move_id"),
        _p("name").alias("move_name"),
        _p("accuracy").alias("accuracy_pct"),
        _p("effect_chance").alias("effect_chance_pct"),
        _p("pp").alias("pp"),
        _p("priority").alias("priority"),
        _p("power").alias("power"),
        *link_columns(_p("damage_class"), "damage_class"),
        *link_columns(_p("type"), "type"),
        *link_columns(_p("generation"), "generation"),
        *_lineage(),
        F.col("payload").isNull().alias("__contract_broken"),
    )


def _rules_move() -> list[Rule]:
    return [
        Rule("invalid_json_contract", F.col("__contract_broken")),
        required("move_id"),
        required("move_name"),
        required("priority"),
        Rule("duplicate_move_id", F.col("key_occurrences") > 1),
        in_range("accuracy_pct", 0, 100, "invalid_accuracy_pct"),
        in_range("effect_chance_pct", 0, 100, "invalid_effect_chance_pct"),
        non_negative("pp", "negative_pp"),
        non_negative("power", "negative_power"),
    ]


def _stage_type(d: DataFrame) -> DataFrame:
    return d.select(
        _p("id").alias("type_id"),
        _p("name").alias("type_name"),
        *link_columns(_p("generation"), "generation"),
        *link_columns(_p("move_damage_class"), "damage_class"),
        *_lineage(),
    )


def _stage_stat(d: DataFrame) -> DataFrame:
    return d.select(
        _p("id").alias("stat_id"),
        _p("name").alias("stat_name"),
        _p("game_index").alias("game_index"),
        _p("is_battle_only").alias("is_battle_only"),
        *link_columns(_p("move_damage_class"), "damage_class"),
        *_lineage(),
    )


def _stage_ability(d: DataFrame) -> DataFrame:
    return d.select(
        _p("id").alias("ability_id"),
        _p("name").alias("ability_name"),
        _p("is_main_series").alias("is_main_series"),
        *link_columns(_p("generation"), "generation"),
        *_lineage(),
    )


_SPECIES_FLAGS = ["is_baby", "is_legendary", "is_mythical", "has_gender_differences", "forms_switchable"]
_SPECIES_LINKS = ["generation", "growth_rate", "color", "shape", "habitat", "evolves_from_species"]


def _stage_species(d: DataFrame) -> DataFrame:
    return d.select(
        _p("id").alias("species_id"),
        _p("name").alias("species_name"),
        _p("order").alias("sort_order"),
        _p("gender_rate").alias("gender_rate"),
        _p("capture_rate").alias("capture_rate"),
        _p("base_happiness").alias("base_happiness"),
        _p("is_baby").alias("is_baby"),
        _p("is_legendary").alias("is_legendary"),
        _p("is_mythical").alias("is_mythical"),
        _p("hatch_counter").alias("hatch_counter"),
        _p("has_gender_differences").alias("has_gender_differences"),
        _p("forms_switchable").alias("forms_switchable"),
        *[c for link in _SPECIES_LINKS for c in link_columns(_p(link), link)],
        *_lineage(),
    )


def _rules_species() -> list[Rule]:
    return [
        required("species_id"),
        required("species_name"),
        in_range("capture_rate", 0, 255, "invalid_capture_rate"),
        in_range("base_happiness", 0, 255, "invalid_base_happiness"),
        *[required(f) for f in _SPECIES_FLAGS],
    ]


def _stage_language(d: DataFrame) -> DataFrame:
    return d.where((_p("name") == LOCALE) | _p("name").isNull()).select(
        _p("id").alias("language_id"),
        _p("name").alias("language_code"),
        _p("iso639").alias("iso639_code"),
        _p("iso3166").alias("iso3166_code"),
        _p("official").alias("is_official"),
        *_lineage(),
    )


# ---------------------------------------------------------------- relations


def _stage_pokemon_type(d: DataFrame) -> DataFrame:
    return d.select(_p("id").alias("pokemon_id"), F.explode(_p("types")).alias("e"), *_lineage()).select(
        "pokemon_id",
        F.col("e.slot").alias("slot"),
        *link_columns(F.col("e.type"), "type"),
        *_lineage(),
    )


def _stage_pokemon_stat(d: DataFrame) -> DataFrame:
    return d.select(_p("id").alias("pokemon_id"), F.explode(_p("stats")).alias("e"), *_lineage()).select(
        "pokemon_id",
        *link_columns(F.col("e.stat"), "stat"),
        F.col("e.base_stat").alias("base_stat"),
        F.col("e.effort").alias("effort"),
        *_lineage(),
    )


def _stage_pokemon_ability(d: DataFrame) -> DataFrame:
    return d.select(_p("id").alias("pokemon_id"), F.explode(_p("abilities")).alias("e"), *_lineage()).select(
        "pokemon_id",
        *link_columns(F.col("e.ability"), "ability"),
        F.col("e.slot").alias("slot"),
        F.col("e.is_hidden").alias("is_hidden"),
        *_lineage(),
    )


def _stage_pokemon_move(d: DataFrame) -> DataFrame:
    moves = d.select(_p("id").alias("pokemon_id"), F.explode(_p("moves")).alias("m"), *_lineage())
    details = moves.select("pokemon_id", "m.move", F.explode("m.version_group_details").alias("v"), *_lineage())
    return details.select(
        "pokemon_id",
        *link_columns(F.col("move"), "move"),
        *link_columns(F.col("v.version_group"), "version_group"),
        *link_columns(F.col("v.move_learn_method"), "learn_method"),
        F.col("v.level_learned_at").alias("level_learned_at"),
        F.col("v.order").alias("sort_order"),
        *_lineage(),
    )


_DECIMAL_3_1 = T.DecimalType(3, 1)
# Damage lists of a type and the multiplier each one stands for.
DAMAGE_LISTS = [("double_damage_to", 2.0), ("half_damage_to", 0.5), ("no_damage_to", 0.0)]


def damage_edges(d: DataFrame) -> DataFrame:
    """One row per listed target of a decoded type payload: (source, target link, multiplier)."""
    def tag(weight: float):
        # ``transform`` passes the index to two-argument lambdas, so bind the weight here.
        return lambda x: F.struct(F.lit(weight).cast(_DECIMAL_3_1).alias("w"), x.alias("t"))

    parts = [
        F.transform(F.coalesce(_p(f"damage_relations.{name}"), F.array().cast(f"ARRAY<{_LINK}>")), tag(w))
        for name, w in DAMAGE_LISTS
    ]
    return d.select(
        _p("id").alias("source_type_id"),
        _p("name").alias("source_type_name"),
        F.explode(F.concat(*parts)).alias("e"),
        *_lineage(),
    )


def _stage_damage(d: DataFrame) -> DataFrame:
    return damage_edges(d).select(
        "source_type_id",
        "source_type_name",
        url_id(F.col("e.t.url")).alias("target_type_id"),
        F.col("e.t.name").alias("target_type_name"),
        F.col("e.w").alias("damage_multiplier"),
        *_lineage(),
    )


# ---------------------------------------------------------------- translations


def _english_names(d: DataFrame, id_col: str) -> DataFrame:
    """One row per English ``names`` entry, keeping the payload for later lookups."""
    return d.select(
        _p("id").alias(id_col),
        F.explode(filter_locale(_p("names"), LOCALE)).alias("n"),
        "payload",
        *_lineage(),
    )


def _name_columns() -> list[Column]:
    return [
        url_id(F.col("n.language.url")).alias("language_id"),
        F.col("n.language.name").alias("language_code"),
        F.col("n.name").alias("localized_name"),
    ]


def _first_text(array: str, field_name: str) -> Column:
    return first_match(_p(array), lambda x: x.getField("language").getField("name") == F.lit(LOCALE)).getField(field_name)


def _stage_species_translation(d: DataFrame) -> DataFrame:
    return _english_names(d, "species_id").select(
        "species_id",
        *_name_columns(),
        _first_text("genera", "genus").alias("genus"),
        collapse_breaks(_first_text("flavor_text_entries", "flavor_text")).alias("flavor_text"),
        *_lineage(),
    )


def _stage_text_translation(id_col: str) -> Callable[[DataFrame], DataFrame]:
    def stage(d: DataFrame) -> DataFrame:
        effect = first_match(_p("effect_entries"), lambda x: x.getField("language").getField("name") == F.lit(LOCALE))
        return _english_names(d, id_col).select(
            id_col,
            *_name_columns(),
            collapse_breaks(_first_text("flavor_text_entries", "flavor_text")).alias("flavor_text"),
            collapse_breaks(effect.getField("effect")).alias("effect_text"),
            collapse_breaks(effect.getField("short_effect")).alias("short_effect_text"),
            *_lineage(),
        )

    return stage


def _stage_type_translation(d: DataFrame) -> DataFrame:
    return _english_names(d, "type_id").select("type_id", *_name_columns(), *_lineage())


def _translation_rules(id_col: str) -> Callable[[], list[Rule]]:
    return lambda: [required(id_col), required("language_id"), required("localized_name")]


def _not_locale() -> Column:
    return F.col("language_code") != LOCALE


# ---------------------------------------------------------------- registry

SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in [
        TableSpec(
            "pokemon", "pokemon", _stage_pokemon, _rules_pokemon, ["pokemon_id"],
            ["pokemon_id", "pokemon_name", "height_dm", "height_m", "weight_hg", "weight_kg", "is_default", *LINEAGE],
            lambda: (F.col("height_dm") < 0) | (F.col("weight_hg") < 0) | (F.col("base_experience") < 0),
            unique_id="pokemon_id",
            columns=["pokemon_id", "pokemon_name", "base_experience", "height_dm", "height_m", "weight_hg", "weight_kg",
                     "is_default", "sort_order", "species_id", "species_name", *LINEAGE],
        ),
        TableSpec(
            "move", "move", _stage_move, _rules_move, ["move_id"],
            ["move_id", "move_name", "priority", *LINEAGE],
            lambda: (~F.col("accuracy_pct").between(0, 100)) | (~F.col("effect_chance_pct").between(0, 100))
            | (F.col("pp") < 0) | (F.col("power") < 0),
            unique_id="move_id",
            columns=["move_id", "move_name", "accuracy_pct", "effect_chance_pct", "pp", "priority", "power",
                     "damage_class_id", "damage_class_name", "type_id", "type_name", "generation_id",
                     "generation_name", *LINEAGE],
        ),
        TableSpec(
            "type", "type", _stage_type, lambda: [required("type_id"), required("type_name")], ["type_id"],
            ["type_id", "type_name", *LINEAGE],
            columns=["type_id", "type_name", "generation_id", "generation_name", "damage_class_id",
                     "damage_class_name", *LINEAGE],
        ),
        TableSpec(
            "stat", "stat", _stage_stat,
            lambda: [required("stat_id"), required("stat_name"), required("is_battle_only")], ["stat_id"],
            ["stat_id", "stat_name", "is_battle_only", *LINEAGE],
            columns=["stat_id", "stat_name", "game_index", "is_battle_only", "damage_class_id", "damage_class_name",
                     *LINEAGE],
        ),
        TableSpec(
            "ability", "ability", _stage_ability,
            lambda: [required("ability_id"), required("ability_name"), required("is_main_series")], ["ability_id"],
            ["ability_id", "ability_name", "is_main_series", *LINEAGE],
            columns=["ability_id", "ability_name", "is_main_series", "generation_id", "generation_name", *LINEAGE],
        ),
        TableSpec(
            "pokemon_species", "pokemon-species", _stage_species, _rules_species, ["species_id"],
            ["species_id", "species_name", *_SPECIES_FLAGS, *LINEAGE],
            lambda: (~F.col("capture_rate").between(0, 255)) | (~F.col("base_happiness").between(0, 255)),
            columns=["species_id", "species_name", "sort_order", "gender_rate", "capture_rate", "base_happiness",
                     "is_baby", "is_legendary", "is_mythical", "hatch_counter", "has_gender_differences",
                     "forms_switchable", *[f"{l}_{s}" for l in _SPECIES_LINKS for s in ("id", "name")], *LINEAGE],
        ),
        TableSpec(
            "pokemon_type", "pokemon", _stage_pokemon_type,
            lambda: [required("pokemon_id"), required("slot"), required("type_id"), required("type_name")],
            ["pokemon_id", "slot"],
            ["pokemon_id", "slot", "type_id", "type_name", *LINEAGE],
            lambda: F.col("slot") < 1,
            columns=["pokemon_id", "slot", "type_id", "type_name", *LINEAGE],
        ),
        TableSpec(
            "pokemon_stat", "pokemon", _stage_pokemon_stat,
            lambda: [required("pokemon_id"), required("stat_id"),
                     non_negative("base_stat", "invalid_base_stat", nullable=False),
                     non_negative("effort", "invalid_effort", nullable=False), required("stat_name")],
            ["pokemon_id", "stat_id"],
            ["pokemon_id", "stat_id", "stat_name", "base_stat", "effort", *LINEAGE],
            lambda: (F.col("base_stat") < 0) | (F.col("effort") < 0),
            columns=["pokemon_id", "stat_id", "stat_name", "base_stat", "effort", *LINEAGE],
        ),
        TableSpec(
            "pokemon_ability", "pokemon", _stage_pokemon_ability,
            lambda: [required("pokemon_id"), required("ability_id"), required("slot"), required("is_hidden"),
                     required("ability_name")],
            ["pokemon_id", "ability_id", "slot"],
            ["pokemon_id", "ability_id", "ability_name", "slot", "is_hidden", *LINEAGE],
            lambda: F.col("slot") < 1,
            columns=["pokemon_id", "ability_id", "ability_name", "slot", "is_hidden", *LINEAGE],
        ),
        TableSpec(
            "pokemon_move", "pokemon", _stage_pokemon_move,
            lambda: [required("pokemon_id"), required("move_id"), required("version_group_id"),
                     required("learn_method_id"),
                     non_negative("level_learned_at", "invalid_level_learned_at", nullable=False),
                     required("move_name"), required("version_group_name"), required("learn_method_name")],
            ["pokemon_id", "move_id", "version_group_id", "learn_method_id", "level_learned_at"],
            ["pokemon_id", "move_id", "move_name", "version_group_id", "version_group_name", "learn_method_id",
             "learn_method_name", "level_learned_at", *LINEAGE],
            lambda: F.col("level_learned_at") < 0,
            columns=["pokemon_id", "move_id", "move_name", "version_group_id", "version_group_name",
                     "learn_method_id", "learn_method_name", "level_learned_at", "sort_order", *LINEAGE],
        ),
        TableSpec(
            "type_damage_relation", "type", _stage_damage,
            lambda: [required("source_type_id"), required("target_type_id"), required("source_type_name"),
                     required("target_type_name")],
            ["source_type_id", "target_type_id"],
            ["source_type_id", "source_type_name", "target_type_id", "target_type_name", "damage_multiplier",
             *LINEAGE],
            lambda: ~F.col("damage_multiplier").isin(0, 0.5, 2),
            columns=["source_type_id", "source_type_name", "target_type_id", "target_type_name",
                     "damage_multiplier", *LINEAGE],
        ),
        TableSpec(
            "language", "language", _stage_language,
            lambda: [required("language_id"), required("language_code"), required("is_official")],
            ["language_id"],
            ["language_id", "language_code", "is_official", *LINEAGE],
            _not_locale, duplicates="repeated",
            columns=["language_id", "language_code", "iso639_code", "iso3166_code", "is_official", *LINEAGE],
        ),
        TableSpec(
            "pokemon_species_translation", "pokemon-species", _stage_species_translation,
            _translation_rules("species_id"), ["species_id", "language_id"],
            ["species_id", "language_id", "language_code", "localized_name", *LINEAGE],
            _not_locale, duplicates="repeated",
            columns=["species_id", "language_id", "language_code", "localized_name", "genus", "flavor_text",
                     *LINEAGE],
        ),
        TableSpec(
            "move_translation", "move", _stage_text_translation("move_id"),
            _translation_rules("move_id"), ["move_id", "language_id"],
            ["move_id", "language_id", "language_code", "localized_name", *LINEAGE],
            _not_locale, duplicates="repeated",
            columns=["move_id", "language_id", "language_code", "localized_name", "flavor_text", "effect_text",
                     "short_effect_text", *LINEAGE],
        ),
        TableSpec(
            "ability_translation", "ability", _stage_text_translation("ability_id"),
            _translation_rules("ability_id"), ["ability_id", "language_id"],
            ["ability_id", "language_id", "language_code", "localized_name", *LINEAGE],
            _not_locale, duplicates="repeated",
            columns=["ability_id", "language_id", "language_code", "localized_name", "flavor_text", "effect_text",
                     "short_effect_text", *LINEAGE],
        ),
        TableSpec(
            "type_translation", "type", _stage_type_translation,
            _translation_rules("type_id"), ["type_id", "language_id"],
            ["type_id", "language_id", "language_code", "localized_name", *LINEAGE],
            _not_locale, duplicates="repeated",
            columns=["type_id", "language_id", "language_code", "localized_name", *LINEAGE],
        ),
    ]
}

ENDPOINTS = sorted({s.endpoint for s in SPECS.values()})


def staged(spec: TableSpec, decoded: DataFrame) -> DataFrame:
    """Candidate rows of one table with ``validation_errors`` and ``is_valid``."""
    rows = spec.stage(decoded)
    if spec.unique_id:
        rows = flag_duplicate_keys(rows, [spec.unique_id])
    return validate(rows, spec.rules())


def published(spec: TableSpec, staged_rows: DataFrame) -> DataFrame:
    """Valid rows of a staged table, with the table's columns."""
    return staged_rows.where("is_valid").select(*spec.columns)


def quarantined(spec: TableSpec, staged_rows: DataFrame) -> DataFrame:
    """Pointers to the rejected rows of a staged table, with their codes."""
    return staged_rows.where(~F.col("is_valid")).select(
        F.lit(spec.name).alias("entity"), "source_url", "source_payload_sha256", "validation_errors"
    )


def gate(spec: TableSpec, table: DataFrame) -> DataFrame:
    """Gate counts of a published table: technical NULLs, range breaches, duplicates."""
    return check_table(table, spec.required, spec.range_broken(), spec.key, spec.duplicates)
