"""URL discovery from fetched list pages.

A list page body is ``{count, next, previous, results: [{name, url}]}``.  Bodies
are parsed to VARIANT fields so JSON types can be checked exactly: a count
given as a string, a non-array ``results`` or a non-string ``url`` make the
listing invalid instead of being silently converted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jsonstrata.functions.columns import url_allowed
from jsonstrata.operators.versioning import first_per_key

LISTING_KEYS = ["run_id", "endpoint"]
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_json_integer(v: Column) -> Column:
    t = _json_type(v)
    return t.isin(*_INTEGER_TYPES) | t.rlike(r"^DECIMAL\(\d+,0\)$")


def parsed_pages(list_pages: DataFrame) -> DataFrame:
    """One row per page with its offset, advertised count and a per-page validity flag."""
    body = F.from_json("body", "`count` VARIANT, `next` VARIANT, results VARIANT")
    page = list_pages.select(
        *LISTING_KEYS,
        F.try_parse_url("page_url", F.lit("QUERY"), F.lit("offset")).try_cast(T.LongType()).alias("page_offset"),
        body.alias("b"),
    )
    results_is_array = F.coalesce(_json_type(F.col("b.results")).startswith("ARRAY"), F.lit(False))
    items = F.when(results_is_array, F.variant_get(F.col("b.results"), "$", "ARRAY<VARIANT>"))
    url_is_string = F.forall(
        F.coalesce(items, F.array().cast("ARRAY<VARIANT>")),
        lambda x: F.coalesce(_json_type(F.try_variant_get(x, "$.url", "VARIANT")) == "STRING", F.lit(False)),
    )
    next_ok = F.col("b.next").isNull() | _json_type(F.col("b.next")).isin("STRING", "VOID")
    count_ok = F.coalesce(_is_json_integer(F.col("b.count")), F.lit(False))
    return page.select(
        *LISTING_KEYS,
        "page_offset",
        F.when(count_ok, F.try_variant_get(F.col("b.count"), "$", "bigint")).alias("advertised_count"),
        (count_ok & results_is_array & url_is_string & next_ok).alias("page_valid"),
        items.alias("items"),
    )


def listed_urls(pages: DataFrame, host: str) -> DataFrame:
    """Every string URL of every page, with its page offset, position and allow verdict."""
    sightings = pages.select(*LISTING_KEYS, "page_offset", F.posexplode("items").alias("position", "item"))
    url = F.try_variant_get(F.col("item"), "$.url", "VARIANT")
    return sightings.where(_json_type(url) == "STRING").select(
        *LISTING_KEYS,
        F.variant_get(url, "$", "string").alias("url"),
        F.try_variant_get(F.col("item"), "$.name", "string").alias("name"),
        "page_offset",
        F.col("position").cast(T.IntegerType()).alias("position"),
    )


def discovered_urls(list_pages: DataFrame, host: str) -> DataFrame:
    """De-duplicated detail URLs per run and endpoint, first sighting kept, in listing order."""
    urls = listed_urls(parsed_pages(list_pages), host)
    first = first_per_key(urls, [*LISTING_KEYS, "url"], ["page_offset", "position"])
    return first.select(
        *LISTING_KEYS, "url", "name", "page_offset", "position", url_allowed("url", host).alias("allowed")
    )


def discover_urls(list_pages: DataFrame, host: str) -> DataFrame:
    """Per run and endpoint: advertised count, page count, distinct and rejected URLs, validity."""
    pages = parsed_pages(list_pages)
    per_listing = pages.groupBy(*LISTING_KEYS).agg(
        F.count(F.lit(1)).alias("page_count"),
        F.min(F.struct("page_offset", "advertised_count")).getField("advertised_count").alias("list_count"),
        F.bool_and("page_valid").alias("is_valid"),
    )
    distinct_urls = listed_urls(pages, host).select(*LISTING_KEYS, "url").distinct()
    url_counts = distinct_urls.groupBy(*LISTING_KEYS).agg(
        F.count(F.lit(1)).alias("discovered_count"),
        F.count_if(~url_allowed("url", host)).alias("rejected_count"),
    )
    return per_listing.join(url_counts, LISTING_KEYS, "left").select(
        *LISTING_KEYS,
        "list_count",
        "page_count",
        F.coalesce("discovered_count", F.lit(0)).alias("discovered_count"),
        F.coalesce("rejected_count", F.lit(0)).alias("rejected_count"),
        "is_valid",
    )
