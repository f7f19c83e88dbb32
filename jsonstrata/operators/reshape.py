"""Decoding and reshaping nested payloads: links, children, locales, edges."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jsonstrata.functions.columns import url_id

# A resource link as the API writes it: {"name": ..., "url": ...}.
LINK = T.StructType([T.StructField("name", T.StringType()), T.StructField("url", T.StringType())])


def decode_payload(df: DataFrame, json_col: str, contract: T.StructType, alias: str = "payload") -> DataFrame:
    """Parse ``json_col`` under ``contract``; unknown fields are ignored, missing ones NULL.

    A field whose JSON type does not fit the contract reads NULL while its
    siblings keep their values.  The parsed struct replaces the text column.
    """
    return df.withColumn(alias, F.from_json(F.col(json_col), contract)).drop(json_col)


def link_columns(link: Column, prefix: str) -> list[Column]:
    """``<prefix>_id`` and ``<prefix>_name`` of a ``{name, url}`` link."""
    return [url_id(link.getField("url")).alias(f"{prefix}_id"), link.getField("name").alias(f"{prefix}_name")]


def explode_children(df: DataFrame, array: Column, alias: str, keep: list) -> DataFrame:
    """One row per array element; a NULL or empty array gives no row."""
    return df.select(*keep, F.explode(array).alias(alias))


def filter_locale(array: Column, locale: str, language_field: str = "language") -> Column:
    """Entries of a multilingual array whose language link name equals ``locale``."""
    return F.filter(array, lambda x: x.getField(language_field).getField("name") == F.lit(locale))


def arrays_to_edges(weighted_arrays: Mapping[str, tuple[Column, Column]], target_alias: str = "target") -> Column:
    """Generator column: one ``(weight, target)`` struct per element of several arrays.

    ``weighted_arrays`` maps a label to ``(array column, weight column)``; a NULL
    array adds nothing and a target listed twice gives two rows.
    """

    def tag(weight: Column):
        # ``transform`` passes the index to two-argument lambdas, so bind the weight here.
        return lambda x: F.struct(weight.alias("weight"), x.alias(target_alias))

    parts = [F.transform(F.coalesce(arr, F.array()), tag(w)) for arr, w in weighted_arrays.values()]
    return F.explode(F.concat(*parts))
