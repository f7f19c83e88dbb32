"""Comparing JSON values by what they say instead of how they are written."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens of a compact JSON text: strings whole, so that nothing inside them is taken for a number.
_TOKEN = r'"(?:[^"\\]|\\.)*+"|-?[0-9][0-9.eE+-]*+|[^"0-9-]'
# A number that the JSON writer prints as a floating-point one.
_FLOAT = r"-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?"
# A cheap test whether a text may hold one.
_HAS_FLOAT = r"\.0(?![0-9])|[0-9]E"


def _plain_number(token: Column) -> Column:
    """A floating-point number in plain digits without trailing zeros; as it is where 38 digits cannot hold it."""
    size = F.abs(token.try_cast("double"))
    exact = F.when(size == 0, F.lit("0"))
    for scale, below in ((37, 1), (10, 1e28), (0, 1e38)):
        number = token.try_cast(f"decimal(38,{scale})")
        digits = number.cast("string")
        digits = F.regexp_replace(digits, r"\.?0+$", "") if scale else digits
        exact = exact.when((size < below) & (F.abs(number.cast("double")) == size), digits)
    return F.coalesce(exact, token)


def canonical_json(value: Column) -> Column:
    """The text of a VARIANT that equal JSON values share.

    White space, escapes and the order of object keys make no difference, nor does the way
    a number is written: 1, 1.0 and 10e-1 are one value.  Strings, numbers and flags
    stay apart, and the order of lists counts.
    """
    text = F.to_json(value)
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), 0)
    whole = rf"^{_FLOAT}$"
    rewritten = F.array_join(F.transform(tokens, lambda t: F.when(t.rlike(whole), _plain_number(t)).otherwise(t)), "")
    return F.when(text.rlike(_HAS_FLOAT), rewritten).otherwise(text)


def field_hashes(json_text) -> Column:
    """``[{name, hash}]``: the top-level fields of a JSON object with a hash of each value, by name.

    Equal values have equal hashes (see :func:`canonical_json`).  A text that is not a
    JSON object has no fields; of a repeated key the last value counts.
    """
    parsed = F.try_parse_json(F.col(json_text) if isinstance(json_text, str) else json_text)
    fields = F.map_entries(F.try_variant_get(parsed, "$", "map<string,variant>"))
    # A null inside the map stands for JSON null.
    hashed = F.transform(fields, lambda f: F.struct(f.key.alias("name"), F.xxhash64(F.coalesce(canonical_json(f.value), F.lit("null"))).alias("hash")))
    return F.coalesce(F.array_sort(hashed), F.array().cast("array<struct<name: string, hash: bigint>>"))
