"""Scalar column expressions.

Each function returns a ``Column`` built only from Spark built-ins, so it stays
inside whole-stage code generation.  ANSI mode is on by default in Spark 4, so
every cast that can fail on dirty input uses its ``try_`` form.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

__all__ = [
    "url_id",
    "content_hash",
    "json_string_field",
    "json_probe",
    "probe_is_strict_json",
    "probe_string_field",
    "is_strict_json",
    "utf8_length",
    "collapse_breaks",
    "first_match",
    "surrogate_key",
    "first_non_null",
    "scale_unit",
    "expected_value",
    "classify_weight",
    "dominant_label",
    "error_summary",
    "latest_timestamp",
    "utc_day",
    "utc_hour",
    "any_null",
    "url_allowed",
]

# Last path segment of a link when it is all digits, with or without the final slash.
_LAST_NUMERIC_SEGMENT = r"/([0-9]+)/?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_id(url) -> Column:
    """Id at the end of a resource link, e.g. ``.../type/12/`` -> 12; otherwise NULL."""
    digits = F.regexp_extract(_col(url), _LAST_NUMERIC_SEGMENT, 1)
    return F.when(digits != "", digits.try_cast(T.LongType()))


def content_hash(text) -> Column:
    """Lower-case SHA-256 hex of the exact UTF-8 text; NULL for NULL."""
    return F.sha2(_col(text), 256)


def json_string_field(json_text, field: str) -> Column:
    """A top-level field of a JSON object, only when its value is a JSON string."""
    return probe_string_field(json_probe(json_text, field), field)


# Parser options for strict JSON: no NaN/Infinity, no single quotes, no unquoted names.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
}


def json_probe(json_text, *fields: str) -> Column:
    """One streaming parse of a JSON document for validity and chosen top-level fields.

    Returns a struct with ``_corrupt_record`` (the text when the document is
    not a JSON object or is malformed) and each requested field as VARIANT,
    so its JSON type can be checked.  The parse skips everything else, which
    is much cheaper than building a full VARIANT of the document.
    """
    schema = ", ".join(["_corrupt_record STRING"] + [f"`{f}` VARIANT" for f in fields])
    return F.from_json(_col(json_text), schema, STRICT_JSON_OPTIONS)


def probe_is_strict_json(probe: Column, json_text) -> Column:
    """Strict-JSON verdict from :func:`json_probe`.

    An object that parsed cleanly is valid.  Anything else (a top-level array
    or scalar, or a malformed text) is settled by a full parse, which is rare.
    The parsers stop at the end of the first document, so text after it is found
    by reading the whole as the one element of an array.
    """
    text = _col(json_text)
    clean_object = probe.isNotNull() & probe.getField("_corrupt_record").isNull()
    length = lambda end: F.json_array_length(F.concat(F.lit("["), text, F.lit(end)))
    alone = F.coalesce((length("]") == 1) & (length(",0]") == 2), F.lit(False))
    return alone & F.when(clean_object, F.lit(True)).otherwise(F.try_parse_json(text).isNotNull())


def probe_string_field(probe: Column, field: str) -> Column:
    """A field read by :func:`json_probe`, only when its value is a JSON string."""
    value = probe.getField(field)
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def is_strict_json(json_text) -> Column:
    """True when the text is JSON; NaN and Infinity are not JSON."""
    return probe_is_strict_json(json_probe(json_text), json_text)


def utf8_length(text) -> Column:
    """Size of the text in UTF-8 bytes."""
    return F.octet_length(_col(text)).cast(T.LongType())


def collapse_breaks(text) -> Column:
    """Each run of line feeds, carriage returns and form feeds becomes one space."""
    return F.regexp_replace(_col(text), r"[\n\r\f]+", " ")


def first_match(array, predicate) -> Column:
    """First element, in array order, meeting ``predicate``; NULL if none."""
    return F.get(F.filter(_col(array), predicate), 0)


def surrogate_key(prefix: str, *parts) -> Column:
    """``prefix|part|part...``; NULL when any part is NULL."""
    pieces = [F.lit(prefix)]
    for p in parts:
        pieces += [F.lit("|"), _col(p).cast(T.StringType())]
    return F.concat(*pieces)


def first_non_null(*cols) -> Column:
    """First non-NULL value; an empty string counts as a value."""
    return F.coalesce(*[_col(c) for c in cols])


def scale_unit(value, divisor: int = 10) -> Column:
    """``value / divisor`` in exact decimal arithmetic, two decimal places."""
    exact = _col(value).try_cast(T.DecimalType(20, 0)) / F.lit(divisor).cast(T.DecimalType(20, 0))
    return exact.try_cast(T.DecimalType(10, 2))


def expected_value(value, percent) -> Column:
    """``value * percent / 100`` as an exact decimal; a NULL percent means 100."""
    pct = F.coalesce(_col(percent), F.lit(100)).cast(T.DecimalType(12, 0))
    exact = _col(value).cast(T.DecimalType(12, 0)) * pct / F.lit(100).cast(T.DecimalType(12, 0))
    return exact.try_cast(T.DecimalType(10, 2))


def classify_weight(weight) -> Column:
    """Damage class of a multiplier: immune, resisted, super_effective or neutral."""
    w = _col(weight)
    return (
        F.when(w == 0, "immune")
        .when(w == 0.5, "resisted")
        .when(w == 2, "super_effective")
        .otherwise("neutral")
    )


def dominant_label(first, second, when_first: str, otherwise: str) -> Column:
    """``when_first`` if first >= second, else ``otherwise`` (also when either is NULL)."""
    return F.when(_col(first) >= _col(second), F.lit(when_first)).otherwise(F.lit(otherwise))


def error_summary(error_type, message, limit: int = 1000) -> Column:
    """``Type: message`` cut to ``limit`` characters."""
    return F.substring(F.concat_ws(": ", _col(error_type), _col(message)), 1, limit)


def latest_timestamp(*cols) -> Column:
    """Latest of several timestamps, ignoring NULLs."""
    return F.greatest(*[_col(c) for c in cols])


def _to_utc_wallclock(ts) -> Column:
    return F.to_utc_timestamp(_col(ts), F.current_timezone())


def utc_day(ts) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.to_date(_to_utc_wallclock(ts))


def utc_hour(ts) -> Column:
    """Instant truncated to its UTC hour, whatever the session time zone."""
    return F.from_utc_timestamp(F.date_trunc("hour", _to_utc_wallclock(ts)), F.current_timezone())


def any_null(*cols) -> Column:
    """True when any of the columns is NULL."""
    return reduce(lambda a, b: a | b, [_col(c).isNull() for c in cols])


def url_allowed(url, host: str, scheme: str = "https") -> Column:
    """True only for ``scheme://host/...`` URLs, both compared case-insensitively."""
    u = _col(url)
    proto = F.lower(F.try_parse_url(u, F.lit("PROTOCOL")))
    found = F.lower(F.try_parse_url(u, F.lit("HOST")))
    return F.coalesce((proto == scheme.lower()) & (found == host.lower()), F.lit(False))
