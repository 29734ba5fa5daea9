"""Authentication-error rules for raw model-provider responses.

Two rules exist. The strict rule looks only at the top level of a JSON object:
a numeric ``status`` of 401, or a string ``message`` matching the pattern. The
older deep rule also accepts a match in any string value at any depth, which
flags successful answers that merely talk about authentication.

Both rules run in the JVM: the strict one on Spark's VARIANT type, the deep one
on the string values cut out of the value's canonical JSON text.

A payload counts as JSON only from its first to its last character. An object
that repeats a name, or is nested deeper than the parser allows, is unparsable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case-insensitive auth-failure pattern: a standalone 401 (no ASCII letter,
# digit or '_' on either side), unauthorized/unauthorised, invalid token with an
# optional '_', ' ' or '-', and the two "... failed" phrases.
AUTH_PATTERN = (
    r"(?<![A-Za-z0-9_])401(?![A-Za-z0-9_])"
    r"|unauthori[sz]ed"
    r"|invalid[_ -]?token"
    r"|authentication failed"
    r"|authorization failed"
)

AUTH_REGEX_JAVA = "(?i)" + AUTH_PATTERN

# Canonical JSON text, token by token: a name with its colon, a string value, anything else.
_STRING = r'"(?:[^"\\]|\\.)*+"'
_NAME_VALUE_OTHER = rf'{_STRING}:|({_STRING})|[^"]++'
_ESCAPE = r'\\(?:u[0-9a-fA-F]{4}|.)'

_NUMERIC_PREFIXES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "DECIMAL", "FLOAT", "DOUBLE")


def parsed(payload: str | Column = "payload") -> Column:
    """The payload as VARIANT, NULL when it is NULL or not one whole JSON value.

    The parser ignores what follows the first value. So the payload is parsed as
    the first of two array items, and counts only if its own hash comes second.
    """
    text = _col(payload)
    seal = F.xxhash64(text)
    sealed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), seal.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(sealed, "$[1]", "bigint") == seal, F.try_variant_get(sealed, "$[0]", "variant"))


def variant_kind(v: Column) -> Column:
    """Top-level JSON kind of a VARIANT: OBJECT, ARRAY, STRING, BIGINT, ..."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def field(v: Column, name: str) -> Column:
    """A top-level field of a VARIANT object, as VARIANT."""
    return F.variant_get(v, f"$.{name}", "variant")


def is_json_object(v: Column) -> Column:
    return F.coalesce(variant_kind(v) == F.lit("OBJECT"), F.lit(False))


def numeric_equals(v: Column, value: int) -> Column:
    """The VARIANT is a JSON number equal to ``value`` (strings never are)."""
    kind = variant_kind(v)
    is_number = kind.isin(*_NUMERIC_PREFIXES)
    return F.coalesce(is_number & (F.try_variant_get(v, "$", "decimal(38,10)") == F.lit(value)), F.lit(False))


def strict_auth_error(payload: str | Column = "payload") -> Column:
    """Strict rule: a JSON object with status the number 401 or a matching string message."""
    v = parsed(payload)
    msg = field(v, "message")
    msg_matches = (variant_kind(msg) == F.lit("STRING")) & F.try_variant_get(msg, "$", "string").rlike(AUTH_REGEX_JAVA)
    return is_json_object(v) & (numeric_equals(field(v, "status"), 401) | F.coalesce(msg_matches, F.lit(False)))


def failed_response(payload: str | Column = "payload") -> Column:
    """A response failed unless it is a JSON object whose status is the number 200."""
    v = parsed(payload)
    return ~(is_json_object(v) & numeric_equals(field(v, "status"), 200))


def string_values(v: Column) -> Column:
    """All string values of a VARIANT at any depth, each in quotes, names left out.

    Escaped characters are control characters, quotes or backslashes; a dot
    stands in for each, as none of them can be part of a word.
    """
    return F.regexp_replace(F.regexp_replace(F.to_json(v), _NAME_VALUE_OTHER, "$1"), _ESCAPE, ".")


def deep_auth_error(payload: str | Column = "payload") -> Column:
    """Deep rule: the strict rule, or a matching string value anywhere in valid JSON."""
    found = string_values(parsed(payload)).rlike(AUTH_REGEX_JAVA)
    return strict_auth_error(payload) | F.coalesce(found, F.lit(False))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
