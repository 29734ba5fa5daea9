"""Column expressions shared by the audit, repair and health jobs.

Every helper returns a Column, so the rules stay JVM-side inside whole-stage
codegen and Catalyst can push the simple ones down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three stored spellings a writer uses for "no content" on an assistant row.
BLANK_CONTENT_VALUES = ("", "[]")

UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"


def is_assistant(role: str | Column = "role") -> Column:
    """Role is exactly 'assistant' (case-sensitive, NULL is not).

    Null-safe equality is never NULL, so the test is safe under negation, and
    unlike a coalesce wrapper it is pushed down to the Parquet scan.
    """
    return _col(role).eqNullSafe(F.lit("assistant"))


def is_blank_content(content: str | Column = "content") -> Column:
    """Content is NULL, '' or the text '[]' exactly; never trimmed or parsed."""
    c = _col(content)
    return c.isNull() | c.isin(*BLANK_CONTENT_VALUES)


def is_blank_assistant(role: str | Column = "role", content: str | Column = "content") -> Column:
    """An assistant message whose stored content is blank."""
    return is_assistant(role) & is_blank_content(content)


def is_null_or_empty(content: str | Column = "content") -> Column:
    """Content NULL or ''; the rule an assembled turn uses to fall back to no block."""
    c = _col(content)
    return c.isNull() | (c == F.lit(""))


def fold_ascii(value: str | Column) -> Column:
    """Lower-case A-Z only, leaving every other character as it is."""
    return F.translate(_col(value), UPPER_ASCII, LOWER_ASCII)


def like_pattern_for(agent: str) -> str:
    """The LIKE pattern '%agent%' with A-Z folded and backslashes made literal.

    '%' and '_' inside the agent stay wildcards, matching a plain SQL LIKE with
    no escape character.
    """
    folded = agent.translate(str.maketrans(UPPER_ASCII, LOWER_ASCII))
    return "%" + folded.replace("\\", "\\\\") + "%"


def session_key_matches(agent: str, key: str | Column = "session_key") -> Column:
    """session_key LIKE '%agent%' under ASCII case folding; NULL keys never match."""
    k = _col(key)
    return F.coalesce(fold_ascii(k).like(like_pattern_for(agent)), F.lit(False))


def agent_of(key: str | Column = "session_key") -> Column:
    """Agent name: text after a leading 'agent:' up to the next ':'; NULL otherwise."""
    k = _col(key)
    return F.when(k.startswith("agent:"), F.regexp_extract(k, r"^agent:([^:]*)", 1))


def estimated_tokens(content: str | Column = "content") -> Column:
    """ceil(characters / 4) of a text, NULL counted as 0."""
    n = F.coalesce(F.length(_col(content)), F.lit(0)).cast("long")
    return F.floor((n + F.lit(3)) / F.lit(4)).cast("long")


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, in any session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def utc_hour(ts: str | Column) -> Column:
    """Start of the UTC hour holding a timestamp, in any session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def share(part: str | Column, whole: str | Column) -> Column:
    """part / whole as a double, NULL when whole is 0."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))


def percent_one_decimal(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole rounded half up to one decimal, in whole numbers so that no half is lost."""
    part, whole = (_col(c).cast("decimal(30,0)") for c in (part, whole))
    tenths = F.call_function("div", part * 2000 + whole, whole * 2)
    return F.when(whole != 0, tenths / F.lit(10.0))


def millis_between(start: str | Column, end: str | Column) -> Column:
    """end - start in whole milliseconds, truncated toward zero."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return ((micros - micros % F.lit(1000)) / F.lit(1000)).cast("long")


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """end - start in whole seconds, rounded down."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
