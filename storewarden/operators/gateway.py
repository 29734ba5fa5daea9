"""Gateway log analytics: parsing the three line shapes, signatures, bursts, volumes.

Shipped log records repeat whole rows when re-shipped; rows equal in log_id are
copies. Jobs therefore filter, match and project records where they are read and
collapse the copies last, so that a line crosses a shuffle only if the result
holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storewarden.functions import auth as J
from storewarden.functions import predicates as P
from storewarden.functions import signatures as S
from storewarden.operators import ordering as O
from storewarden.sources.workspace import written

# Time-prefixed line: clock, UTC offset, level, channel[account]: message.
# (?s) lets the message run over the newlines of a multi-line record.
PREFIXED_LINE = r"(?s)^(\d{2}:\d{2}:\d{2})([+-]\d{2}:\d{2}) +(\S+) +([^\s\[]+)\[([^\]]*)\]: (.*)$"
CLOSE_CODE = r"gateway closed \((-?\d+)"

# Time chunk of the ordered scans behind error bursts: one minute of matches.
BURST_CHUNK_MICROS = 60_000_000


def one_per_log_id(records: DataFrame, *more: str) -> DataFrame:
    """Collapse re-shipped copies to one row per log_id (and ``more`` columns)."""
    return records.dropDuplicates(["log_id", *more])


def _integer_field(v, name: str):
    f = J.field(v, name)
    kind = J.variant_kind(f)
    integral = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | (
        (kind == F.lit("DECIMAL")) & F.schema_of_variant(f).endswith(",0)")
    )
    return F.when(integral, F.try_variant_get(f, "$", "bigint"))


def _string_field(v, name: str):
    f = J.field(v, name)
    return F.when(J.variant_kind(f) == F.lit("STRING"), F.try_variant_get(f, "$", "string"))


# What stands between the six parts of a time-prefixed line once it is cut.
_CUT = "\x01"


def with_line_shape(logs: DataFrame) -> DataFrame:
    """``logs`` with ``_parts`` of a time-prefixed line and ``_json`` of a one-line JSON object, each NULL for other lines."""
    marked = F.regexp_replace("line", PREFIXED_LINE, _CUT.join(f"${i}" for i in range(1, 7)))
    cut = logs.withColumn("_parts", F.when(F.col("line").rlike(PREFIXED_LINE), F.split(marked, _CUT, 6)))
    read = cut.withColumn("_json", F.when(F.col("_parts").isNull() & F.col("line").contains("{"), J.parsed("line")))
    return read.withColumn("_json", F.when(J.is_json_object(F.col("_json")), F.col("_json")))


def line_fields() -> dict:
    """Columns of a log line after ``with_line_shape``, by name: clock, utc_offset, level, channel,
    account, message, close_code, cause, duration_ms, handshake_ms."""
    part = lambda i: F.get("_parts", F.lit(i))
    v = F.col("_json")
    return {
        "clock": F.coalesce(part(0), _string_field(v, "time")),
        "utc_offset": part(1),
        "level": F.lower(F.coalesce(part(2), _string_field(v, "level"))),
        "channel": part(3),
        "account": part(4),
        "message": F.coalesce(part(5), F.when(v.isNull(), F.col("line"))),
        "close_code": F.when(F.col("line").rlike(CLOSE_CODE), F.regexp_extract("line", CLOSE_CODE, 1)).try_cast("int"),
        "cause": _string_field(v, "cause"),
        "duration_ms": _integer_field(v, "durationMs"),
        "handshake_ms": _integer_field(v, "handshakeMs"),
    }


def parse_log_lines(logs: DataFrame) -> DataFrame:
    """One row per log_id with the fields of its line shape; unmatched lines keep only the message."""
    shaped = with_line_shape(logs.select("log_id", "line"))
    return one_per_log_id(shaped.select("log_id", *[c.alias(n) for n, c in line_fields().items()]))


def match_signatures(logs: DataFrame, signatures: DataFrame) -> DataFrame:
    """One row per (log_id, signature) whose needle occurs in the line, with its category."""
    return one_per_log_id(S.signature_matches(logs, signatures, ["log_id"]), "signature", "category")


def signature_hits(logs: DataFrame, signatures: DataFrame, cols: list[str]) -> DataFrame:
    """log_id, ``cols`` of the record and signature, one row per record and signature its line shows."""
    return one_per_log_id(S.signature_matches(logs, signatures, ["log_id", *cols]).drop("category"), "signature")


def error_bursts(logs: DataFrame, signatures: DataFrame, gap: str = "5 minutes", min_count: int = 3) -> DataFrame:
    """Bursts of one signature on one agent: matches less than ``gap`` apart, at least ``min_count``.

    A burst starts at a match whose previous match (same agent and signature)
    is at least ``gap`` earlier, or that has none. Matches are first counted
    per distinct timestamp; the previous timestamp and the start each row
    belongs to come from chunked ordered scans (``operators.ordering``), so a
    signature that floods one agent is spread over one task per time chunk
    instead of one task for all its matches. Each burst is then a grouped
    aggregate keyed by its start.
    """
    known = logs.filter(F.col("agent").isNotNull() & F.col("ts").isNotNull())
    group = ["agent", "signature"]
    per_ts = signature_hits(known, signatures, ["agent", "ts"]).groupBy(*group, "ts").agg(F.count(F.lit(1)).alias("_n"))
    # The scans below read the few matches several times; the lines are matched once.
    per_ts = written(per_ts.withColumn("_us", F.unix_micros("ts")), "burst-matches")
    with_prev = O.previous_non_null(per_ts, group, "_us", ["_us"], "ts", "_prev_ts", chunk=BURST_CHUNK_MICROS)
    opens = F.col("_prev_ts").isNull() | (F.col("ts") >= F.col("_prev_ts") + F.expr(f"INTERVAL '{gap}'"))
    starts = with_prev.withColumn("_start", F.when(opens, F.col("ts"))).drop("_prev_ts")
    keyed = O.previous_non_null(starts, group, "_us", ["_us"], "_start", "_prev_start", chunk=BURST_CHUNK_MICROS)
    return (
        keyed.groupBy(*group, F.coalesce(F.col("_start"), F.col("_prev_start")).alias("_burst"))
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.sum("_n").alias("n"))
        .filter(F.col("n") >= F.lit(min_count))
        .select("agent", "signature", "first_ts", "last_ts", "n")
    )


def log_level_counts(logs: DataFrame) -> DataFrame:
    """Records per host, UTC hour and level (NULL its own group)."""
    shaped = with_line_shape(logs.filter(F.col("ts").isNotNull()).select("log_id", "host", "ts", "line"))
    recs = one_per_log_id(shaped.select("log_id", "host", P.utc_hour("ts").alias("hour"), line_fields()["level"].alias("level")))
    return recs.groupBy("host", "hour", "level").agg(F.count(F.lit(1)).alias("n"))


def top_error_signatures_daily(logs: DataFrame, signatures: DataFrame, k: int = 3) -> DataFrame:
    """Per UTC day, the ``k`` signatures with most matched records (ties by name)."""
    hits = signature_hits(logs.filter(F.col("ts").isNotNull()), signatures, ["ts"])
    daily = hits.groupBy(P.utc_day("ts").alias("day"), "signature").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("day").orderBy(F.col("n").desc(), F.col("signature").asc())
    return daily.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "day", F.col("rank").cast("int").alias("rank"), "signature", "n"
    )


def late_log_records(logs: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Records collected more than ``threshold_seconds`` after they happened."""
    delay = P.whole_seconds_between("ts", "ingested_at")
    micros = F.unix_micros("ingested_at") - F.unix_micros("ts")
    late = logs.filter(micros > F.lit(threshold_seconds * 1_000_000))
    return one_per_log_id(late.select("log_id", "host", "agent", "ts", "ingested_at", delay.alias("delay_seconds")))


def unknown_error_records(logs: DataFrame, signatures: DataFrame) -> DataFrame:
    """log_id, ts and the first line of the message of error-level time-prefixed records matching no signature."""
    errors = with_line_shape(logs.select("log_id", "ts", "line")).filter(F.lower(F.get("_parts", F.lit(2))) == F.lit("error"))
    unknown = errors.filter(F.size(S.shown_signatures(signatures)) == 0)
    return one_per_log_id(unknown.select("log_id", "ts", F.substring_index(F.get("_parts", F.lit(5)), "\n", 1).alias("message")))


def unknown_error_lines(logs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Unknown error records grouped by the shape of their message, its numbers left out."""
    return unknown_error_records(logs, signatures).groupBy(F.regexp_replace("message", "[0-9]+", "#").alias("shape")).agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def handshake_latency_quantiles(logs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per host: count, and approximate p50/p99 of handshake and connection times."""
    shaped = with_line_shape(logs.select("log_id", "host", "line"))
    parts = line_fields()
    read = shaped.select("log_id", "host", parts["cause"].alias("cause"), parts["handshake_ms"].alias("hs"), parts["duration_ms"].alias("du"))
    timeouts = read.filter((F.col("cause") == F.lit("handshake-timeout")) & F.col("hs").isNotNull() & F.col("du").isNotNull())
    fields = one_per_log_id(timeouts)
    return fields.groupBy("host").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("hs", 0.5, accuracy).cast("long").alias("handshake_p50"),
        F.percentile_approx("hs", 0.99, accuracy).cast("long").alias("handshake_p99"),
        F.percentile_approx("du", 0.5, accuracy).cast("long").alias("duration_p50"),
        F.percentile_approx("du", 0.99, accuracy).cast("long").alias("duration_p99"),
    )


def compaction_errors_per_agent_hour(
    logs: DataFrame, signatures: DataFrame, names=("compaction_auth", "summary_timeout")
) -> DataFrame:
    """(agent, hour, errors): distinct records with agent and ts showing one of ``names``."""
    known = logs.filter(F.col("agent").isNotNull() & F.col("ts").isNotNull())
    recs = one_per_log_id(signature_hits(known, signatures.filter(F.col("signature").isin(*names)), ["agent", "ts"]))
    return recs.groupBy("agent", P.utc_hour("ts").alias("hour")).agg(F.count(F.lit(1)).alias("errors"))


def incident_correlation(errors: DataFrame, blank: DataFrame) -> DataFrame:
    """Per agent and hour: compaction error records next to blank assistant messages."""
    e = errors.select("agent", "hour", F.col("errors").cast("long").alias("errors"), F.lit(0).cast("long").alias("blank"))
    b = blank.select("agent", "hour", F.lit(0).cast("long").alias("errors"), F.col("blank").cast("long").alias("blank"))
    out = e.unionByName(b).groupBy("agent", "hour").agg(
        F.sum("errors").cast("long").alias("errors"), F.sum("blank").cast("long").alias("blank")
    )
    return out.filter((F.col("errors") > 0) | (F.col("blank") > 0))


def compaction_failure_causes(logs: DataFrame, signatures: DataFrame, responses: DataFrame) -> DataFrame:
    """What the provider had really answered before each compaction auth failure in the logs.

    The latest response of the same agent at or before the record tells: a strict
    auth error is one, a successful answer makes the failure a false alarm. Both
    tables are merged in time order and scanned in chunks of an hour, so a busy
    agent is not one task.
    """
    needles = signatures.filter(F.col("signature") == F.lit("compaction_auth"))
    failures = one_per_log_id(S.signature_matches(logs, needles, ["log_id", "agent", "ts"]).drop("signature", "category"))
    cause = (
        F.when(J.strict_auth_error("payload"), F.lit("auth_error"))
        .when(~J.failed_response("payload"), F.lit("false_alarm"))
        .otherwise(F.lit("other_failure"))
    )
    answer = F.struct("response_id", "received_at", cause.alias("cause"))
    answers = responses.select("agent", F.unix_micros("received_at").alias("_us"), F.lit(0).alias("_turn"), F.col("response_id").alias("_id"), answer.alias("_answer"))
    answers = answers.withColumns({"log_id": F.lit(None).cast("long"), "ts": F.lit(None).cast("timestamp")})
    asked = failures.select("agent", F.unix_micros("ts").alias("_us"), F.lit(1).alias("_turn"), F.col("log_id").alias("_id"), "log_id", "ts")
    placed = F.col("agent").isNotNull() & F.col("_us").isNotNull()
    events = written(answers.unionByName(asked.filter(placed), allowMissingColumns=True), "compaction-events")
    known = O.previous_non_null(events, ["agent"], "_us", ["_us", "_turn", "_id"], "_answer", "_latest", chunk=3_600_000_000)
    answered = known.filter(F.col("_turn") == 1).select("log_id", "agent", "ts", "_latest")
    alone = asked.filter(~placed).select("log_id", "agent", "ts", F.lit(None).cast(answered.schema["_latest"].dataType).alias("_latest"))
    return answered.unionByName(alone).select(
        "log_id", "agent", "ts", "_latest.response_id", "_latest.received_at", F.coalesce("_latest.cause", F.lit("unknown")).alias("cause")
    )
