"""What gateway errors did to conversations: crashes, empty messages and when shares changed.

Log records and messages share only an agent and a time. They are put in one line
per agent and scanned in chunks of time, or compared hour by hour through the
first and last error of each hour, so that neither a busy agent nor a flood of
one error joins every record with every message.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storewarden.functions import predicates as P
from storewarden.operators import gateway as G
from storewarden.operators import health as H
from storewarden.operators import ordering as O
from storewarden.operators import rows as R
from storewarden.sources.workspace import written

CRASH = "undefined_property"
LEAD_UP_MICROS = 5 * 60 * 1_000_000
WROTE_WITHIN_MICROS = 60 * 1_000_000
HOUR_MICROS = 3_600_000_000


def crashes(logs: DataFrame, signatures: DataFrame, crash: str = CRASH) -> DataFrame:
    """log_id, agent and ts of every record that shows the crash signature."""
    return G.signature_hits(logs, signatures.filter(F.col("signature") == crash), ["agent", "ts"]).select("log_id", "agent", "ts")


def lead_up(crashed: DataFrame, hits: DataFrame, names: list[str]) -> DataFrame:
    """log_id and ``lead_up``: the signatures of ``names`` shown by the agent in the five minutes before a crash, in order.

    Seen backwards in time, the last match before the start of those minutes is
    the first one inside them, so one scan per agent and signature finds it.
    """
    hit = hits.select("agent", "signature", (-F.unix_micros("ts")).alias("back"), F.lit(0).alias("turn"), F.col("ts").alias("first"), F.lit(None).cast("long").alias("log_id"), "ts")
    asked = crashed.select("log_id", "agent", "ts", F.explode(F.array(*map(F.lit, names))).alias("signature"))
    since = (LEAD_UP_MICROS - F.unix_micros("ts")).alias("back")
    asked = asked.select("agent", "signature", since, F.lit(1).alias("turn"), F.lit(None).cast("timestamp").alias("first"), "log_id", "ts")
    line = O.previous_non_null(hit.distinct().unionByName(asked), ["agent", "signature"], "back", ["back", "turn", "log_id"], "first", "seen", chunk=HOUR_MICROS)
    shown = line.filter((F.col("turn") == 1) & (F.col("seen") <= F.col("ts")))
    ordered = F.array_sort(F.collect_list(F.struct("seen", "signature")))
    return shown.groupBy("log_id").agg(F.transform(ordered, lambda s: s["signature"]).alias("lead_up"))


def written_by(crashed: DataFrame, messages: DataFrame) -> DataFrame:
    """log_id and ``wrote``, the earliest of ``messages`` within a minute of a crash and before the agent's next one."""
    crash = F.struct("log_id", "ts")
    events = crashed.select("agent", F.unix_micros("ts").alias("us"), F.lit(0).alias("turn"), F.col("log_id").alias("id"), crash.alias("crash"))
    message = F.struct("created_at", "store_id", "message_id")
    turns = messages.select("agent", F.unix_micros("created_at").alias("us"), F.lit(1).alias("turn"), F.col("message_id").alias("id"), message.alias("message"))
    line = O.previous_non_null(events.unionByName(turns, allowMissingColumns=True), ["agent"], "us", ["us", "turn", "id"], "crash", "latest", chunk=HOUR_MICROS)
    soon = F.col("us") - F.unix_micros("latest.ts") < WROTE_WITHIN_MICROS
    return line.filter((F.col("turn") == 1) & soon).groupBy("latest.log_id").agg(F.min("message").alias("wrote"))


def trace_crashes(logs: DataFrame, signatures: DataFrame, messages: DataFrame, parts: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every crash with the errors that led up to it and the empty message it wrote."""
    dated = F.col("agent").isNotNull() & F.col("ts").isNotNull()
    found = written(crashes(logs, signatures), "crashes")
    known = found.filter(dated)
    others = signatures.filter(F.col("signature") != CRASH)
    names = [r["signature"] for r in others.select("signature").collect()]
    hits = G.signature_hits(logs.filter(dated), others, ["agent", "ts"]).select("agent", "ts", "signature")
    empty = R.distinct_messages(messages.filter(P.is_assistant() & (F.col("content") == "") & F.col("created_at").isNotNull()))
    alone = empty.join(parts.select(*R.MESSAGE_KEY), R.MESSAGE_KEY, "left_anti")
    placed = H.with_agent(alone.select(*R.CONVERSATION_KEY, "message_id", "created_at"), conversations).filter(F.col("agent").isNotNull())
    traced = found.join(lead_up(known, hits, names), "log_id", "left").join(written_by(known, placed), "log_id", "left")
    none = F.array().cast("array<string>")
    return traced.select(
        "log_id", "agent", "ts", F.coalesce("lead_up", none).alias("lead_up"), "wrote.store_id", "wrote.message_id", F.col("wrote.created_at").alias("written_at")
    )


def empty_message_triggers(logs: DataFrame, signatures: DataFrame, messages: DataFrame, parts: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per signature and side, how often assistant messages within an hour after or before it are empty, and how often all others are.

    Whether a message is near an error depends only on the first and last error
    of its own hour, the hour before and the hour after.
    """
    hour = lambda ts: F.floor(F.unix_micros(ts) / HOUR_MICROS)
    hits = G.signature_hits(logs.filter(F.col("agent").isNotNull() & F.col("ts").isNotNull()), signatures, ["agent", "ts"])
    ends = hits.groupBy("agent", "signature", hour("ts").alias("hour")).agg(F.min(F.unix_micros("ts")).alias("first"), F.max(F.unix_micros("ts")).alias("last"))
    around = ends.select("agent", "signature", "first", "last", "hour", F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("shift"))
    of = lambda shift, column: F.max(F.when(F.col("shift") == shift, F.col(column)))
    per_hour = around.groupBy("agent", "signature", (F.col("hour") + F.col("shift")).alias("hour")).agg(
        of(0, "first").alias("first"), of(0, "last").alias("last"), of(1, "last").alias("last_before"), of(-1, "first").alias("first_after")
    )
    errors = per_hour.groupBy("agent", "hour").agg(F.collect_list(F.struct("signature", "first", "last", "last_before", "first_after")).alias("errors"))

    considered = messages.filter(P.is_assistant() & F.col("created_at").isNotNull())
    blank = P.is_blank_content().alias("blank")
    msgs = R.distinct_messages(considered.select(*R.CONVERSATION_KEY, "message_id", "created_at", blank))
    owned = R.owned_part_keys(parts).distinct().withColumn("has_parts", F.lit(True))
    msgs = H.with_agent(msgs.join(owned, R.MESSAGE_KEY, "left"), conversations).filter(F.col("agent").isNotNull())
    msgs = msgs.select("agent", F.unix_micros("created_at").alias("us"), hour("created_at").alias("hour"), (F.col("blank") & F.col("has_parts").isNull()).alias("empty"))
    msgs = written(msgs, "considered-messages")

    us = F.col("us")
    either = lambda a, b: F.coalesce(a, F.lit(False)) | F.coalesce(b, F.lit(False))
    after = either(us >= F.col("e.first"), us < F.col("e.last_before") + HOUR_MICROS)
    before = either(us < F.col("e.last"), us >= F.col("e.first_after") - HOUR_MICROS)
    met = msgs.join(errors, ["agent", "hour"]).select("us", "empty", F.explode("errors").alias("e"))
    sides = F.array(F.when(after, F.lit("after")), F.when(before, F.lit("before")))
    near = met.select("e.signature", "empty", F.explode(sides).alias("side")).groupBy("signature", "side").agg(
        F.count(F.lit(1)).alias("near"), F.count_if("empty").alias("near_empty")
    )
    every = signatures.select("signature", F.explode(F.array(F.lit("after"), F.lit("before"))).alias("side"))
    n, n_empty = msgs.agg(F.count(F.lit(1)), F.count_if("empty")).first()
    count = lambda c: F.coalesce(F.col(c), F.lit(0))
    out = every.join(near, ["signature", "side"], "left").select(
        "signature", "side", count("near").alias("near"), count("near_empty").alias("near_empty"),
        (n - count("near")).alias("other"), (n_empty - count("near_empty")).alias("other_empty"),
    )
    return out.withColumn("ratio", F.try_divide(P.share("near_empty", "near"), P.share("other_empty", "other")))


def _log_likelihood(k: Column, n: Column) -> Column:
    """The log-likelihood of ``k`` blank messages among ``n`` at their own share."""
    term = lambda x: F.when(x > 0, x * F.log(x / n)).otherwise(0.0)
    return term(k) + term(n - k)


def blank_share_shifts(daily: DataFrame) -> DataFrame:
    """The day from which on each agent's share of blank messages differs most from before, by likelihood ratio.

    ``daily`` has one row per agent and day, so an agent's days fit one task.
    """
    days = Window.partitionBy("agent").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("agent")
    sums = {f"{c}_{when}": F.sum(c).over(w) for c in ("messages", "blank") for when, w in (("before", days), ("all", whole))}
    split = daily.select("agent", "day", *[c.alias(n) for n, c in sums.items()]).filter(F.col("messages_before").isNotNull())
    n, k = (F.col(f"{c}_all") - F.col(f"{c}_before") for c in ("messages", "blank"))
    gain = _log_likelihood(F.col("blank_before"), F.col("messages_before")) + _log_likelihood(k, n) - _log_likelihood(F.col("blank_all"), F.col("messages_all"))
    score = F.greatest(F.round(gain, 6), F.lit(0.0))
    rated = split.select("agent", "day", P.share("blank_before", "messages_before").alias("share_before"), F.try_divide(k, n).alias("share_after"), score.alias("score"))
    best = rated.groupBy("agent").agg(F.min_by(F.struct("day", "share_before", "share_after", "score"), F.struct(-F.col("score"), "day")).alias("best"))
    return best.select("agent", F.col("best.day").alias("changed_on"), "best.share_before", "best.share_after", "best.score")


def size_and_timeouts(messages: DataFrame, conversations: DataFrame, logs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Per agent and UTC hour with messages: the most tokens in a conversation active then, and whether summarising timed out."""
    dated = messages.filter(F.col("created_at").isNotNull())
    msgs = R.distinct_messages(dated.select(*R.CONVERSATION_KEY, "message_id", P.utc_hour("created_at").alias("hour"), P.estimated_tokens().alias("tokens")))
    per_hour = msgs.groupBy(*R.CONVERSATION_KEY, "hour").agg(F.sum("tokens").alias("tokens"))
    so_far = Window.partitionBy(*R.CONVERSATION_KEY).orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    grown = H.with_agent(per_hour.withColumn("size", F.sum("tokens").over(so_far)), conversations).filter(F.col("agent").isNotNull())
    timeouts = G.compaction_errors_per_agent_hour(logs, signatures, ("summary_timeout",))
    sizes = grown.groupBy("agent", "hour").agg(F.max("size").alias("size"))
    return sizes.join(timeouts, ["agent", "hour"], "left").select("agent", "hour", "size", F.col("errors").isNotNull().alias("failed"))


def timeout_rate_by_size(observations: DataFrame) -> DataFrame:
    """The timeout rate as a function of ``size`` that never falls and fits ``failed`` best by least squares.

    Observations are counted per size first, so the regression sees each size once.
    """
    by_size = observations.groupBy("size").agg(F.count(F.lit(1)).alias("observations"), F.count_if("failed").alias("timeouts"))
    by_size = written(by_size.withColumn("share", P.share("timeouts", "observations")), "timeouts-by-size")
    if by_size.isEmpty():
        fitted = by_size.withColumn("prediction", F.lit(0.0))
    else:
        sizes = VectorAssembler(inputCols=["size"], outputCol="features").transform(by_size)
        fitted = IsotonicRegression(labelCol="share", weightCol="observations").fit(sizes).transform(sizes)
    steps = fitted.groupBy(F.round("prediction", 12).alias("step")).agg(
        F.min("size").alias("min_size"), F.max("size").alias("max_size"), F.sum("observations").alias("observations"), F.sum("timeouts").alias("timeouts")
    )
    return steps.select("min_size", "max_size", "observations", "timeouts", P.share("timeouts", "observations").alias("rate"))
