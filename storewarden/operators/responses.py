"""Classification of raw model-provider responses as authentication failures.

A compaction job that mistakes a successful answer for an auth failure throws
the answer away. The strict rule reads only the top level of a JSON object;
the older deep rule searches every string value and so flags answers that
merely mention authentication. Responses the deep rule flags and the strict
rule does not are the likely false positives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewarden.functions import auth as J
from storewarden.functions import predicates as P
from storewarden.operators import ordering as O
from storewarden.sources.workspace import written

RESPONSE_COLS = ["response_id", "agent", "provider", "received_at"]
RETRY_MICROS = 3600 * 1_000_000
CHUNK_MICROS = 3600 * 1_000_000


def classify(responses: DataFrame) -> DataFrame:
    """Every response with its strict, deep and false_positive flags."""
    flagged = responses.select(
        *RESPONSE_COLS,
        J.strict_auth_error("payload").alias("strict"),
        J.deep_auth_error("payload").alias("deep"),
    )
    return flagged.withColumn("false_positive", F.col("deep") & ~F.col("strict"))


def auth_errors(responses: DataFrame) -> DataFrame:
    """Responses that are auth failures under the strict top-level rule."""
    return responses.filter(J.strict_auth_error("payload")).select(*RESPONSE_COLS)


def auth_errors_deep(responses: DataFrame) -> DataFrame:
    """Responses that are auth failures under the deep rule."""
    return classify(responses).filter(F.col("deep")).select(*RESPONSE_COLS)


def auth_false_positives(responses: DataFrame) -> DataFrame:
    """Responses flagged by the deep rule but not the strict one."""
    return classify(responses).filter(F.col("false_positive")).select(*RESPONSE_COLS)


def provider_error_rates(responses: DataFrame) -> DataFrame:
    """Per provider and UTC day: responses, failed, strict auth errors, failed share."""
    marked = responses.select(
        "provider",
        P.utc_day("received_at").alias("day"),
        J.failed_response("payload").alias("failed"),
        J.strict_auth_error("payload").alias("auth"),
    )
    out = marked.groupBy("provider", "day").agg(
        F.count(F.lit(1)).alias("responses"), F.count_if("failed").alias("failed"), F.count_if("auth").alias("auth")
    )
    return out.withColumn("failed_share", P.share("failed", "responses"))


def failover_chains(responses: DataFrame) -> DataFrame:
    """Every run of failed responses to one agent, the providers it tried in order and the one that answered at last.

    A response follows on a failure at most an hour before it. ``answered_by`` is
    NULL when no success followed on the last failure. Responses at the same time
    count in the order of their ids; those without agent or time are left out.
    An outage can make most of an agent's responses one chain, so runs are found
    in chunks of time and counted per provider before they are put together.
    """
    known = responses.filter(F.col("agent").isNotNull() & F.col("received_at").isNotNull())
    read = known.select(*RESPONSE_COLS, J.failed_response("payload").alias("failed"), F.unix_micros("received_at").alias("us"))
    # Payloads are parsed once; the scans below read the narrow rows several times.
    read = written(read.distinct(), "response-outcomes")
    order = ["us", "response_id"]
    line = O.previous_non_null(read.withColumn("this", F.struct("failed", "us")), ["agent"], "us", order, "this", "before", chunk=CHUNK_MICROS)
    follows = F.coalesce(F.col("before.failed") & (F.col("us") - F.col("before.us") <= RETRY_MICROS), F.lit(False))
    opened = F.when(F.col("failed") & ~follows, F.struct(*order))
    line = line.filter(F.col("failed") | follows).select(*RESPONSE_COLS, "failed", "us", opened.alias("opened"))
    line = O.previous_non_null(line, ["agent"], "us", order, "opened", "running", chunk=CHUNK_MICROS)

    tried = line.groupBy("agent", F.coalesce("opened", "running").alias("chain"), "failed", "provider").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("received_at", "response_id")).alias("first"), F.max("received_at").alias("last")
    )
    failed = F.col("failed")
    in_order = F.array_sort(F.collect_list(F.when(failed, F.struct("first", "provider"))))
    answer = F.max(F.when(~failed, F.struct("last", "provider")))
    chains = tried.groupBy("agent", "chain").agg(
        F.min("first.received_at").alias("started_at"), F.max(F.when(failed, F.col("last"))).alias("last_failed_at"),
        F.sum(F.when(failed, F.col("n"))).alias("failures"), F.transform(in_order, lambda t: t["provider"]).alias("tried"), answer.alias("answer"),
    )
    return chains.select(
        "agent", F.col("chain.response_id").alias("first_response_id"), "started_at", "last_failed_at", "failures", "tried",
        F.col("answer.provider").alias("answered_by"), F.col("answer.last").alias("answered_at"),
    )
