"""Provider-response jobs: ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storewarden.operators import responses as RS
from storewarden.sources import snapshots as SN
from storewarden.sources.tables import read_table
from storewarden.sources.workspace import new_output_dir


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "provider_responses")


def classify_provider_responses(spark: SparkSession, root: str) -> DataFrame:
    """Flag every response and write the flagged response table."""
    flagged = RS.classify(_responses(spark, root)).select(
        "response_id", "agent", "provider", "strict", "deep", "false_positive"
    )
    return SN.materialize(spark, flagged, f"{new_output_dir(spark, 'flagged-responses')}/responses")


def auth_errors(spark: SparkSession, root: str) -> DataFrame:
    return RS.auth_errors(_responses(spark, root))


def auth_errors_deep(spark: SparkSession, root: str) -> DataFrame:
    return RS.auth_errors_deep(_responses(spark, root))


def auth_false_positives(spark: SparkSession, root: str) -> DataFrame:
    return RS.auth_false_positives(_responses(spark, root))


def provider_error_rates(spark: SparkSession, root: str) -> DataFrame:
    return RS.provider_error_rates(_responses(spark, root)).select(
        "provider", "day", "responses", "failed", "auth", "failed_share"
    )


def failover_chains(spark: SparkSession, root: str) -> DataFrame:
    """Runs of failed responses per agent: which providers were tried, and which one answered."""
    return RS.failover_chains(_responses(spark, root))


FAILOVER_CHAINS_SQL = """
WITH r AS (SELECT DISTINCT response_id, agent, provider, received_at, payload FROM provider_responses
           WHERE agent IS NOT NULL AND received_at IS NOT NULL),
j AS (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM r),
f AS (SELECT *, NOT coalesce(json_type(body) = 'OBJECT' AND json_type(body, '$.status') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        AND TRY_CAST(body ->> '$.status' AS DOUBLE) = 200, false) AS failed FROM j),
b AS (SELECT *, coalesce(lag(failed) OVER w AND received_at <= lag(received_at) OVER w + INTERVAL 1 HOUR, false) AS follows
      FROM f WINDOW w AS (PARTITION BY agent ORDER BY received_at, response_id)),
c AS (SELECT *, count(*) FILTER (WHERE failed AND NOT follows) OVER (PARTITION BY agent ORDER BY received_at, response_id) AS chain
      FROM b WHERE failed OR follows),
p AS (SELECT agent, chain, provider, min((received_at, response_id)) AS first FROM c WHERE failed GROUP BY ALL),
t AS (SELECT agent, chain, list(provider ORDER BY first) AS tried FROM p GROUP BY ALL)
SELECT agent, arg_min(response_id, (received_at, response_id)) AS first_response_id, min(received_at) AS started_at,
  max(received_at) FILTER (WHERE failed) AS last_failed_at, count(*) FILTER (WHERE failed) AS failures, any_value(tried) AS tried,
  max(provider) FILTER (WHERE NOT failed) AS answered_by, max(received_at) FILTER (WHERE NOT failed) AS answered_at
FROM c JOIN t USING (agent, chain) GROUP BY agent, chain
"""
