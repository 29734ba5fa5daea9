"""Gateway log jobs over a folder of log tables: ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storewarden.operators import gateway as G
from storewarden.sources.tables import read_table


def _logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gateway_logs")


def _signatures(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_signatures")


def parse_log_lines(spark: SparkSession, root: str) -> DataFrame:
    return G.parse_log_lines(_logs(spark, root))


def match_signatures(spark: SparkSession, root: str) -> DataFrame:
    return G.match_signatures(_logs(spark, root), _signatures(spark, root)).select("log_id", "signature", "category")


MATCH_SIGNATURES_SQL = """
SELECT DISTINCT g.log_id, s.signature, s.category FROM gateway_logs g JOIN log_signatures s ON contains(g.line, s.needle)
"""


def error_bursts(spark: SparkSession, root: str, gap: str = "5 minutes", min_count: int = 3) -> DataFrame:
    return G.error_bursts(_logs(spark, root), _signatures(spark, root), gap, min_count)


ERROR_BURSTS_SQL = """
WITH g AS (SELECT DISTINCT log_id, agent, ts, line FROM gateway_logs WHERE agent IS NOT NULL AND ts IS NOT NULL),
h AS (SELECT DISTINCT g.log_id, g.agent, g.ts, s.signature FROM g JOIN log_signatures s ON contains(g.line, s.needle)),
o AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w >= INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS brk
      FROM h WINDOW w AS (PARTITION BY agent, signature ORDER BY ts, log_id)),
b AS (SELECT *, sum(brk) OVER (PARTITION BY agent, signature ORDER BY ts, log_id ROWS UNBOUNDED PRECEDING) AS burst FROM o)
SELECT agent, signature, min(ts) AS first_ts, max(ts) AS last_ts, CAST(count(*) AS BIGINT) AS n
FROM b GROUP BY agent, signature, burst HAVING count(*) >= 3
"""


def handshake_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return G.handshake_latency_quantiles(_logs(spark, root))


def log_level_counts(spark: SparkSession, root: str) -> DataFrame:
    return G.log_level_counts(_logs(spark, root)).select("host", "hour", "level", "n")


LOG_LEVEL_COUNTS_SQL = r"""
WITH g AS (SELECT DISTINCT log_id, host, ts, line FROM gateway_logs WHERE ts IS NOT NULL),
l AS (SELECT host, date_trunc('hour', timezone('UTC', ts)) AS hour,
        CASE WHEN regexp_matches(line, '^\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2} +\S+ +[^\s\[]+\[[^\]]*\]: ', 's')
             THEN lower(regexp_extract(line, '^\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2} +(\S+)', 1))
             WHEN json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line, '$.level') = 'VARCHAR'
             THEN lower(line ->> '$.level') END AS level
      FROM g)
SELECT host, timezone('UTC', hour) AS hour, level, CAST(count(*) AS BIGINT) AS n FROM l GROUP BY ALL
"""


def top_error_signatures_daily(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return G.top_error_signatures_daily(_logs(spark, root), _signatures(spark, root), k)


TOP_ERROR_SIGNATURES_DAILY_SQL = """
WITH g AS (SELECT DISTINCT log_id, ts, line FROM gateway_logs WHERE ts IS NOT NULL),
h AS (SELECT DISTINCT g.log_id, g.ts, s.signature FROM g JOIN log_signatures s ON contains(g.line, s.needle)),
d AS (SELECT CAST(timezone('UTC', h.ts) AS DATE) AS day, h.signature, count(*) AS n FROM h GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, signature) AS rank FROM d)
SELECT day, CAST(rank AS INTEGER) AS rank, signature, CAST(n AS BIGINT) AS n FROM r WHERE rank <= 3
"""


def late_log_records(spark: SparkSession, root: str) -> DataFrame:
    return G.late_log_records(_logs(spark, root))


LATE_LOG_RECORDS_SQL = """
SELECT DISTINCT log_id, host, agent, ts, ingested_at,
  CAST(floor((epoch_us(ingested_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS delay_seconds
FROM gateway_logs WHERE ts IS NOT NULL AND epoch_us(ingested_at) - epoch_us(ts) > 3600000000
"""


def unknown_error_lines(spark: SparkSession, root: str) -> DataFrame:
    return G.unknown_error_lines(_logs(spark, root), _signatures(spark, root)).select("shape", "n", "first_ts", "last_ts")


UNKNOWN_ERROR_LINES_SQL = r"""
WITH g AS (SELECT DISTINCT log_id, ts, line FROM gateway_logs),
e AS (SELECT *, regexp_extract(line, '^\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2} +(\S+) +[^\s\[]+\[[^\]]*\]: (.*)$', ['lvl', 'msg'], 's') AS x
      FROM g WHERE regexp_matches(line, '^\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2} +\S+ +[^\s\[]+\[[^\]]*\]: ', 's')),
u AS (SELECT * FROM e WHERE lower(x.lvl) = 'error'
      AND NOT EXISTS (SELECT 1 FROM log_signatures s WHERE contains(e.line, s.needle)))
SELECT split_part(regexp_replace(x.msg, '[0-9]+', '#', 'g'), chr(10), 1) AS shape, CAST(count(*) AS BIGINT) AS n,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM u GROUP BY ALL
"""


def compaction_failure_causes(spark: SparkSession, root: str) -> DataFrame:
    """Whether the provider really refused access before each compaction auth failure."""
    return G.compaction_failure_causes(_logs(spark, root), _signatures(spark, root), read_table(spark, root, "provider_responses"))
