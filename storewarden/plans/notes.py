"""Incident-note jobs: ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storewarden.operators import notes as N
from storewarden.sources import snapshots as SN
from storewarden.sources.tables import read_table
from storewarden.sources.workspace import new_output_dir, written


def _notes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "incident_notes")


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return N.catalog_notes(_notes(spark, root), read_table(spark, root, "note_categories"))


def catalog_notes(spark: SparkSession, root: str) -> DataFrame:
    """Parse every note and write the note table."""
    catalog = _catalog(spark, root).select("path", "category", "note_date", "title", "sections", "tags")
    return SN.materialize(spark, catalog, f"{new_output_dir(spark, 'notes')}/notes")


def note_index(spark: SparkSession, root: str) -> DataFrame:
    return N.note_index(written(_catalog(spark, root), "note-catalog"))


def notes_by_tag(spark: SparkSession, root: str, tags=None) -> DataFrame:
    return N.notes_by_tag(_catalog(spark, root), tags).select("tag", "path", "note_date", "title")


def note_sections(spark: SparkSession, root: str) -> DataFrame:
    sections = N.note_sections(_notes(spark, root))
    return sections.select("path", "heading", "body", F.length("body").cast("int").alias("chars"))


def notes_for_signatures(spark: SparkSession, root: str) -> DataFrame:
    return N.notes_for_signatures(
        _notes(spark, root), read_table(spark, root, "log_signatures"), read_table(spark, root, "gateway_logs")
    )


NOTES_FOR_SIGNATURES_SQL = """
WITH seen AS (SELECT s.signature, count(DISTINCT g.log_id) AS seen FROM log_signatures s
              JOIN gateway_logs g ON contains(g.line, s.needle) GROUP BY ALL),
hits AS (SELECT DISTINCT s.signature, n.path FROM log_signatures s JOIN incident_notes n ON contains(n.text, s.needle))
SELECT s.signature, h.path, CAST(coalesce(seen.seen, 0) AS BIGINT) AS seen
FROM (SELECT DISTINCT signature FROM log_signatures) s LEFT JOIN hits h USING (signature) LEFT JOIN seen USING (signature)
"""


def diagnose_agents(spark: SparkSession, root: str) -> DataFrame:
    """The known errors of every agent with the newest recorded fix."""
    return N.diagnose_agents(read_table(spark, root, "gateway_logs"), read_table(spark, root, "log_signatures"), _notes(spark, root))
