"""Incident notes as tables: catalogue, sections, tags and links to log signatures.

Notes are Markdown files at ``issues/<category>/<YYYY-MM-DD>-<slug>.md`` with a
'# ' title, '## ' sections and tags given as a '## Tags' / '## 标签' section,
an inline '**Tags**:' / '**标签**:' line, or not at all.

Parsing is line-oriented: each note is exploded into numbered lines, and two
running sums over the note's lines track whether a line sits inside a ```
fence and which section it belongs to. A window partition is one note, so the
work spreads over notes and never gathers the corpus anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storewarden.functions import signatures as S
from storewarden.operators import gateway as G
from storewarden.operators import ordering as O

# Section headings that hold tags rather than prose.
TAG_HEADINGS = ("Tags", "标签")
# Section headings that tell how an incident was solved.
FIX_HEADINGS = ("Fix", "解决方案")
# Prefixes of an inline tag line.
TAG_LINE_PREFIXES = ("**Tags**:", "**标签**:")

WS_TRIM = r"(?U)^\s+|\s+$"
# Only a newline ends a line; other line separators belong to the title.
TITLE_LINE = r"(?md)^# (.*)$"
BACKTICK_WORD = r"`([^`]+)`"


def strip_ws(c: Column) -> Column:
    """Trim whitespace (spaces, tabs, newlines, Unicode spaces) from both ends."""
    return F.regexp_replace(c, WS_TRIM, "")


def note_lines(notes: DataFrame) -> DataFrame:
    """(path, pos, line, in_fence, is_fence, is_heading, section_no) per line of each note."""
    text = F.replace(F.col("text"), F.lit("\r\n"), F.lit("\n"))
    lines = notes.select("path", F.posexplode(F.split(text, "\n", -1)).alias("pos", "line"))
    by_line = Window.partitionBy("path").orderBy("pos")
    before = by_line.rowsBetween(Window.unboundedPreceding, -1)
    upto = by_line.rowsBetween(Window.unboundedPreceding, 0)
    is_fence = F.ltrim(F.col("line")).startswith("```")
    lines = lines.withColumn("is_fence", is_fence).withColumn(
        "in_fence", (F.coalesce(F.sum(F.col("is_fence").cast("int")).over(before), F.lit(0)) % 2) == 1
    )
    heading = ~F.col("in_fence") & ~F.col("is_fence") & F.col("line").startswith("## ")
    lines = lines.withColumn("is_heading", heading)
    return lines.withColumn("section_no", F.sum(F.col("is_heading").cast("int")).over(upto))


def marked_sections(notes: DataFrame) -> DataFrame:
    """(path, section_no, heading, body, tags) of every section; the lines before the first heading have a NULL heading.

    The body is trimmed. Tags are the backtick-quoted words of tag sections and tag lines.
    """
    def words(line: Column) -> Column:
        return F.regexp_extract_all(line, F.lit(BACKTICK_WORD), F.lit(1))

    starts = [F.col("line").startswith(p) for p in TAG_LINE_PREFIXES]
    tag_line = ~F.col("in_fence") & ~F.col("is_fence") & (starts[0] | starts[1])
    sections = note_lines(notes).groupBy("path", "section_no").agg(
        F.max(F.when(F.col("is_heading"), strip_ws(F.substring(F.col("line"), 4, 1 << 30)))).alias("heading"),
        F.array_sort(F.collect_list(F.when(~F.col("is_heading"), F.struct("pos", "line")))).alias("_lines"),
        F.flatten(F.collect_list(F.when(tag_line, words(F.col("line"))))).alias("_inline"),
    )
    listed = F.when(F.col("heading").isin(*TAG_HEADINGS), F.flatten(F.transform("_lines", lambda s: words(s["line"]))))
    return sections.select(
        "path", "section_no", "heading",
        strip_ws(F.array_join(F.transform("_lines", lambda s: s["line"]), "\n")).alias("body"),
        F.concat("_inline", F.coalesce(listed, F.array().cast("array<string>"))).alias("tags"),
    )


def section_bodies(notes: DataFrame) -> DataFrame:
    """(path, section_no, heading, body): the lines after each heading up to the next one, trimmed."""
    return marked_sections(notes).filter(F.col("heading").isNotNull()).drop("tags")


def _joined_bodies() -> Column:
    """The bodies of one heading in their order, with one blank line between them."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("section_no", "body"))), lambda s: s["body"]), "\n\n")


def note_sections(notes: DataFrame) -> DataFrame:
    """(path, heading, body): one row per heading of a note; repeated headings join their bodies with one blank line."""
    return section_bodies(notes).groupBy("path", "heading").agg(_joined_bodies().alias("body"))


def note_date() -> Column:
    """The date that starts a note's file name; NULL without one or when there is no such day."""
    file_name = F.regexp_extract("path", r"([^/]*)$", 1)
    return F.try_to_date(F.regexp_extract(file_name, r"^(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def note_header(notes: DataFrame, categories: DataFrame) -> DataFrame:
    """(path, category, note_date, title) derived from the path and the first '# ' line."""
    folder = F.regexp_extract("path", r"^issues/([^/]+)/", 1)
    cats = categories.select(F.col("category").alias("_known")).distinct()
    text = F.replace(F.col("text"), F.lit("\r\n"), F.lit("\n"))
    title = F.when(text.rlike(TITLE_LINE), strip_ws(F.regexp_extract(text, TITLE_LINE, 1)))
    base = notes.select("path", folder.alias("_folder"), note_date().alias("note_date"), title.alias("title"))
    # A plain equi-join: AQE broadcasts the category list when its measured size is small.
    return base.join(cats, base["_folder"] == cats["_known"], "left").select(
        "path", F.coalesce(F.col("_known"), F.lit("other")).alias("category"), "note_date", "title"
    )


def catalog_notes(notes: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per note: category, date, title, sections (tag sections left out) and tags."""
    by_heading = marked_sections(notes).groupBy("path", "heading").agg(
        _joined_bodies().alias("body"), F.flatten(F.collect_list("tags")).alias("tags")
    )
    prose = F.col("heading").isNotNull() & ~F.col("heading").isin(*TAG_HEADINGS)
    # Lines are dealt out by note, so these groupings need no further shuffle.
    contents = by_heading.groupBy("path").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.when(prose, F.struct("heading", "body"))))).alias("sections"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("tags")))).alias("tags"),
    )
    return note_header(notes, categories).join(contents, "path", "left").select(
        "path", "category", "note_date", "title",
        F.coalesce(F.col("sections"), F.create_map().cast("map<string,string>")).alias("sections"),
        F.coalesce(F.col("tags"), F.array().cast("array<string>")).alias("tags"),
    )


def note_index(catalog: DataFrame) -> DataFrame:
    """The catalogue in date order (NULL dates last, then path), numbered from 1.

    Notes are numbered by month, and undated ones by the start of their path.
    """
    undated = F.col("note_date").isNull()
    month = F.year("note_date") * 12 + F.month("note_date")
    bucket = F.struct(undated.alias("n"), month.alias("m"), F.when(undated, F.substring("path", 1, 10)).alias("p"))
    numbered = O.global_sequence(catalog, bucket, [F.col("note_date").asc_nulls_last(), F.col("path").asc()], "seq")
    return numbered.select((F.col("seq") + F.lit(1)).alias("seq"), "note_date", "title", "path", "category", "tags")


def notes_by_tag(catalog: DataFrame, tags=None) -> DataFrame:
    """One row per (tag, path) with the note's date and title; all tags when ``tags`` is None."""
    exploded = catalog.select(F.explode("tags").alias("tag"), "path", "note_date", "title")
    if tags is not None:
        exploded = exploded.filter(F.col("tag").isin(*tags))
    return exploded.dropDuplicates(["tag", "path"])


def known_fixes(notes: DataFrame, signatures: DataFrame) -> DataFrame:
    """(signature, note_path, fix): the newest note that shows a signature and tells how to fix it."""
    sections = section_bodies(notes).filter(F.col("heading").isin(*FIX_HEADINGS) & (F.col("body") != F.lit("")))
    ordered = F.array_sort(F.collect_list(F.struct("section_no", "body")))
    fixes = sections.groupBy("path").agg(F.array_join(F.transform(ordered, lambda s: s["body"]), "\n\n").alias("fix"))
    shown = S.signature_matches(notes, signatures, ["path"], "text").select("path", "signature").distinct().join(fixes, "path")
    newest = F.max(F.struct(note_date().alias("day"), "path", "fix"))
    return shown.groupBy("signature").agg(newest.alias("n")).select("signature", F.col("n.path").alias("note_path"), "n.fix")


def diagnose_agents(logs: DataFrame, signatures: DataFrame, notes: DataFrame) -> DataFrame:
    """Per agent the known errors its logs show, how often and when, with the newest recorded fix."""
    hits = G.signature_hits(logs, signatures, ["agent", "ts"])
    counted = hits.groupBy("agent", "signature").agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    of = signatures.select("signature", "category")
    return counted.join(of, "signature").join(known_fixes(notes, signatures), "signature", "left").select(
        "agent", "signature", "category", "n", "first_ts", "last_ts", "note_path", "fix"
    )


def notes_for_signatures(notes: DataFrame, signatures: DataFrame, logs: DataFrame) -> DataFrame:
    """Each signature with the notes that mention its needle, and how many log records show it."""
    mentions = S.signature_matches(notes, signatures, ["path"], "text").distinct()
    seen = S.signature_matches(logs, signatures, ["log_id"]).groupBy("signature").agg(F.count_distinct("log_id").alias("seen"))
    sigs = signatures.select("signature").distinct()
    out = sigs.join(mentions.select("signature", "path"), "signature", "left").join(seen, "signature", "left")
    return out.select("signature", "path", F.coalesce(F.col("seen"), F.lit(0).cast("long")).alias("seen"))
