"""Note parsing against a plain-Python, line-by-line reading of each note."""

import datetime as dt
import re

import pytest

from storewarden.operators import notes as N
from storewarden.sources.tables import SCHEMAS, read_table

from .conftest import data

TAG_HEADINGS = {"Tags", "标签"}
KNOWN = {"gateway", "channel", "provider", "agent", "node", "plugin", "tool", "cli", "install", "security", "performance", "other"}


def parse(path, text, categories):
    lines = text.replace("\r\n", "\n").split("\n")
    fences = 0
    sections, order, current = {}, [], None
    tag_words = set()
    title = None
    for line in lines:
        is_fence = line.lstrip().startswith("```")
        inside = fences % 2 == 1
        if title is None and line.startswith("# "):
            title = line[2:].strip()
        if not inside and not is_fence and line.startswith("## "):
            current = [line[3:].strip(), []]
            order.append(current)
        elif current is not None:
            current[1].append(line)
        if not inside and not is_fence and (line.startswith("**Tags**:") or line.startswith("**标签**:")):
            tag_words.update(re.findall(r"`([^`]+)`", line))
        if is_fence:
            fences += 1
    for heading, body in order:
        text_body = "\n".join(body).strip()
        sections.setdefault(heading, []).append(text_body)
        if heading in TAG_HEADINGS:
            tag_words.update(re.findall(r"`([^`]+)`", "\n".join(body)))
    merged = {h: "\n\n".join(b) for h, b in sections.items()}
    folder = path.split("/")[1] if path.startswith("issues/") and path.count("/") >= 2 else ""
    m = re.match(r"(\d{4}-\d{2}-\d{2})", path.rsplit("/", 1)[-1])
    try:
        day = dt.date.fromisoformat(m.group(1)) if m else None
    except ValueError:
        day = None
    return {
        "category": folder if folder in categories else "other",
        "note_date": day,
        "title": title,
        "sections": {h: b for h, b in merged.items() if h not in TAG_HEADINGS},
        "all_sections": merged,
        "tags": sorted(tag_words),
    }


# Made-up notes for the test: CRLF, a fence hiding a heading, repeated headings,
# an inline tag line, an unknown category and an impossible date.
NOTES = [
    ("issues/plugin/2026-04-03-sample.md",
     "# Title one \r\n\r\n## Problem\r\nline a\r\n```\r\n## not a heading\r\n```\r\n## Problem\r\nline b\r\n## Tags\r\n`x` `y` `x`\r\n"),
    ("issues/Gateway/2026-02-30-bad-date.md", "# T2\n**Tags**: `b` `a`\n## Fix\n\n  text  \n"),
    ("issues/cli/2026-01-01-no-tags.md", "no title here\n## 根因分析\nbody\n"),
    ("issues/other/2026-01-02-empty.md", ""),
]


def check_catalog(catalog_rows, notes_rows, categories):
    assert len(catalog_rows) == len(notes_rows)
    for r in catalog_rows:
        want = parse(r["path"], notes_rows[r["path"]], categories)
        assert r["category"] == want["category"], r["path"]
        assert r["note_date"] == want["note_date"], r["path"]
        assert r["title"] == want["title"], r["path"]
        assert dict(r["sections"]) == want["sections"], r["path"]
        assert list(r["tags"]) == want["tags"], r["path"]


def test_made_up_notes(spark):
    notes = spark.createDataFrame(NOTES, SCHEMAS["incident_notes"])
    cats = spark.createDataFrame([(c, c.title(), "d") for c in KNOWN], SCHEMAS["note_categories"])
    rows = N.catalog_notes(notes, cats).collect()
    check_catalog(rows, dict(NOTES), KNOWN)
    sample = {r["path"]: r for r in rows}["issues/plugin/2026-04-03-sample.md"]
    assert dict(sample["sections"]) == {"Problem": "line a\n```\n## not a heading\n```\n\nline b"}
    assert list(sample["tags"]) == ["x", "y"]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_corpus_against_line_reader(spark, dataset):
    notes = read_table(spark, data(dataset), "incident_notes")
    cats = read_table(spark, data(dataset), "note_categories")
    categories = {r["category"] for r in cats.collect()}
    texts = {r["path"]: r["text"] for r in notes.collect()}
    check_catalog(N.catalog_notes(notes, cats).collect(), texts, categories)
    sections = {(r["path"], r["heading"]): r["body"] for r in N.note_sections(notes).collect()}
    want = {(p, h): b for p, t in texts.items() for h, b in parse(p, t, categories)["all_sections"].items()}
    assert sections == want


def test_index_order_and_numbering(spark):
    notes = read_table(spark, data("sf0.01"), "incident_notes")
    cats = read_table(spark, data("sf0.01"), "note_categories")
    rows = N.note_index(N.catalog_notes(notes, cats)).collect()
    rows.sort(key=lambda r: r["seq"])
    assert [r["seq"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r["note_date"] is None, r["note_date"] or dt.date.min, r["path"]) for r in rows]
    assert keys == sorted(keys)


def test_title_with_other_line_separators_and_newest_fix(spark):
    # Made-up notes for the test.
    notes = [
        ("issues/cli/2026-02-01-a.md", "# whole\u2028title\nboom\n## Fix\nfirst\n## Cause\nx\n## 解决方案\nsecond\n## Fix\n\n"),
        ("issues/cli/2026-02-30-b.md", "boom\n## Fix\nno such day\n"),
        ("issues/cli/2026-03-01-c.md", "boom\n## fix\nnot a fix heading\n"),
    ]
    df = spark.createDataFrame(notes, SCHEMAS["incident_notes"])
    cats = spark.createDataFrame([("cli", "t", "d")], SCHEMAS["note_categories"])
    assert N.catalog_notes(df, cats).orderBy("path").first()["title"] == "whole\u2028title"
    sigs = spark.createDataFrame([("b", "boom", "c"), ("q", "quiet", "c")], SCHEMAS["log_signatures"])
    logs = [(1, "h", "a", None, None, "boom"), (1, "h", "a", None, None, "boom"), (2, "h", None, None, None, "a boom\nquiet")]
    found = N.diagnose_agents(spark.createDataFrame(logs, SCHEMAS["gateway_logs"]), sigs, df).collect()
    fix = ("issues/cli/2026-02-01-a.md", "first\n\nsecond")
    assert sorted((r["signature"], r["agent"] or "", r["n"], r["note_path"], r["fix"]) for r in found) == [("b", "", 1, *fix), ("b", "a", 1, *fix), ("q", "", 1, None, None)]


def test_index_numbers_notes_by_month(spark):
    notes = [(f"issues/cli/2026-0{1 + i % 9}-{1 + i % 28:02d}-{i}.md", "# t") for i in range(60)] + [(f"issues/cli/no-date-{i}.md", "# t") for i in range(5)]
    cats = spark.createDataFrame([("cli", "t", "d")], SCHEMAS["note_categories"])
    rows = N.note_index(N.catalog_notes(spark.createDataFrame(notes, SCHEMAS["incident_notes"]), cats)).collect()
    ordered = sorted(rows, key=lambda r: (r["note_date"] is None, r["note_date"] or 0, r["path"]))
    assert [r["seq"] for r in ordered] == list(range(1, 66))
