"""Loading SQLite store files: typed values, odd rows, and files that cannot be read.

Every file here is made up for the test with Python's sqlite3 module.
"""

import datetime as dt
import os
import shutil
import sqlite3
import tempfile
from contextlib import closing

import pytest

from storewarden.sources.sqlite_stores import ingest_sqlite

UTC = dt.timezone.utc


def _ts(*args):
    return dt.datetime(*args, tzinfo=UTC).astimezone().replace(tzinfo=None)


def _create_full(path):
    db = sqlite3.connect(path)
    db.executescript(
        """
        CREATE TABLE conversations (id INTEGER, session_key TEXT, created_at TEXT);
        CREATE TABLE messages (message_id, conversation_id, role TEXT, ordinal, content, created_at);
        CREATE TABLE message_parts (part_id TEXT, message_id INTEGER, ordinal INTEGER, part_type TEXT,
                                    text TEXT, tool_call_id TEXT);
        CREATE TABLE context_items (conversation_id INTEGER, ordinal INTEGER, item_type TEXT,
                                    message_id INTEGER, summary_id INTEGER);
        CREATE TABLE summaries (summary_id INTEGER, conversation_id INTEGER, kind TEXT, content TEXT,
                                created_at TEXT);
        CREATE TABLE summary_links (summary_id INTEGER, message_id INTEGER);
        """
    )
    db.executemany(
        "INSERT INTO conversations VALUES (?, ?, ?)",
        [(1, "agent:main:one", "2026-04-01 10:00:00"), (2, None, None), (2, None, None)],
    )
    db.executemany(
        "INSERT INTO messages VALUES (?, ?, ?, ?, ?, ?)",
        [
            (10, 1, "assistant", 0, None, "2026-04-01 10:00:01.250000"),
            ("11", 1, "user", 1.0, "", 1775037602),           # id as text, ordinal as real, epoch seconds
            (12, 1, "assistant", 2.5, "[]", 1775037603000),   # non-integral ordinal, epoch milliseconds
            (13, 1, "assistant", "x", b"hi \xff", "not a time"),  # bad ordinal, blob content, bad time
            (13, 1, "assistant", "x", b"hi \xff", "not a time"),  # repeated row stays repeated
        ],
    )
    db.executemany(
        "INSERT INTO message_parts VALUES (?, ?, ?, ?, ?, ?)",
        [("p1", 12, 0, "tool_call", None, "c1"), (None, 12, 1, "text", "x", None)],
    )
    db.execute("INSERT INTO context_items VALUES (1, 0, 'message', 99, NULL)")
    db.execute("INSERT INTO summaries VALUES (5, 1, 'leaf', 's', '2026-04-01T11:00:00')")
    db.execute("INSERT INTO summary_links VALUES (5, 10)")
    db.commit()
    db.close()


def _create_wal(path):
    db = sqlite3.connect(path)
    db.execute("PRAGMA journal_mode=WAL")
    db.execute("CREATE TABLE conversations (conversation_id INTEGER, session_key TEXT)")
    db.execute("CREATE TABLE messages (message_id INTEGER, conversation_id INTEGER, role TEXT)")
    db.execute("INSERT INTO conversations VALUES (7, 'agent:beta:x')")
    db.execute("INSERT INTO messages VALUES (70, 7, 'user')")
    db.commit()
    db.close()


@pytest.fixture(scope="module")
def fleet():
    folder = tempfile.mkdtemp(prefix="sqlite-fleet-")
    _create_full(os.path.join(folder, "alpha.db"))
    _create_wal(os.path.join(folder, "beta.db"))
    with open(os.path.join(folder, "broken.db"), "wb") as f:
        f.write(b"this is not a database file" * 100)
    with open(os.path.join(folder, "alpha.db"), "rb") as f:
        whole = f.read()
    with open(os.path.join(folder, "truncated.db"), "wb") as f:
        f.write(whole[: len(whole) // 3])
    other = sqlite3.connect(os.path.join(folder, "other.db"))
    other.execute("CREATE TABLE unrelated (x)")
    other.commit()
    other.close()
    return folder


@pytest.fixture(scope="module")
def ingested(spark, fleet):
    store, report = ingest_sqlite(spark, f"{fleet}/*.db")
    return store, {r["store_id"]: r.asDict() for r in report.collect()}


def test_report_has_one_row_per_file(ingested):
    _, report = ingested
    assert sorted(report) == ["alpha", "beta", "broken", "other", "truncated"]
    assert report["alpha"]["status"] == "ok"
    assert report["alpha"]["messages"] == 5 and report["alpha"]["store_conversations"] == 3
    assert report["alpha"]["missing_tables"] == [] and not report["alpha"]["wal_mode"]
    assert report["beta"]["status"] == "ok" and report["beta"]["wal_mode"]
    assert report["beta"]["missing_tables"] == ["message_parts", "context_items", "summaries", "summary_links"]
    assert "messages.content" in report["beta"]["missing_columns"]
    assert report["broken"]["status"] == "unreadable" and report["broken"]["error"]
    assert report["other"]["status"] == "not_a_store"
    assert report["truncated"]["status"] in ("unreadable", "not_a_store")
    assert not any(r["shared_store_id"] for r in report.values())


def test_values_are_cast_like_try_cast(ingested):
    store, _ = ingested
    rows = sorted(
        (r.asDict() for r in store.messages.filter("store_id = 'alpha'").collect()),
        key=lambda r: (r["message_id"], r["role"]),
    )
    assert [r["message_id"] for r in rows] == [10, 11, 12, 13, 13]
    assert [r["ordinal"] for r in rows] == [0, 1, None, None, None]
    assert [r["content"] for r in rows[:3]] == [None, "", "[]"]
    assert rows[3]["content"] == "hi �"
    assert rows[0]["created_at"] == _ts(2026, 4, 1, 10, 0, 1, 250000)
    assert rows[1]["created_at"] == _ts(2026, 4, 1, 10, 0, 2)
    assert rows[2]["created_at"] == _ts(2026, 4, 1, 10, 0, 3)
    assert rows[3]["created_at"] is None


def test_only_whole_files_reach_the_tables(ingested):
    store, _ = ingested
    for name, df in store.tables().items():
        ids = {r["store_id"] for r in df.select("store_id").distinct().collect()}
        assert ids <= {"alpha", "beta"}, name
    convs = sorted((r["store_id"], r["conversation_id"]) for r in store.conversations.collect())
    assert convs == [("alpha", 1), ("alpha", 2), ("alpha", 2), ("beta", 7)]
    assert store.parts.count() == 2 and store.context_items.count() == 1
    assert store.summaries.first()["created_at"] == _ts(2026, 4, 1, 11, 0, 0)


def test_files_on_another_file_system_are_read_from_a_copy(fleet, monkeypatch):
    from pyarrow import fs

    from storewarden.sources import sqlite_stores as S

    elsewhere = lambda uri: (fs.LocalFileSystem(), uri.removeprefix("far://"))
    monkeypatch.setattr(S.fs, "FileSystem", type("Far", (), {"from_uri": staticmethod(elsewhere)}))
    for name, wal_mode in (("alpha", False), ("beta", True)):
        with S._opened(f"far://{fleet}/{name}.db") as (there, far_wal), S._opened(f"{fleet}/{name}.db") as (here, wal):
            assert far_wal == wal == wal_mode
            read = lambda db: db.execute("SELECT message_id, role FROM messages ORDER BY rowid").fetchall()
            assert read(there) == read(here) != []


def test_rows_in_the_log_of_a_running_store_are_read(spark):
    live, copied = tempfile.mkdtemp(prefix="live-"), tempfile.mkdtemp(prefix="copied-")
    _create_wal(f"{live}/gamma.db")
    with closing(sqlite3.connect(f"{live}/gamma.db")) as db:
        db.execute("PRAGMA wal_autocheckpoint=0")
        db.execute("INSERT INTO messages VALUES (71, 7, 'assistant')")
        db.commit()
        for name in os.listdir(live):
            shutil.copy(f"{live}/{name}", copied)
    before = {name: os.path.getsize(f"{copied}/{name}") for name in os.listdir(copied)}
    assert before["gamma.db-wal"] > 0
    store, report = ingest_sqlite(spark, copied)
    assert [(r["store_id"], r["status"], r["messages"], r["wal_mode"]) for r in report.collect()] == [("gamma", "ok", 2, True)]
    assert {r["message_id"] for r in store.messages.collect()} == {70, 71}
    assert {name: os.path.getsize(f"{copied}/{name}") for name in os.listdir(copied)} == before


def test_two_files_with_one_store_id_are_flagged(spark, fleet):
    _, report = ingest_sqlite(spark, f"{fleet}/*.db", store_id_pattern=r"([a-z])[^/]*$")
    flagged = {r["path"].rsplit("/", 1)[1] for r in report.filter("shared_store_id").collect()}
    assert flagged == {"beta.db", "broken.db"}
