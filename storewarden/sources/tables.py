"""Fixed schemas and readers for every table the jobs use.

Tables are read with an explicit schema (never inferred), so a file with an
unexpected column type fails loudly instead of silently changing results, and
the scan only decodes the columns a job selects. A table lives at
``<root>/<name>.parquet``, which may be a single file or a folder of files.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, TS = T.StringType(), T.LongType(), T.TimestampType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "store_conversations": _schema(
        ("store_id", S), ("conversation_id", L), ("session_key", S), ("created_at", TS)
    ),
    "messages": _schema(
        ("store_id", S), ("message_id", L), ("conversation_id", L), ("role", S),
        ("ordinal", L), ("content", S), ("created_at", TS),
    ),
    "message_parts": _schema(
        ("store_id", S), ("part_id", S), ("message_id", L), ("ordinal", L),
        ("part_type", S), ("text", S), ("tool_call_id", S),
    ),
    "context_items": _schema(
        ("store_id", S), ("conversation_id", L), ("ordinal", L), ("item_type", S),
        ("message_id", L), ("summary_id", L),
    ),
    "summaries": _schema(
        ("store_id", S), ("summary_id", L), ("conversation_id", L), ("kind", S),
        ("content", S), ("created_at", TS),
    ),
    "summary_links": _schema(("store_id", S), ("summary_id", L), ("message_id", L)),
    "gateway_logs": _schema(
        ("log_id", L), ("host", S), ("agent", S), ("ts", TS), ("ingested_at", TS), ("line", S)
    ),
    "provider_responses": _schema(
        ("response_id", L), ("agent", S), ("provider", S), ("received_at", TS), ("payload", S)
    ),
    "incident_notes": _schema(("path", S), ("text", S)),
    "log_signatures": _schema(("signature", S), ("needle", S), ("category", S)),
    "note_categories": _schema(("category", S), ("title", S), ("description", S)),
}

STORE_TABLES = (
    "store_conversations", "messages", "message_parts", "context_items", "summaries", "summary_links",
)

# Keys under which rows of a store table are whole copies of each other, so
# collapsing repeats by key is the same as collapsing identical rows.
COPY_KEYS: dict[str, tuple[str, ...]] = {
    "store_conversations": ("store_id", "conversation_id"),
    "messages": ("store_id", "message_id"),
    "summaries": ("store_id", "summary_id"),
    "gateway_logs": ("log_id",),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table under ``root`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def store_filter(store_ids=None, prefixes=()) -> Column | None:
    """A pushdown-friendly predicate selecting stores by id list and id prefixes.

    None without list and prefixes, for every store. An empty list selects none.
    """
    terms = []
    if store_ids is not None:
        terms.append(F.col("store_id").isin(*sorted(set(store_ids))))
    for p in prefixes:
        terms.append(F.col("store_id").startswith(p))
    if not terms:
        return None
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out


@dataclass(frozen=True)
class Store:
    """The six tables of a fleet of conversation stores, each carrying store_id."""

    conversations: DataFrame
    messages: DataFrame
    parts: DataFrame
    context_items: DataFrame
    summaries: DataFrame
    summary_links: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return dict(zip(STORE_TABLES, (getattr(self, f.name) for f in fields(self))))

    def where(self, predicate: Column | None) -> "Store":
        if predicate is None:
            return self
        return Store(*(df.filter(predicate) for df in self.tables().values()))


def load_store(spark: SparkSession, root: str, store_ids=None, prefixes=()) -> Store:
    """Read the store tables of the chosen stores (all stores when none are named).

    The store selection is a plain ``isin``/``startswith`` predicate on
    ``store_id``, which Parquet receives as a pushed filter, and which prunes
    whole folders when the tables are partitioned by store_id.
    """
    store = Store(*(read_table(spark, root, t) for t in STORE_TABLES))
    return store.where(store_filter(store_ids, prefixes))


def store_from_tables(tables: dict[str, DataFrame]) -> Store:
    return Store(*(tables[t] for t in STORE_TABLES))
