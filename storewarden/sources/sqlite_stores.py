"""Load a fleet of SQLite conversation stores into the six store tables.

Each gateway keeps its store in one SQLite file. Spark's ``binaryFile`` source
lists the files, by path only, and deals them out to tasks by size: one large
store per task, many small stores per task, no driver-side loop over files. A
task opens each of its files by path, whatever the size: in place, read-only and
immutable, on a mounted file system; from any other that ``pyarrow.fs`` reaches,
it first copies the file to its scratch folder, piece by piece, and deletes the
copy when done.

One pass over the bytes produces rows of all six tables plus one report row
per file. That output is written once, partitioned by table, and each table is
read back from it, so the files are read a single time and a lost executor
costs only its own files. A table keeps the rows of a file only when the whole
file was read; a file SQLite cannot read and one holding none of the store
tables appear in the report instead.

SQLite types are loose, so values are taken as Spark would ``try_cast`` them:
integer columns keep integers (and integral reals or digit strings), anything
else becomes NULL; text columns take the text form of any value; timestamps
are read from ISO text, or from a number of Unix seconds, milliseconds or
microseconds by its size. The report marks files in WAL mode. Rows that are
still only in the ``-wal`` file beside a store are read too: both files are copied
to the task's scratch folder, where SQLite joins them. Copy them from a gateway
together.
"""

from __future__ import annotations

import shutil
import sqlite3
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, closing, contextmanager
from urllib.parse import quote, unquote, urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storewarden.sources.tables import SCHEMAS, STORE_TABLES, Store
from storewarden.sources.workspace import new_output_dir

# SQLite table name of each store table.
SQLITE_NAMES = {
    "store_conversations": "conversations",
    "messages": "messages",
    "message_parts": "message_parts",
    "context_items": "context_items",
    "summaries": "summaries",
    "summary_links": "summary_links",
}

# Column names a store may use instead of ours; the conversations table keys on ``id``.
ALIASES = {("store_conversations", "conversation_id"): ("id", "conversation_id")}

REPORT_FIELDS = (
    ("status", T.StringType()), ("error", T.StringType()), ("wal_mode", T.BooleanType()),
    ("missing_tables", T.ArrayType(T.StringType())), ("missing_columns", T.ArrayType(T.StringType())),
) + tuple((t, T.LongType()) for t in STORE_TABLES)

STORE_ID_PATTERN = r"([^/]+?)(?:\.[^./]+)?$"
_FETCH = 8192
_HEADER = b"SQLite format 3\x00"


def _staged_fields(table: str) -> list[tuple[str, T.DataType]]:
    """Columns of ``table`` as staged: timestamps stay raw text until Spark parses them."""
    out = []
    for f in SCHEMAS[table].fields:
        if f.name == "store_id":
            continue
        out.append((f.name, T.StringType() if isinstance(f.dataType, T.TimestampType) else f.dataType))
    return out


def _spark_struct(cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


STAGED_SCHEMA = T.StructType(
    [T.StructField("kind", T.StringType(), False), T.StructField("path", T.StringType(), False)]
    + [T.StructField(t, _spark_struct(_staged_fields(t)), True) for t in STORE_TABLES]
    + [T.StructField("report", _spark_struct(REPORT_FIELDS), True)]
)


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    return {T.StringType: pa.string(), T.LongType: pa.int64(), T.BooleanType: pa.bool_()}[type(dt)]


def _select_sql(table: str, present: set[str]) -> tuple[str, list[str]]:
    """SELECT over one SQLite table yielding the staged columns, and the columns it lacks."""
    exprs, missing = [], []
    for name, dt in _staged_fields(table):
        source = next((a for a in ALIASES.get((table, name), (name,)) if a.lower() in present), None)
        if source is None:
            exprs.append("NULL")
            missing.append(f"{table}.{name}")
            continue
        c = f'"{source}"'
        if isinstance(dt, T.LongType):
            exprs.append(
                f"CASE WHEN typeof({c}) = 'integer' THEN {c} "
                f"WHEN typeof({c}) = 'real' AND {c} = CAST({c} AS INTEGER) THEN CAST({c} AS INTEGER) "
                f"WHEN typeof({c}) = 'text' AND CAST(CAST({c} AS INTEGER) AS TEXT) = trim({c}) THEN CAST({c} AS INTEGER) "
                f"END"
            )
        else:
            exprs.append(f"CAST({c} AS TEXT)")
    return f'SELECT {", ".join(exprs)} FROM "{SQLITE_NAMES[table]}"', missing


def _batch(kind: str, path: str, column: str, values: pa.Array, arrow_schema: pa.Schema) -> pa.RecordBatch:
    n = len(values)
    arrays = []
    for field in arrow_schema:
        if field.name == "kind":
            arrays.append(pa.array([kind] * n, pa.string()))
        elif field.name == "path":
            arrays.append(pa.array([path] * n, pa.string()))
        elif field.name == column:
            arrays.append(values)
        else:
            arrays.append(pa.nulls(n, field.type))
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def _is_wal(path: str) -> bool:
    with open(path, "rb") as f:
        header = f.read(20)
    return header[:16] == _HEADER and len(header) == 20 and 2 in header[18:20]


@contextmanager
def _opened(path: str) -> Iterator[tuple[sqlite3.Connection, bool]]:
    """A connection to a database file, and whether it is in WAL mode."""
    url = urlparse(path)
    is_local, inner = url.scheme in ("", "file"), unquote(url.path)
    filesystem, inner = (fs.LocalFileSystem(), inner) if is_local else fs.FileSystem.from_uri(path)
    log_size = filesystem.get_file_info(f"{inner}-wal").size
    with ExitStack() as stack:
        if is_local and not log_size:
            connection, opened = sqlite3.connect(f"file:{quote(inner)}?mode=ro&immutable=1", uri=True), inner
        else:
            # SQLite adds the rows of the log to the copy; the store itself is never written.
            opened = f"{stack.enter_context(tempfile.TemporaryDirectory())}/store.db"
            for ending in ("", "-wal") if log_size else ("",):
                with filesystem.open_input_stream(inner + ending) as source, open(opened + ending, "wb") as copy:
                    shutil.copyfileobj(source, copy, 1 << 24)
            connection = sqlite3.connect(opened)
        with closing(connection):
            yield connection, _is_wal(opened)


def _read_store_file(path: str, arrow_schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Yield staged batches for one file: its table rows, then its report row."""
    report = {"status": "ok", "error": None, "wal_mode": False, "missing_tables": [], "missing_columns": []}
    report.update({t: 0 for t in STORE_TABLES})
    try:
        with _opened(path) as (conn, report["wal_mode"]):
            conn.text_factory = lambda b: b.decode("utf-8", "replace")
            names = {r[0].lower() for r in conn.execute("SELECT name FROM sqlite_master WHERE type = 'table'")}
            found = [t for t in STORE_TABLES if SQLITE_NAMES[t] in names]
            report["missing_tables"] = [SQLITE_NAMES[t] for t in STORE_TABLES if t not in found]
            if not found:
                report["status"] = "not_a_store"
            for table in found:
                present = {r[1].lower() for r in conn.execute(f'PRAGMA table_info("{SQLITE_NAMES[table]}")')}
                sql, missing = _select_sql(table, present)
                report["missing_columns"].extend(missing)
                struct_type = arrow_schema.field(table).type
                cursor = conn.execute(sql)
                while True:
                    rows = cursor.fetchmany(_FETCH)
                    if not rows:
                        break
                    columns = list(zip(*rows))
                    values = pa.StructArray.from_arrays(
                        [pa.array(col, type=struct_type.field(i).type) for i, col in enumerate(columns)],
                        fields=list(struct_type),
                    )
                    report[table] += len(rows)
                    yield _batch(table, path, table, values, arrow_schema)
    except (sqlite3.Error, OSError, pa.ArrowException, OverflowError, ValueError) as exc:
        report["status"] = "unreadable"
        report["error"] = f"{type(exc).__name__}: {exc}"
    yield _batch("report", path, "report", pa.array([report], type=arrow_schema.field("report").type), arrow_schema)


def _reader(arrow_schema: pa.Schema):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                yield from _read_store_file(path, arrow_schema)

    return read


def _timestamp(raw: Column) -> Column:
    """Parse a staged timestamp: ISO text, UTC unless it names an offset, or Unix seconds, milliseconds or microseconds by size."""
    text = F.trim(raw)
    number = F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), text.try_cast("double"))
    magnitude = F.abs(number)
    from_number = (
        F.when(magnitude < F.lit(1e11), F.timestamp_micros((number * F.lit(1e6)).cast("long")))
        .when(magnitude < F.lit(1e14), F.timestamp_micros((number * F.lit(1e3)).cast("long")))
        .otherwise(F.timestamp_micros(number.cast("long")))
    )
    from_text = F.coalesce(F.concat(text, F.lit("+00:00")).try_cast("timestamp"), text.try_cast("timestamp"))
    return F.when(number.isNotNull(), from_number).otherwise(from_text)


def _stage(listing: DataFrame, folder: str) -> None:
    """Read every listed file once and write its rows and report, partitioned by kind."""
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in STAGED_SCHEMA.fields])
    staged = listing.select("path").mapInArrow(_reader(arrow_schema), STAGED_SCHEMA)
    staged.write.partitionBy("kind").mode("errorifexists").parquet(folder)


def ingest_sqlite(spark: SparkSession, paths: str, store_id_pattern: str = STORE_ID_PATTERN) -> tuple[Store, DataFrame]:
    """Load the SQLite stores matching ``paths`` (a path, folder or glob).

    Returns the six store tables and a report with one row per file: path,
    store_id, status (``ok``, ``unreadable``, ``not_a_store``), error,
    wal_mode, missing tables and columns, rows read per table, and
    ``shared_store_id`` when several files map to the same store. The store id is
    the first group of ``store_id_pattern`` matched against the path (by
    default the file name without its extension).
    """
    listing = spark.read.format("binaryFile").load(paths).filter(~F.col("path").rlike("-(wal|shm)$"))
    folder = new_output_dir(spark, "sqlite-ingest")
    _stage(listing, folder)

    staged = spark.read.schema(STAGED_SCHEMA).parquet(folder)
    store_id = F.regexp_extract(F.col("path"), store_id_pattern, 1)
    reports = staged.filter(F.col("kind") == F.lit("report")).select("path", "report.*").withColumn("store_id", store_id)
    clashes = reports.groupBy("store_id").agg(F.count(F.lit(1)).alias("_files"))
    report = reports.join(clashes, "store_id", "left").select(
        "path", "store_id", "status", "error", "wal_mode", "missing_tables", "missing_columns",
        *STORE_TABLES, (F.col("_files") > 1).alias("shared_store_id"),
    )

    whole = reports.filter(F.col("status") == F.lit("ok")).select("path")
    tables = {}
    for table in STORE_TABLES:
        rows = staged.filter(F.col("kind") == F.lit(table)).join(whole, "path", "left_semi")
        cols = []
        for f in SCHEMAS[table].fields:
            if f.name == "store_id":
                cols.append(store_id.alias("store_id"))
            elif isinstance(f.dataType, T.TimestampType):
                cols.append(_timestamp(F.col(f"{table}.{f.name}")).alias(f.name))
            else:
                cols.append(F.col(f"{table}.{f.name}").alias(f.name))
        tables[table] = rows.select(*cols)
    return Store(*(tables[t] for t in STORE_TABLES)), report
