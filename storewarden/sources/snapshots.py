"""Immutable Parquet snapshots of store tables, published by a manifest written last.

Parquet has no multi-table transaction, so a snapshot is a folder holding one
sub-folder per table plus a manifest under ``_manifest/``, a small table of
(table_name, row_count, checksum, verified) that is written only after every
table is written and reread. Readers require a committed manifest (one with
Spark's ``_SUCCESS`` marker); a folder without one is an unfinished write and
is never read.

Data files live under ``data-<run id>/`` inside the snapshot, and the manifest
names that run. A rerun after a stop therefore writes a fresh data folder and
publishes it, never touching what an earlier attempt left behind, and a rerun
after success returns the published manifest unchanged.

The checksum is a pair of sums of 64-bit row hashes (xxhash64 and murmur3,
over every column plus a NULL mask), kept as exact decimals. Sums do not
depend on row order, partitioning or file layout, so the reread copy and a
snapshot of the snapshot give the same value.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storewarden.sources import files
from storewarden.sources.workspace import at_once

MANIFESTS = "_manifest"


def _published_run(spark: SparkSession, target: str) -> str | None:
    """The run whose manifest was committed (Spark writes _SUCCESS on commit), if any."""
    root = f"{target}/{MANIFESTS}"
    for run in files.list_names(spark, root):
        if files.exists(spark, f"{root}/{run}/_SUCCESS"):
            return run
    return None


def row_hashes(df: DataFrame):
    """Two independent 64-bit hashes of each whole row, NULL positions included."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    mask = F.concat_ws("", *[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    return F.xxhash64(mask, *cols), F.hash(mask, *cols)


def _digest_aggregates(df: DataFrame) -> list:
    h1, h2 = row_hashes(df)
    return [
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(h1.cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)")).alias("s1"),
        F.coalesce(F.sum(h2.cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)")).alias("s2"),
    ]


def _checksum(row_count, s1, s2) -> str:
    return f"{int(row_count)}:{s1}:{s2}"


def table_digest(df: DataFrame) -> DataFrame:
    """One row: row_count and an order-independent checksum string of the table."""
    agg = df.agg(*_digest_aggregates(df))
    return agg.select(
        "row_count",
        F.concat_ws(":", F.col("row_count").cast("string"), F.col("s1").cast("string"), F.col("s2").cast("string")).alias("checksum"),
    )


def write_with_digest(df: DataFrame, path: str) -> tuple[int, str]:
    """Write ``df`` and return its (row_count, checksum), computed during the write.

    The digest is an Observation on the write itself, so the rows are produced
    once; no second pass over the input is needed.
    """
    obs = Observation(f"digest_{uuid.uuid4().hex}")
    df.observe(obs, *_digest_aggregates(df)).write.mode("errorifexists").parquet(path)
    m = obs.get
    return int(m["row_count"]), _checksum(m["row_count"], m["s1"], m["s2"])


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` below ``path`` and read it back, cutting the lineage.

    Later stages read the written files instead of recomputing the plan, so a
    lost executor costs a re-read, and every consumer sees the same rows. What an
    earlier run committed at ``path`` is read instead of written again; what one
    left unfinished is never read.
    """
    for run in files.list_names(spark, path):
        if files.exists(spark, f"{path}/{run}/_SUCCESS"):
            return spark.read.schema(df.schema).parquet(f"{path}/{run}")
    target = f"{path}/data-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def write_snapshot(spark: SparkSession, tables: dict[str, DataFrame], target: str, must_be_new: bool = True) -> DataFrame:
    """Write ``tables`` as a snapshot at ``target`` and return its verified manifest.

    With ``must_be_new`` the call fails when ``target`` exists. Otherwise an
    already published snapshot is returned as is, and an unfinished one is
    completed by a fresh attempt.
    """
    target = target.rstrip("/")
    if files.exists(spark, target):
        if must_be_new:
            raise FileExistsError(f"snapshot target already exists: {target}")
        if _published_run(spark, target) is not None:
            return read_manifest(spark, target)
    run = f"data-{uuid.uuid4().hex}"
    writes, reread = [], None
    for name, df in tables.items():
        path = f"{target}/{run}/{name}"
        # Rows of a store sit together in each file, so Parquet row-group
        # statistics let later reads of a few stores skip the rest. Sorting
        # inside each write task adds no shuffle and no hot-store task.
        ordered = df.sortWithinPartitions("store_id") if "store_id" in df.columns else df
        writes.append(partial(write_with_digest, ordered, path))
    written = dict(zip(tables, at_once(spark, writes)))
    for name, df in tables.items():
        digest = table_digest(spark.read.schema(df.schema).parquet(f"{target}/{run}/{name}")).select(F.lit(name).alias("table_name"), "*")
        reread = digest if reread is None else reread.unionByName(digest)
    # One job rereads every written table; each table contributes one row.
    got = {r["table_name"]: (int(r["row_count"]), r["checksum"]) for r in reread.collect()} if reread is not None else {}
    rows = [(name, w[0], w[1], w == got[name]) for name, w in written.items()]
    manifest = spark.createDataFrame(rows, "table_name string, row_count long, checksum string, verified boolean")
    manifest = manifest.withColumn("data_folder", F.lit(run))
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{target}/{MANIFESTS}/{run}")
    return read_manifest(spark, target)


def read_manifest(spark: SparkSession, target: str) -> DataFrame:
    target = target.rstrip("/")
    run = _published_run(spark, target)
    if run is None:
        raise FileNotFoundError(f"not a published snapshot (no committed manifest): {target}")
    return spark.read.parquet(f"{target}/{MANIFESTS}/{run}")


def read_snapshot_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """One table of a published snapshot, with its schema as written."""
    row = read_manifest(spark, target).filter(F.col("table_name") == F.lit(name)).select("data_folder").collect()
    if not row:
        raise KeyError(f"table {name} is not in snapshot {target}")
    return spark.read.parquet(f"{target.rstrip('/')}/{row[0]['data_folder']}/{name}")


def manifest_view(manifest: DataFrame) -> DataFrame:
    """The manifest as reported to callers: table_name, row_count, checksum, verified."""
    return manifest.select("table_name", "row_count", "checksum", "verified")
