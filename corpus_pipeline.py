"""From raw documents to training shards: clean, deduplicate, decontaminate, mix, shard.

Each stage takes the documents that the one before it kept, reads them back from
Parquet, and returns the same columns; the last one adds each document's shard.
Columns beyond those a stage uses pass through unchanged, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storewarden.llm import decontaminate, mixing, quality, sharding, similar
from storewarden.llm.frames import read
from storewarden.sources.workspace import written

USED = ("doc_id", "text", "source")


def _carried(docs: DataFrame, step: Callable[[DataFrame], DataFrame], added: tuple[str, ...] = ()) -> DataFrame:
    """``step`` on ``docs`` with the columns it doesn't use renamed, so that none clashes with a column it adds."""
    names = [c if c in USED else f"given_{c}" for c in docs.columns]
    done = step(docs.toDF(*names))
    return done.select(*[F.col(n).alias(c) for n, c in zip(names, docs.columns) if c not in added], *added)


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules, as do their hosts."""
    return _carried(docs, lambda d: quality.judge(d).where("kept"))


def one_per_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of copies and near copies."""
    return _carried(docs, similar.one_of_each)


def uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return _carried(docs, lambda d: decontaminate.uncontaminated(d, read(spark, root, "benchmark")))


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""

    def copies(d: DataFrame) -> DataFrame:
        taken = mixing.mix(d).where("copies > 0")
        return taken.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))

    return _carried(docs, copies)


def sharded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document with its shard, ready for ``sharding.write_shards``."""
    return _carried(docs, sharding.shard, ("bytes", "shard", "shard_bytes"))


STAGES = [
    ("quality_rules", good_quality),
    ("near_duplicates", one_per_group),
    ("decontamination", uncontaminated),
    ("source_mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name)
    return docs
