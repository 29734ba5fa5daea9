"""Cut a table into shards of limited size by extendible hashing.

Every row has a hash, and a shard is a prefix of hash bits. One shard holds
everything at first; a shard over the limit, and only that one, is split on the
next bit until each fits. Sizes are summed eight bits at a time over narrow
rows, and a directory of the final prefixes assigns the rows.

A NULL or empty text has 0 bytes. Rows of one id and text share their hash; where
they, or one row alone, exceed the limit, they keep a shard of their own. An
empty table has no shards. Added columns replace input columns of the same name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewarden.llm.frames import packed, unpacked
from storewarden.sources.workspace import written

SHARD_BYTES = 64 << 20
HASH_BITS = 60
BITS_PER_PASS = 8


def _hash(key: Column, text: Column) -> Column:
    return F.xxhash64(key.cast("string"), text).bitwiseAND(F.lit((1 << HASH_BITS) - 1))


def _prefix(hashed: Column, bits: Column) -> Column:
    return F.call_function("shiftright", hashed, F.lit(HASH_BITS) - bits)


def directory(rows: DataFrame, limit: int) -> DataFrame:
    """The shards of ``rows`` (hash, bytes): ``bits``, ``prefix`` and ``shard_bytes``."""
    done, depth = [], 0
    while True:
        last = min(depth + BITS_PER_PASS, HASH_BITS)
        finest = rows.groupBy(_prefix(F.col("hash"), F.lit(last)).alias("finest")).agg(
            F.sum("bytes").alias("bytes"), F.min("hash").alias("low"), F.max("hash").alias("high")
        )
        levels = finest.select("*", F.explode(F.sequence(F.lit(depth), F.lit(last))).alias("bits"))
        sizes = levels.groupBy("bits", F.call_function("shiftright", F.col("finest"), F.lit(last) - F.col("bits")).alias("prefix")).agg(
            F.sum("bytes").alias("shard_bytes"), (F.min("low") == F.max("high")).alias("single")
        )
        fits = (F.col("shard_bytes") <= limit) | F.col("single")
        sizes = written(sizes.withColumn("fits", fits), "shard_sizes")
        parents = sizes.where("fits").select((F.col("bits") + 1).alias("bits"), F.col("prefix").alias("parent"))
        split = sizes.withColumn("parent", F.call_function("shiftright", F.col("prefix"), F.lit(1))).join(parents, ["bits", "parent"], "left_anti")
        done.append(split.where("fits").select("bits", "prefix", "shard_bytes"))
        too_large = sizes.where((F.col("bits") == last) & ~F.col("fits")).select("prefix")
        if last == HASH_BITS or too_large.isEmpty():
            return written(reduce(DataFrame.unionByName, done), "shard_directory")
        rows = rows.join(too_large, _prefix(F.col("hash"), F.lit(last)) == F.col("prefix"), "left_semi")
        depth = last


def shard(docs: DataFrame, limit: int = SHARD_BYTES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``bytes``, ``shard`` (its hash bits) and ``shard_bytes``."""
    inputs = {"hash": _hash(F.col(key), F.col(text)), "bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long")}
    shards = directory(written(docs.select(*[c.alias(n) for n, c in inputs.items()]), "shard_rows"), limit)
    # All shards have at least the bits of the shortest, which serve as the key of the join.
    shortest = shards.agg(F.coalesce(F.min("bits"), F.lit(0))).first()[0]
    area = F.call_function("shiftright", F.col("prefix"), F.col("bits") - shortest)
    placed = packed(docs, **inputs).join(
        shards.withColumn("area", area), (_prefix(F.col("hash"), F.lit(shortest)) == F.col("area")) & (_prefix(F.col("hash"), F.col("bits")) == F.col("prefix"))
    )
    name = F.when(F.col("bits") == 0, F.lit("")).otherwise(F.lpad(F.bin("prefix"), F.col("bits"), F.lit("0")))
    return unpacked(placed, docs.columns, {"bytes": F.col("bytes"), "shard": name, "shard_bytes": F.col("shard_bytes")})


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard of ``shard()`` to a folder of its own under ``path``."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
