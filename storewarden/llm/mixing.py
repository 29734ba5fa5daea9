"""Mix sources to target weights by systematic sampling.

Each source gets a share of all words by its weight, at most ``MAX_REPEATS``
times its own size; what a source cannot take is shared among the others. A
document is then expected to appear target / size times. Documents are lined up
within their source by length, their expected copies are summed along the line
from one random offset, and a document is taken once for each whole number its
part of the line crosses. Neighbours are of like length, so the words taken
stay close to the target. Of a few random offsets the closest is used.

The line is cut into pieces by length and hash; each piece is numbered on its
own and shifted by the pieces before it, so no task holds a whole source.

A NULL or empty text has size 0. A NULL source is a source of its own, last in
order. All sources are ordered in one task, one narrow row each. Repeated rows are separate documents. The offsets and the order depend
only on the data and ``seed``, so reruns agree. Added columns replace input
columns of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storewarden.llm.frames import WORD, packed, unit_hash, unpacked
from storewarden.sources.workspace import written

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3.0
# Documents of one source and like length are dealt into so many pieces, or more if those would hold more rows than this.
PIECES = 64
PIECE_ROWS = 50_000
# Random offsets tried for each source; the one whose words come nearest to the target is used.
STARTS = 16


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row (source, source_size) per source.

    The sources that reach their cap are those with the least room per weight,
    so one pass in that order finds the level at which the others share the rest.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))
    cap = MAX_REPEATS * F.col("source_size")
    leveled = (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
        .withColumn("room", cap / F.col("weight"))
        .withColumn("words_left", F.sum("source_size").over(every) - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.col("words_left") / F.col("weight_left"))
    )
    shared = F.min(F.when(F.col("room") >= F.col("level"), F.struct("room", "level"))).over(every)["level"]
    target = F.least(cap, F.coalesce(shared, F.lit(0.0)) * F.col("weight"))
    return leveled.select("source", "source_size", target.alias("target"))


def mix(
    docs: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id", weights: tuple[float, ...] = WEIGHTS, seed: int = 0
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes the document."""
    place = F.xxhash64(F.lit(seed), F.col("key"))
    # No part of the key is NULL, so that numbering and offsets share one shuffle of the rows.
    piece_of = {
        "named": F.col("source").isNotNull(),
        "name": F.coalesce(F.col("source").cast("string"), F.lit("")),
        "length_class": F.floor(8 * F.log2(F.col("size") + 1)).cast("int"),
    }
    inputs = {"source": F.col(source), "key": F.col(key).cast("string"), "size": word_count(F.col(text))}
    # Every use of the sizes but the last reads them back instead of counting the words of all texts again.
    sizes = written(docs.select(*[c.alias(n) for n, c in inputs.items()]), "mix_sizes")
    piece_of["piece"] = F.pmod(place, F.lit(max(PIECES, sizes.count() // PIECE_ROWS))).cast("int")
    sizes = sizes.withColumns(piece_of)
    pieces = sizes.groupBy(*piece_of).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("named", "name").orderBy("length_class", "piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(*piece_of, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy(*piece_of).orderBy(place, "size", "key")

    def lined_up(rows: DataFrame, targets: DataFrame) -> DataFrame:
        numbered = rows.withColumn("number", F.row_number().over(within) - 1).join(offsets, list(piece_of))
        return numbered.join(targets, F.col("source").eqNullSafe(F.col("of")))

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    position = F.col("offset") + F.col("number")

    def copies(start: Column) -> Column:
        return (F.floor((position + 1) * rate + start) - F.floor(position * rate + start)).cast("long")

    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights).withColumnRenamed("source", "of")
    starts = [unit_hash(F.lit(seed), F.lit(i), F.coalesce(F.col("source"), F.lit(""))) for i in range(STARTS)]
    tried = lined_up(sizes, targets).groupBy("source", "source_size", "target").agg(*[F.sum(copies(s) * F.col("size")).alias(f"taken_{i}") for i, s in enumerate(starts)])
    misses = [F.struct(F.abs(F.col(f"taken_{i}") - F.col("target")).alias("miss"), s.alias("start")) for i, s in enumerate(starts)]
    chosen = written(tried.select(F.col("source").alias("of"), "source_size", "target", F.least(*misses)["start"].alias("start")), "mix_targets")
    return unpacked(
        lined_up(packed(docs, **inputs).withColumns(piece_of), chosen),
        docs.columns,
        {"size": F.col("size"), "source_size": F.col("source_size"), "target": F.col("target"), "copies": copies(F.col("start"))},
    )
