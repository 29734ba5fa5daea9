"""Join texts whose sets of five-word shingles are at least 75% alike, and group them.

Two sets can only be that alike if they share one of their rarest shingles: the
rarest quarter of each, in one order for all texts. So texts meet on those prefix
shingles alone. Frequencies come from a table of fixed size in which shingles
share counters; it only sets the order, and any order gives the same links.

A group of thousands of near copies shares nearly all its prefix shingles, and
testing all its pairs would take forever. So each prefix shingle first joins its
texts to the one with the fewest rarer shingles, the most typical. What that
leaves in different groups is then joined pair by pair, and each pair that may be
a link is verified once on its whole sets. Every link between texts thus lies
within one group.

Filters leave out pairs that can't be links: by the sizes of the sets, by the
places of a shared shingle in both, by the number of shared prefix shingles
where it is known, and by a bitmap of each whole set. In the bitmap every shingle
flips one bit, so two sets differ in at least as many shingles as their bitmaps
do in bits. It has at least four bits a shingle, so that long texts are told
apart as well as short ones.

Texts without words, and NULL ones, have no shingles and no links. Equal texts
are one node, however often they occur. Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from storewarden.llm.groups import connected
from storewarden.llm.shingles import window_hashes
from storewarden.sources.workspace import written

SHINGLE_WORDS = 5
SLOTS = 1 << 23
SLOT_PARTS = 256
# A prefix shingle that may have more texts than this is dealt into parts.
GROUP_ROWS = 100_000
STAR_ROWS = 2_000
# Row keys fall into so many slots, of which those in use are broadcast to find the texts worth a shuffle.
KEY_SLOTS = 1 << 21
BITS_PER_SHINGLE = 4


def shingle_set(text: bytes) -> np.ndarray:
    """The sorted hashes of a text's shingles."""
    return np.unique(window_hashes(text.lower().split(), SHINGLE_WORDS))


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for text in texts.cast(pa.large_binary()):
        yield shingle_set(text.as_buffer().to_pybytes() if text.is_valid else b"")


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows a few at a time, which bounds what is built from them at once."""
    for batch in batches:
        yield from (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def _node(shingles: np.ndarray) -> int:
    return int(np.uint64(xxh3_64_intdigest(shingles.tobytes())).astype(np.int64))


def _bitmap(shingles: np.ndarray) -> bytes:
    bits = 1 << max(6, (BITS_PER_SHINGLE * len(shingles) - 1).bit_length())
    flips = np.bincount((shingles % bits).astype(np.int64), minlength=bits)
    return np.packbits((flips & 1).astype(np.uint8)).tobytes()


def _differing_bits(one: bytes, other: bytes) -> int:
    """In how many bits two bitmaps differ; the longer is folded to the length of the shorter."""
    short, long = sorted((np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)), key=len)
    while len(long) > len(short):
        long = np.bitwise_xor(*long.reshape(2, -1))
    return int(np.bitwise_count(short ^ long).sum())


@F.arrow_udf(T.BooleanType())
def _alike(n: pa.Array, bits: pa.Array, other_n: pa.Array, other_bits: pa.Array) -> pa.Array:
    """Whether the bitmaps of two sets of these sizes allow a link."""
    rows = zip(*(x.to_pylist() for x in (n, bits, other_n, other_bits)))
    return pa.array([7 * _differing_bits(a, b) <= m + k for m, a, k, b in rows], pa.bool_())


@F.arrow_udf(T.StructType([T.StructField("n", T.LongType()), T.StructField("node", T.LongType()), T.StructField("bits", T.BinaryType())]))
def _sized(texts: pa.Array) -> pa.Array:
    found = [(len(s), _node(s), _bitmap(s)) for s in _sets(texts)]
    kinds = {"n": pa.int64(), "node": pa.int64(), "bits": pa.binary()}
    return pa.StructArray.from_arrays([pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds.values())], list(kinds))


@F.arrow_udf(T.BinaryType())
def _packed_set(texts: pa.Array) -> pa.Array:
    return pa.array([s.tobytes() for s in _sets(texts)], pa.binary())


def _level(counts: np.ndarray) -> np.ndarray:
    """Counts in one byte each, true to a tenth."""
    return np.minimum(np.rint(8 * np.log2(counts + 1.0)), 255).astype(np.uint8)


def _of_level(levels: np.ndarray) -> np.ndarray:
    return np.rint(np.exp2(levels / 8) - 1).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SLOTS, np.uint32)
    seen: set[int] = set()  # copies in this task count once
    for batch in batches:
        for shingles in _sets(batch.column(0)):
            if (node := _node(shingles)) not in seen:
                seen.add(node)
                np.add.at(counts, shingles % SLOTS, 1)
    yield from (_part(i, part) for i, part in enumerate(counts.reshape(SLOT_PARTS, -1)))


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, levels in zip(batch.column("part").to_pylist(), batch.column("levels").to_pylist()):
            sums[part] = sums.get(part, 0) + _of_level(np.frombuffer(levels, np.uint8))
    yield from (_part(i, part) for i, part in sums.items())


def _part(i: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([_level(counts).tobytes()], pa.binary())], ["part", "levels"])


def frequencies(texts: DataFrame) -> np.ndarray:
    """The level of how many shingles of all texts fall on each of ``SLOTS`` counters."""
    schema = "part int, levels binary"
    levels = np.zeros((SLOT_PARTS, SLOTS // SLOT_PARTS), np.uint8)
    for row in texts.mapInArrow(_count, schema).repartition("part").mapInArrow(_add_up, schema).collect():
        levels[row["part"]] = np.frombuffer(row["levels"], np.uint8)
    return levels.ravel()


def _prefixes(levels: np.ndarray, group_rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # nodes of this task; copies need no second set of rows
        for batch in _slices(batches):
            columns: list[list[np.ndarray]] = [[], [], [], [], []]
            for shingles in _sets(batch.column(0)):
                n = len(shingles)
                if not n or (node := _node(shingles)) in seen:
                    continue
                seen.add(node)
                level = levels[shingles % SLOTS]
                size = n // 4 + 1
                rare = np.lexsort((shingles, level))[:size]
                for column, values in zip(columns, (shingles[rare].view(np.int64), node, n, np.arange(size), _of_level(level[rare]) // group_rows)):
                    column.append(np.broadcast_to(np.asarray(values, np.int64), size))
            if columns[0]:
                shingle, node, n, place, parts = map(np.concatenate, columns)
                yield pa.RecordBatch.from_pydict(
                    {"shingle": shingle, "part": np.where(parts > 0, 1 + (node & 0xFFFFFFFF) % (parts + 1), 0), "node": node, "n": n, "place": place}
                )

    return prefixes


def _can_link(n: Column, place: Column, other_n: Column, other_place: Column) -> Column:
    """Whether sets of these sizes that share the shingles at these places can still be alike enough."""
    shared = F.least(place, other_place) + F.least(n - place, other_n - other_place)
    return (4 * F.least(n, other_n) >= 3 * F.greatest(n, other_n)) & (7 * shared >= 3 * (n + other_n))


def _can_link_from(n: Column, place: Column, other_n: Column, other_place: Column) -> Column:
    """The same if the shingle is the first that the sets share, as one shingle of every link is."""
    return (4 * F.least(n, other_n) >= 3 * F.greatest(n, other_n)) & (7 * F.least(n - place, other_n - other_place) >= 3 * (n + other_n))


def _share_enough(n: Column, larger_n: Column, prefix_shingles: Column) -> Column:
    """Whether sets of these sizes with so many common prefix shingles can still be alike enough.

    Of the set whose prefix ends first in the order of shingles, all common prefix
    shingles are counted, and at best everything after its prefix is common too.
    """
    return 7 * (prefix_shingles + larger_n - F.floor(larger_n / 4) - 1) >= 3 * (n + larger_n)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of each hub, which comes before its members."""
    star, hub = None, np.empty(0, np.uint64)
    for batch in _slices(batches):
        links: tuple[list[int], list[int]] = ([], [])
        for row in zip(*(batch.column(c).to_pylist() for c in ("hub", "chunk", "node", "shingles"))):
            shingles = np.frombuffer(row[3], np.uint64)
            if row[:2] != star:
                star, hub = row[:2], shingles
                continue
            common = np.count_nonzero(hub[np.minimum(np.searchsorted(hub, shingles), len(hub) - 1)] == shingles)
            if 4 * common >= 3 * (len(hub) + len(shingles) - common):
                links[0].append(row[2])
                links[1].append(row[0])
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in links], ["a", "b"])


def _in_slots_of(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """``rows`` whose row_key may be among ``keys`` ("left_semi"), or can't be ("left_anti").

    At most ``KEY_SLOTS`` numbers are broadcast, whatever the size of ``keys``.
    """
    slots = keys.select(F.pmod("row_key", F.lit(KEY_SLOTS)).alias("slot")).distinct()
    return rows.join(F.broadcast(slots), F.pmod(rows["row_key"], F.lit(KEY_SLOTS)) == slots["slot"], how)


def verified(pairs: DataFrame, texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (node, hub) whose sets are alike enough, as links (a, b)."""
    sizes = pairs.groupBy("hub").agg(F.floor(F.count(F.lit(1)) / STAR_ROWS).cast("long").alias("chunks"))
    chunk = F.pmod(F.xxhash64("node"), F.col("chunks") + 1)
    members = pairs.join(sizes, "hub").select("hub", chunk.alias("chunk"), "node", F.lit(1).alias("turn"))
    hubs = sizes.select("hub", F.explode(F.sequence(F.lit(0).cast("long"), "chunks")).alias("chunk"), F.col("hub").alias("node"), F.lit(0).alias("turn"))
    wanted = written(members.unionByName(hubs).join(nodes.select("node", "row_key"), "node"), "similar_members")
    sets = _in_slots_of(texts, wanted, "left_semi").join(wanted, "row_key").select("hub", "chunk", "turn", "node", _packed_set("text").alias("shingles"))
    return sets.repartition("hub", "chunk").sortWithinPartitions("hub", "chunk", "turn").mapInArrow(_compare, "a long, b long")


def _row_key(key: str, text: str) -> Column:
    return F.xxhash64(F.col(key).cast("string"), F.col(text))


def groups_of(docs: DataFrame, key: str, text: str, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``key``, ``row_key``, set size ``n`` and ``group`` of every row; rows without words have no group."""
    row_key = _row_key(key, text)
    texts = docs.select(row_key.alias("row_key"), F.col(text).alias("text"))
    sized = written(docs.select(F.col(key).alias("key"), row_key.alias("row_key"), _sized(F.col(text)).alias("s")).select("key", "row_key", "s.*"), "similar_sizes")
    levels = frequencies(texts.select("text"))
    entries = texts.select("text").mapInArrow(_prefixes(levels, group_rows), "shingle long, part long, node long, n long, place long")

    together = Window.partitionBy("shingle", "part")
    entry = F.struct("place", "node", "n")
    shared = entries.withColumns({"hub": F.min(entry).over(together), "last": F.max(entry).over(together), "rows": F.count(F.lit(1)).over(together)})
    # Most shared shingles have two texts, which often differ too much in size to be a pair.
    pair = (F.col("hub.node") != F.col("last.node")) & _can_link(F.col("hub.n"), F.col("hub.place"), F.col("last.n"), F.col("last.place"))
    shared = shared.where(pair | (F.col("rows") > 2) | (F.col("part") > 0)).drop("last", "rows").distinct()
    shared = written(shared, "similar_prefixes")

    nodes = written(sized.where("n > 0").groupBy("node").agg(*[F.min(c).alias(c) for c in ("row_key", "n", "bits")]), "similar_nodes")
    known, other_known = nodes.select("node", "n", "bits"), nodes.select(F.col("node").alias("hub"), F.col("n").alias("hub_n"), F.col("bits").alias("hub_bits"))
    alike = _alike("n", "bits", "hub_n", "hub_bits")
    near = _can_link(F.col("n"), F.col("place"), F.col("hub.n"), F.col("hub.place")) & (F.col("node") != F.col("hub.node"))
    # The parts of a divided shingle meet in their hubs.
    hubs = shared.where("part > 0").select("shingle", "hub").distinct()
    top = hubs.groupBy("shingle").agg(F.min("hub").alias("top"))
    between = hubs.join(top, "shingle").where("hub.node != top.node").select(F.col("hub.node").alias("node"), F.col("top.node").alias("hub"))
    stars = shared.where(near).select("node", F.col("hub.node").alias("hub")).unionByName(between).groupBy("node", "hub").count()
    with_sets = stars.join(known, "node").join(other_known, "hub")
    # One hub is enough to bring a text into its group: the one it shares most prefix shingles with. Texts
    # that share too few with all hubs together are left to the comparison below.
    hub_of = F.max(F.struct("count", "hub", F.col("hub_n").alias("n")))
    best = with_sets.where(alike).groupBy("node", "n").agg(hub_of.alias("best"), F.sum("count").alias("shared"))
    sizes = F.col("n"), F.col("best.n")
    best = best.where(_share_enough(F.least(*sizes), F.greatest(*sizes), F.col("shared"))).select("node", "best.hub")
    first = written(best, "similar_pairs")
    links = written(verified(first, texts, nodes), "similar_links")
    groups = connected(links)

    # Texts that share a prefix shingle but no group yet are compared one by one.
    member = shared.select("shingle", "node", "n", "place").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    mixed = member.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("shingle")
    member = written(member.join(mixed, "shingle", "left_semi"), "similar_apart")
    apart = (F.col("a.group") < F.col("b.group")) & _can_link_from(*map(F.col, ("a.n", "a.place", "b.n", "b.place")))
    met = member.alias("a").join(member.alias("b"), (F.col("a.shingle") == F.col("b.shingle")) & apart)
    pairs = met.select(F.greatest("a.node", "b.node").alias("node"), F.least("a.node", "b.node").alias("hub")).distinct()
    tested = first.select(F.greatest("node", "hub").alias("node"), F.least("node", "hub").alias("hub"))
    untested = pairs.join(tested, ["node", "hub"], "left_anti").join(known, "node").join(other_known, "hub")
    rest = written(untested.where(alike).select("node", "hub"), "similar_pairs")
    if not rest.isEmpty():
        groups = connected(links.unionByName(written(verified(rest, texts, nodes), "similar_links")))

    group = F.when(F.col("n") > 0, F.coalesce("group", "node"))
    return sized.join(groups, "node", "left").select("key", "row_key", "n", group.alias("group"))


def similar(docs: DataFrame, key: str = "doc_id", text: str = "text", group_rows: int = GROUP_ROWS) -> DataFrame:
    """One row (key, ``n_shingles``, ``component_id``) per row of ``docs``; the id is the smallest key of the group."""
    grouped = groups_of(docs, key, text, group_rows)
    smallest = grouped.where("n > 0").groupBy("group").agg(F.min("key").alias("smallest"))
    return grouped.join(smallest, "group", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("smallest", "key").alias("component_id")
    )


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group, that of the smallest key, and every row without words."""
    grouped = written(groups_of(docs, key, text).where("n > 0"), "similar_groups")
    order = F.struct(F.col("key").isNull().alias("last"), "key", "row_key")
    first = grouped.groupBy("group").agg(F.min(order)["row_key"].alias("row_key"))
    rows = grouped.groupBy("row_key").count()
    dropped = written(rows.join(first, "row_key", "left_anti").select("row_key"), "similar_dropped")
    repeated = written(rows.where("count > 1").join(first, "row_key", "left_semi").select("row_key"), "similar_repeated")
    keyed = docs.withColumn("row_key", _row_key(key, text))
    listed = dropped.unionByName(repeated)
    doubtful = _in_slots_of(keyed, listed, "left_semi")
    others = doubtful.join(listed, "row_key", "left_anti")
    again = doubtful.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"])
    return _in_slots_of(keyed, listed, "left_anti").unionByName(others).unionByName(again).drop("row_key")
