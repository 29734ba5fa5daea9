"""A Merkle tree over a dataset, so that any row can be proved to belong to it.

Every row is a leaf. The leaves of a source, in the order of their keys, are
hashed three at a time until one node is left, and the nodes of all sources, in
order of their names, are hashed in the same way into the root. A row's proof is
the siblings that its hash meets on the way up.

Nodes are labelled with the interval of leaf ranks that they cover. A node is an
ancestor of the nodes whose intervals lie in its own, and what is left of a
parent's interval without the node's own are its siblings. Four levels at a time
form a bucket: up to 81 neighbouring nodes are hashed in one group, and a group
is joined to the one above that contains it. No task thus sees a whole source,
and the steps grow with the logarithm of the largest one.

A NULL source is a source of its own and comes first. NULL keys come first in
their source; rows of equal key are ordered by their hash. A lone leaf is the
root of its source. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storewarden.llm.frames import packed, unpacked
from storewarden.sources.workspace import written

RUN = 3
LEVELS = 4
WIDTH = RUN**LEVELS

_NODE = "struct<lo:bigint,hi:bigint,node:string>"
_PATH = "array<struct<left:string,right:string>>"


def record_hash(*values: Column) -> Column:
    """A hash of ``values`` in which each is led by its length, so that no two records read alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``path``; another one than the tree's if the row was changed."""
    return F.aggregate(path, leaf, lambda node, at: F.sha2(F.concat(at["left"], node, at["right"]), 256))


def proof_hash(path: Column) -> Column:
    """One hash of all siblings of ``path``, from the leaf's to the root's and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda at: F.concat(at["left"], at["right"])), ""), 256)


def _ranked(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, key, node, row) with the interval (lo, hi) of their rank in the tree and ``size``, the tree's leaves.

    Rows are dealt by ranges of tree and key, so that a tree of any size is
    spread out, and each range is shifted by the ranges before it.
    """
    order = "tree", "key", "node"
    lined_up = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = written(lined_up.withColumn("place", F.monotonically_increasing_id()), "merkle_leaves").withColumn("range", F.shiftright("place", 33))
    ranges = placed.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    shifts = ranges.select("tree", "range", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    lo = F.col("place") + F.col("shift")
    return placed.join(shifts, ["tree", "range"]).select("tree", "size", lo.alias("lo"), (lo + 1).alias("hi"), "node", "row")


def _hashes(run: Column) -> Column:
    return F.array_join(F.transform(run, lambda n: n["node"]), "")


def _grown(members: Column, more_above: Column) -> Column:
    """Hash ``members`` upwards: the ``top`` that is left and the ``runs`` of siblings on the way, lowest level first."""

    def level(state: Column, _: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(state["top"]), F.lit(RUN)), lambda i: F.slice(state["top"], i, RUN))
        parents = F.transform(
            runs, lambda r: F.struct(r[0]["lo"].alias("lo"), F.element_at(r, -1)["hi"].alias("hi"), F.sha2(_hashes(r), 256).alias("node"))
        )
        above = F.struct(parents.alias("top"), F.concat(state["runs"], runs).alias("runs"))
        return F.when(more_above | (F.size(state["top"]) > 1), above).otherwise(state)

    start = F.struct(members.cast(f"array<{_NODE}>").alias("top"), F.array().cast(f"array<array<{_NODE}>>").alias("runs"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), start, level)


def _path(node: Column, runs: Column) -> Column:
    """The siblings left and right of ``node`` and of its ancestors: in every run that contains it, what its interval leaves over."""
    around = F.filter(runs, lambda r: (r[0]["lo"] <= node["lo"]) & (node["hi"] <= F.element_at(r, -1)["hi"]))
    return F.transform(
        around,
        lambda r: F.struct(
            _hashes(F.filter(r, lambda s: s["hi"] <= node["lo"])).alias("left"), _hashes(F.filter(r, lambda s: s["lo"] >= node["hi"])).alias("right")
        ),
    )


def _groups(leaves: DataFrame) -> list[DataFrame]:
    """The groups of up to ``WIDTH`` neighbours (tree, lo, hi, members, runs, top) of every bucket of levels, lowest first."""
    nodes = _ranked(leaves)
    largest = nodes.agg(F.max("size")).first()[0] or 0
    groups: list[DataFrame] = []
    while not groups or WIDTH ** len(groups) < largest:
        covered = WIDTH ** (len(groups) + 1)
        member = F.struct("lo", "hi", "node", "row")
        together = nodes.groupBy("tree", "size", F.floor(F.col("lo") / covered).alias("group")).agg(F.sort_array(F.collect_list(member)).alias("members"))
        plain = F.transform("members", lambda m: F.struct(m["lo"], m["hi"], m["node"]))
        grown = together.select("tree", "size", "members", _grown(plain, F.col("size") > covered).alias("g"))
        groups.append(written(grown.select("tree", "size", "members", "g.runs", F.col("g.top")[0].alias("top")), "merkle_groups"))
        nodes = groups[-1].select("tree", "size", "top.*", F.lit(None).cast("string").alias("row"))
    return groups


def _paths(groups: list[DataFrame], above: DataFrame) -> DataFrame:
    """``row``, ``node``, ``path`` and ``end`` of every leaf, with each tree's path and end from ``above`` (tree, path, end)."""
    above = groups[-1].select("tree", "top.lo", "top.hi").join(above, "tree")
    for level in reversed(groups):
        parents = above.select("tree", F.col("lo").alias("from"), F.col("hi").alias("to"), "path", "end")
        contained = level.withColumn("from", F.col("top.lo")).join(parents, ["tree", "from"]).where("top.hi <= to")
        inside = contained.select("tree", "runs", "path", "end", F.explode("members").alias("m"))
        above = inside.select("tree", "m.*", F.concat(_path(F.col("m"), F.col("runs")), "path").alias("path"), "end")
    return above


def manifest(docs: DataFrame, leaf: Column, source: str = "source", key: str = "doc_id") -> DataFrame:
    """``docs`` with ``leaf``, ``subroot`` (of the source), ``root`` and ``path``, the siblings up to the root.

    All columns of ``docs`` travel with their rows, so select the few that are
    needed. Added columns replace input columns of the same name.
    """
    # A first letter puts the NULL source before all names and lets it be joined.
    tree = F.coalesce(F.concat(F.lit("1"), F.col(source).cast("string")), F.lit("0"))
    of_sources = _groups(packed(docs, tree=tree, key=F.col(key), node=leaf))
    subroots = of_sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("top.node").alias("node"), F.col("tree").alias("row"))
    of_all = _groups(subroots)
    root = of_all[-1].select("tree", F.array().cast(_PATH).alias("path"), F.col("top.node").alias("end"))
    ends = _paths(of_all, root).select(F.col("row").alias("tree"), "path", F.struct(F.col("node").alias("subroot"), F.col("end").alias("root")).alias("end"))
    found = _paths(of_sources, written(ends, "merkle_sources"))
    return unpacked(found, docs.columns, {"leaf": F.col("node"), "subroot": F.col("end.subroot"), "root": F.col("end.root"), "path": F.col("path")})
