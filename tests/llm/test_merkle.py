import hashlib

import pytest

from storewarden.llm import merkle as M
from tests.llm.made import SCHEMA, docs


def tree_root(nodes):
    while len(nodes) > 1:
        nodes = [hashlib.sha256("".join(nodes[i : i + 3]).encode()).hexdigest() for i in range(0, len(nodes), 3)]
    return nodes[0]


@pytest.mark.parametrize("n", [1, 3, 81, 82, 243, 244, 700])
def test_trees_of_all_heights_match_hashing_by_hand(spark, n):
    rows = docs(spark, [str(i) for i in range(n)], ["one"])
    found = M.manifest(rows, M.record_hash(rows["text"])).select("leaf", "root", "subroot", M.folded(M.F.col("leaf"), M.F.col("path")).alias("up")).collect()
    leaves = [hashlib.sha256(f"{len(str(i))}:{i}".encode()).hexdigest() for i in range(n)]
    assert {r["leaf"] for r in found} == set(leaves) and len(found) == n
    assert {x for r in found for x in (r["root"], r["subroot"], r["up"])} == {tree_root(leaves)}


def test_a_changed_row_leads_to_another_root(spark):
    rows = docs(spark, ["a", "b", None, "d"] * 30)
    found = M.manifest(rows, M.record_hash(rows["text"])).withColumn("up", M.folded(M.record_hash(M.F.lit("x")), M.F.col("path")))
    assert found.where("up = root").count() == 0


def test_empty_table_repeated_rows_missing_ids_and_clashing_columns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert M.manifest(empty, M.record_hash(empty["text"])).count() == 0
    some = docs(spark, ["a"]).selectExpr("cast(null AS long) AS doc_id", "text", "cast(null AS string) AS source", "'mine' AS tree", "1 AS Path")
    twice = some.union(some)
    rows = M.manifest(twice, M.record_hash(twice["text"])).collect()
    assert len(rows) == 2 and rows[0]["tree"] == "mine" and rows[0]["root"] == tree_root([rows[0]["leaf"]] * 2)
