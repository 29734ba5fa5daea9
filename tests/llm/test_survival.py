import numpy as np

from storewarden.llm import survival as S
from tests.llm.made import SCHEMA, docs


def test_carried_bits_match_plain_counts():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 5, 100, 10_007):
        found = rng.integers(0, 1 << 32, n, np.uint32)
        assert S.bit_counts(found).tolist() == [int((found >> np.uint32(i) & 1).sum()) for i in range(32)]


def test_repeated_rows_missing_ids_and_several_labels(spark):
    labels = spark.createDataFrame([(0, 1, 0), (0, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = docs(spark, ["same", "same", None, ""]).selectExpr("*", "'mine' AS part")
    twice = rows.union(rows.where("doc_id < 1")).union(rows.where("doc_id = 1").selectExpr("cast(null AS long)", "text", "source", "lang", "part"))
    report = {r["part"]: r for r in S.audit(twice, labels).where("filter_order = 'EABCD' AND step = 1").collect()}
    # Of 'same' one row is a copy, and of the two empty texts one; the repeated first row and that without id are none.
    assert {part: (r["kept"], r["removed"], r["good_lost"]) for part, r in report.items()} == {"": (2, 0, 0), "xx": (2, 2, 0)}
    last = S.audit(twice, labels).where("part = '' AND filter_order = 'ABCDE' AND step = 1").first()
    assert (last["removed"], last["good_lost"], last["toxic_lost"]) == (2, 2, 2)


def test_empty_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert S.audit(spark.createDataFrame([], SCHEMA), labels).count() == 0
    assert S.audit(docs(spark, ["a"]), labels).count() == 600
