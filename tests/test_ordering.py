"""Chunked scans give exactly what one window over the whole group gives."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from storewarden.operators import ordering as O


def _rows(seed=7, groups=3, per_group=200):
    rnd = random.Random(seed)
    out = []
    for g in range(groups):
        for i in range(per_group):
            ordinal = rnd.randrange(-20, 400)  # repeats and negatives on purpose
            value = None if rnd.random() < 0.3 else rnd.randrange(1000)
            out.append(("s", g, ordinal, i, value))
    return out


def test_previous_non_null_matches_single_window(spark):
    df = spark.createDataFrame(_rows(), "store string, grp long, ordinal long, id long, v long")
    w = Window.partitionBy("store", "grp").orderBy("ordinal", "id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("prev", F.last("v", ignorenulls=True).over(w))
    for chunk in (1, 3, 50, 10_000):
        got = O.previous_non_null(df, ["store", "grp"], "ordinal", ["ordinal", "id"], "v", "prev", chunk=chunk)
        assert sorted(map(tuple, got.select(*want.columns).collect()), key=repr) == sorted(
            map(tuple, want.collect()), key=repr
        )


def test_sequence_numbers_match_row_number(spark):
    df = spark.createDataFrame(_rows(seed=11), "store string, grp long, ordinal long, id long, v long")
    w = Window.partitionBy("store", "grp").orderBy("ordinal", "id")
    want = df.withColumn("pos", F.row_number().over(w) - 1)
    for chunk in (1, 7, 10_000):
        got = O.sequence_numbers(df, ["store", "grp"], "ordinal", [F.col("ordinal"), F.col("id")], "pos", chunk=chunk)
        assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_global_sequence_matches_row_number(spark):
    df = spark.createDataFrame(_rows(seed=3, groups=1), "store string, grp long, ordinal long, id long, v long")
    want = df.withColumn("seq", F.row_number().over(Window.orderBy("ordinal", "id")) - 1)
    bucket = F.floor(F.col("ordinal") / 16)
    got = O.global_sequence(df, bucket, [F.col("ordinal"), F.col("id")], "seq")
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))
