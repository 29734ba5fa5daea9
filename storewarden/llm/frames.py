"""Reading text tables and keeping a caller's columns intact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storewarden.sources.tables import table_path

# ASCII white space; every other character belongs to a word.
SPACE_CLASS = r"\x20\x09-\x0D"
WORD = rf"[^{SPACE_CLASS}]+"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def packed(df: DataFrame, **needed: Column) -> DataFrame:
    """``df`` as one column ``row`` next to the ``needed`` ones, so that no working name can clash with a caller's."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), *[c.alias(n) for n, c in needed.items()])


def unpacked(df: DataFrame, columns: list[str], added: dict[str, Column]) -> DataFrame:
    """The caller's ``columns`` followed by ``added``; an added column replaces a caller's column of its name."""
    new = {n.lower() for n in added}
    kept = [F.col("row").getField(c).alias(c) for c in columns if c.lower() not in new]
    # Two steps, as a lambda would take a caller's column in the same select for a working one.
    worked_out = df.select("row", *[c.alias(f"added_{n}") for n, c in added.items()])
    return worked_out.select(*kept, *[F.col(f"added_{n}").alias(n) for n in added])


def unit_hash(*columns: Column) -> Column:
    """A fixed pseudo-random number in [0, 1) for the values of ``columns``."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52))
