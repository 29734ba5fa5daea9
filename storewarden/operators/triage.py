"""First help for errors that no known signature covers: new signatures and the notes most like them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storewarden.functions import predicates as P
from storewarden.operators import gateway as G
from storewarden.sources.workspace import written

MIN_LINES = 5
MIN_SHARE = 0.01
GAP = "*"

# Words of a search: runs of ASCII letters and digits, and single CJK characters.
SEARCH_WORD = r"[A-Za-z0-9]+|[一-鿿]"
TERM_SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def _is_fixed(word: Column) -> Column:
    return word != GAP


def propose_signatures(logs: DataFrame, signatures: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Templates of unknown error lines, each with the longest fixed text as ``needle`` for a new signature.

    A word is fixed when it stands at one place in enough lines. Equal messages
    are counted together before they are taken apart. At most 100 words are fixed
    at any place, as each needs a hundredth of the lines.
    """
    lines = written(G.unknown_error_records(logs, signatures), "unknown-errors")
    least = max(min_lines, math.ceil(MIN_SHARE * lines.count()))
    found = lines.groupBy("message").agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    words = found.select("message", "n", F.posexplode(F.split("message", " ")).alias("place", "word"))
    fixed = words.filter(~F.col("word").isin("", GAP)).groupBy("place", "word").agg(F.sum("n").alias("lines")).filter(F.col("lines") >= least)
    marked = words.join(fixed.select("place", "word", F.lit(True).alias("fixed")), ["place", "word"], "left")
    token = F.struct("place", F.when(F.col("fixed"), F.col("word")).otherwise(GAP).alias("word"))
    tokens = marked.groupBy("message").agg(F.transform(F.array_sort(F.collect_list(token)), lambda t: t["word"]).alias("tokens"))
    follows_gap = lambda i: (i > 0) & (F.get("tokens", i - 1) == GAP)
    template = F.filter("tokens", lambda t, i: _is_fixed(t) | ~follows_gap(i))
    grouped = tokens.select("message", template.alias("template")).join(found, "message").groupBy("template").agg(
        F.sum("n").alias("n"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )
    common = grouped.filter((F.col("n") >= min_lines) & F.exists("template", _is_fixed))
    # A message holds no line break, so one can stand for the gaps.
    runs = F.split(F.array_join(F.transform("template", lambda t: F.when(_is_fixed(t), t).otherwise("\n")), " "), " ?\n ?")
    longest = F.array_max(F.transform(runs, lambda r, i: F.struct(F.length(r).alias("length"), (-i).alias("place"), r.alias("needle"))))
    proposed = written(common.select(F.array_join("template", " ").alias("template"), longest["needle"].alias("needle"), "n", "first_ts", "last_ts"), "proposed-signatures")
    needles = proposed.select(F.col("needle").alias("signature"), "needle", F.lit("").alias("category")).distinct()
    holding = G.match_signatures(logs, needles).groupBy(F.col("signature").alias("needle")).agg(F.count(F.lit(1)).alias("holding"))
    return proposed.join(holding, "needle").select("template", "needle", "n", (F.col("holding") - F.col("n")).alias("elsewhere"), "first_ts", "last_ts")


def search_words(text: str | Column) -> Column:
    return F.regexp_extract_all(P.fold_ascii(text), F.lit(SEARCH_WORD), F.lit(0))


def suggest_notes(shapes: DataFrame, notes: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` notes (path, text) that fit each ``shape`` best, by how often they use its rarer words (BM25).

    Only words of some shape are kept. All words of a note stay in one task, which
    thus scores its own notes alone and passes on the best of them.
    """
    worded = written(notes.select("path", search_words("text").alias("words")), "note-words")
    n_notes, mean_length = worded.agg(F.count(F.lit(1)), F.avg(F.size("words"))).first()
    asked = written(shapes.select("shape", F.explode(F.array_distinct(search_words("shape"))).alias("word")), "asked-words")
    index = worded.repartition("path").select("path", F.size("words").alias("length"), F.explode("words").alias("word")).join(asked.select("word"), "word", "left_semi")
    uses = index.groupBy("word", "path", "length").agg(F.count(F.lit(1)).alias("uses"))
    holding = uses.groupBy("word").agg(F.count(F.lit(1)).alias("notes"))
    rarity = F.log(1 + (n_notes - F.col("notes") + 0.5) / (F.col("notes") + 0.5))
    # Written, so that Spark knows how small it is and leaves the notes where they are.
    rated = written(asked.join(holding, "word").select("shape", "word", rarity.alias("rarity")), "rated-words")
    damped = F.col("uses") + TERM_SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean_length or 1.0))
    weight = F.col("rarity") * F.col("uses") * (TERM_SATURATION + 1) / damped
    scores = uses.join(rated, "word").groupBy("shape", "path").agg(F.round(F.sum(weight), 6).alias("score")).filter(F.col("score") > 0)
    best = Window.partitionBy("shape").orderBy(F.col("score").desc(), "path")
    return scores.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("shape", F.col("rank").cast("int").alias("rank"), "path", "score")
