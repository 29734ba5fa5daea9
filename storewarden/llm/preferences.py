"""Format pairs of a chosen and a rejected conversation for preference training.

The turns that both conversations start with are the prompt and are rendered
once. What follows in each is a completion, with a mask of the characters that
the model learns: those of the assistant's turns, end mark included.

Turns are ordered by number, role and text; repeated rows are one turn. A NULL
role is ``user``, a NULL text is empty. Turns without a conversation id belong to
no pair and are left out. A conversation that only one side has gives an empty
prompt and an empty completion for the other. Equal conversations are all prompt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
BEGIN, END = "<|begin|>", "<|end|>"


def _turns(conversations: DataFrame, pair: str, name: str) -> DataFrame:
    """One row per conversation with its turns in order; a conversation is one training text and so fits a row."""
    role = F.coalesce(F.lower("role"), F.lit("user"))
    # Marks inside a text would end its turn early.
    text = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |"))
    turn = F.struct(F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    return conversations.where(F.col(pair).isNotNull()).groupBy(F.col(pair).alias("pair")).agg(F.array_sort(F.collect_set(turn)).alias(name))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(BEGIN), turn["role"], F.lit("\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(f"{END}\n"))), "")


def _mask(turns: Column) -> Column:
    """The learned parts of the rendered ``turns``: start and end in code points, end exclusive."""

    def step(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(_head(turn))
        end = start + F.length(turn["text"]) + len(END)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        learned = F.when(turn["role"] == TRAINED_ROLE, F.concat(state["mask"], span)).otherwise(state["mask"])
        return F.struct((end + 1).alias("at"), learned.alias("mask"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask")), step)["mask"]


def format_pairs(chosen: DataFrame, rejected: DataFrame, pair: str = "conv_id") -> DataFrame:
    """One row per pair of conversations (pair, turn, role, text): ``prompt``, both completions and their masks."""
    both = _turns(chosen, pair, "chosen").join(_turns(rejected, pair, "rejected"), "pair", "full")
    none = F.array().cast("array<struct<turn:bigint,role:string,text:string>>")
    both = both.select("pair", F.coalesce("chosen", none).alias("chosen"), F.coalesce("rejected", none).alias("rejected"))
    same = F.zip_with("chosen", "rejected", lambda a, b: F.when((a["role"] == b["role"]) & (a["text"] == b["text"]), "=").otherwise("x"))
    common = both.withColumn("common", F.length(F.regexp_extract(F.array_join(same, ""), "^=*", 0)))
    rest = lambda side: F.slice(side, F.col("common") + 1, F.greatest(F.lit(0), F.size(side) - F.col("common")))
    parts = common.select("pair", "common", F.slice("chosen", F.lit(1), F.col("common")).alias("prompt"), rest("chosen").alias("chosen"), rest("rejected").alias("rejected"))
    return parts.select(
        F.col("pair").alias(pair),
        F.col("common").alias("prompt_turns"),
        _rendered(F.col("prompt")).alias("prompt"),
        *[_rendered(F.col(s)).alias(s) for s in ("chosen", "rejected")],
        *[_mask(F.col(s)).alias(f"{s}_mask") for s in ("chosen", "rejected")],
    )
