"""Give blank assistant messages back the text that their parts still hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewarden.functions import predicates as P
from storewarden.operators import audit as A
from storewarden.operators import rows as R


def lost_content(messages: DataFrame, parts: DataFrame) -> DataFrame:
    """Blank assistant messages with text in their parts: ``old_content`` as stored and ``new_content``, the parts' text.

    Only text parts of blank messages travel. Parts are joined by a newline in
    their order; a message has few of them.
    """
    blank = A.blank_assistant(messages).select(*R.MESSAGE_KEY, "conversation_id", F.col("content").alias("old_content"))
    texts = parts.filter((F.col("part_type") == "text") & ~P.is_blank_content("text")).join(blank, R.MESSAGE_KEY, "left_semi").distinct()
    part = F.struct("ordinal", F.col("part_id").isNull().alias("unnamed"), "part_id", "text")
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(part)), lambda p: p["text"]), "\n")
    return blank.join(texts.groupBy(*R.MESSAGE_KEY).agg(joined.alias("new_content")), R.MESSAGE_KEY).select(
        *R.MESSAGE_KEY, "conversation_id", "old_content", "new_content"
    )


def with_recovered_content(messages: DataFrame, recovered: DataFrame) -> DataFrame:
    """Every distinct message, those of ``recovered`` with their new content."""
    new = recovered.select(*R.MESSAGE_KEY, "new_content")
    return R.distinct_messages(messages).join(new, R.MESSAGE_KEY, "left").select(
        *[F.coalesce("new_content", "content").alias(c) if c == "content" else F.col(c) for c in messages.columns]
    )
