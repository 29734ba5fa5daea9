"""Training-text jobs over the tables under a root folder; each takes (spark, root) and returns one row per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storewarden.llm import decontaminate, discriminant, language, merkle, mixing, pii, quality, secrets, sharding, similar, survival, toxicity
from storewarden.llm.frames import read


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, chosen by id, from which no model learns."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and whether it and its host pass the quality rules."""
    return quality.judge(read(spark, root, "documents").select("doc_id", "source", "text")).drop("text")


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix with source weights 5, 2, 1 takes."""
    mixed = mixing.mix(read(spark, root, "documents").select("doc_id", "source", "text")).drop("text")
    return mixed.withColumn("taken", F.col("copies") * F.col("size"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(~held_out(F.col("doc_id"))))
    return language.identify(docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out")), model).drop("text")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones that aren't held out."""
    docs = read(spark, root, "documents").select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    labels = read(spark, root, "labels").where(~held_out(F.col("doc_id")))
    model = toxicity.train(toxicity.labelled_texts(docs, labels), docs.select("text"))
    return toxicity.score(docs, model).drop("text")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones that aren't held out."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    labels = read(spark, root, "labels").where(~held_out(F.col("doc_id")))
    model = discriminant.train(docs, labels)
    return discriminant.rate(docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out")), model).drop("text")


def contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    marked = decontaminate.mark_contaminated(docs, read(spark, root, "benchmark"))
    items = F.col("items")
    return marked.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds credentials."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = secrets.scan(docs, secrets.train(docs.select("text")))
    return found.select("doc_id", *[c.alias(n) for n, c in secrets.report().items()])


def shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, at most 64 MiB of text each."""
    return sharding.shard(read(spark, root, "documents").select("doc_id", "text")).drop("text")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similar.similar(read(spark, root, "documents").select("doc_id", "text"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = pii.find(docs, pii.train(docs.select("text")))
    return found.select("doc_id", *[c.alias(n) for n, c in pii.report().items()])


def filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from every language in each of their 120 orders."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang")
    return survival.audit(docs, read(spark, root, "labels"))


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in a Merkle tree, and whether a copy with half of the texts joined to one line still matches it."""
    docs = read(spark, root, "documents")
    fields = "doc_id", "source", "lang", "n_chars"
    joined = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaf, copied = (merkle.record_hash(*map(F.col, fields), text) for text in (F.col("text"), joined))
    proved = merkle.manifest(docs.select("doc_id", "source", leaf.alias("leaf"), copied.alias("copied")), F.col("leaf"))
    root_of_copy = merkle.folded(F.col("copied"), F.col("path"))
    found = proved.select("doc_id", "leaf", "subroot", "root", merkle.proof_hash(F.col("path")).alias("proof_sha256"), root_of_copy.alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
