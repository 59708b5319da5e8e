"""The operators applied to a folder of Parquet tables, one job each.

``documents`` has doc_id, text, lang and source; ``labels`` has doc_id, quality
and toxic; ``benchmark`` has item_id and text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legajo.llm import (compression_quality, decontamination, language, licenses, near_duplicates, packing,
                        quality_rules, token_alignment, tokens, toxicity)
from legajo.llm.labelled import held_out
from legajo.llm.storage import table
from legajo.session import shared_dir

#: folder of the token-count cache; unset, every run starts an empty one
CACHE_CONF = "legajo.tokens.cache"
MAX_TOKENS = 512
TOXIC_SCORE, GOOD_SCORE = 0.7, 0.5


def _model(name: str) -> str:
    with open(tokens.tokenizer_path(name), encoding="utf-8") as f:
        return f.read()


def _learnable(spark: SparkSession, base: str) -> DataFrame:
    """Labels outside the held-out third."""
    return table(spark, base, "labels").filter(~held_out(F.col("doc_id")))


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document, counted once per distinct content."""
    # sizes are taken before the counts are joined, so that no text travels with them
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    docs = table(spark, base, "documents").select("doc_id", "text", size.alias("n_bytes"))
    cache = spark.conf.get(CACHE_CONF, None) or f"{shared_dir(spark)}/work/token-counts-{uuid.uuid4().hex}"
    counted = tokens.count_tokens(docs, _model("byte_bpe_50k.json"), cache)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(table(spark, base, "documents"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, _learnable(spark, base))
    return toxicity.score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def _language_model(spark: SparkSession, base: str) -> language.LanguageModel:
    docs = table(spark, base, "documents").select("doc_id", "text", "lang")
    return language.fit(docs.filter(~held_out(F.col("doc_id"))))


def languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    return language.identify(docs, _language_model(spark, base)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")


def leaked_items(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items found in documents."""
    items = decontamination.split_items(table(spark, base, "benchmark"))
    return decontamination.find_leaks(table(spark, base, "documents"), items)


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    model = compression_quality.fit(docs, _learnable(spark, base))
    return compression_quality.score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Training sequences that hold all documents."""
    return packing.pack(table(spark, base, "documents"), _model("word_bpe_49k.json"))


def aligned_tokens(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of two vocabularies meet in every document, and how usual their links are."""
    with open(tokens.tokenizer_path("piece_bpe_32k.model"), "rb") as f:
        pieces = f.read()
    found = token_alignment.align_tokens(table(spark, base, "documents"), _model("byte_bpe_50k.json"), pieces)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise(F.lit(""))
    return token_alignment.rate_links(found.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def licence_labels(spark: SparkSession, base: str) -> DataFrame:
    """Licences that every document names or quotes, and where it names them."""
    names = len(licenses.LICENCE_NAMES)
    found = licenses.find_licences(table(spark, base, "documents"), licenses.LICENCE_NAMES + licenses.LICENCE_NOTICES)
    named = F.filter("spans", lambda s: s["template"] < names)
    joined = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda s: s["start"])).alias("first_word"),
        F.array_max(F.transform(named, lambda s: s["start"])).alias("last_word"),
        joined(named).alias("base_labels"), joined(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["covered"])), F.lit(0.0)).alias("score"))


def rule_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Figures and verdict of the quality rules for every document."""
    return quality_rules.judge(table(spark, base, "documents").select("doc_id", "text")).drop("text")


def _whole(docs: DataFrame) -> DataFrame:
    """Texts with their whole rows beside them, which no column that an operator adds can touch."""
    return docs.select("text", F.struct("*").alias("row"))


def pass_rules(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.judge(_whole(docs)).filter("kept").select("row.*")


def pass_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents in a known language."""
    return language.identify(_whole(docs), _language_model(spark, base)).filter("not rejected").select("row.*")


def _row_key() -> Column:
    """Tells rows apart where ids are missing or repeat: only copies of a row share a key."""
    return F.xxhash64("doc_id", "text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Texts that share an id are judged each on its own. Documents without an id
    all stay.
    """
    rows = docs.filter("doc_id is not null").withColumn("_row", _row_key())
    found = near_duplicates.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    groups = found.groupBy(F.col("doc_id").alias("_row")).agg(F.first("component_id").alias("group"))
    ids = rows.groupBy("_row").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("_copies"))
    kept = (groups.join(ids, "_row").groupBy("group").agg(F.min(F.struct("doc_id", "_row", "_copies")).alias("first"))
            .select("first._row", "first._copies"))
    chosen = rows.join(kept, "_row").drop("_row")
    copies = chosen.filter("_copies > 1").dropDuplicates(["doc_id", "text"])
    return (chosen.filter("_copies = 1").union(copies).select(docs.columns)
            .union(docs.filter("doc_id is null")))


def drop_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = decontamination.split_items(table(spark, base, "benchmark"))
    rows = docs.withColumn("_row", _row_key())
    leaks = decontamination.find_leaks(rows.select(F.col("_row").alias("doc_id"), "text"), items)
    return rows.join(leaks.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Training sequences that hold the documents."""
    return packing.pack(docs, _model("word_bpe_49k.json"))
