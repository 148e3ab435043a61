"""The operators as jobs over a warehouse folder, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.contamination import contaminated_words
from encore.llm.embedding_links import linked_embeddings
from encore.llm.language_id import fit_language_model, language_of
from encore.llm.license_spans import license_spans
from encore.llm.near_duplicates import near_duplicates
from encore.llm.pattern_packing import pack_by_patterns
from encore.llm.quality_trees import document_statistics, fit_quality, quality_score
from encore.llm.secret_links import PLAIN, secret_spans, span_text
from encore.llm.sequence_blocks import pack_token_blocks
from encore.llm.site_style import main_text
from encore.llm.spelling_variants import spelling_variants
from encore.llm.staging import stage
from encore.llm.target_resampling import resample_to_target
from encore.llm.url_trust import Rule, judge_urls

TOKENIZER = "byte_bpe_50k.json"
GOOD_AT = 0.3
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def read(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{warehouse.rstrip('/')}/{table}.parquet")


def tokenizer_path(tokenizer: str | None = None) -> str:
    """A tokenizer file, by default the byte-level BPE in the folder that TOKENIZER_DIR names."""
    return tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _share(n: int) -> Column:
    """A document's part of n, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def document_languages(spark: SparkSession, warehouse: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones; the others are held out."""
    docs = read(spark, warehouse, "documents")
    model = fit_language_model(docs.filter(_share(4) != 2))
    found = docs.select("doc_id", (_share(4) == 2).alias("held_out"), language_of(spark, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def document_duplicates(spark: SparkSession, warehouse: str) -> DataFrame:
    """Groups of near-duplicate documents, and which document of each to keep."""
    return near_duplicates(read(spark, warehouse, "documents"))


def token_blocks(spark: SparkSession, warehouse: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as packed binary matrices of token ids."""
    return pack_token_blocks(read(spark, warehouse, "documents"), tokenizer_path(tokenizer))


def embedding_duplicates(spark: SparkSession, warehouse: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label."""
    return linked_embeddings(read(spark, warehouse, "embeddings"))


def document_licenses(spark: SparkSession, warehouse: str) -> DataFrame:
    """License phrases and notices of every document; `score` is the best share of a template found."""
    texts, spans = license_spans(read(spark, warehouse, "documents"))
    phrase = F.col("phrase")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    found = spans.groupBy("row").agg(
        F.count(F.when(phrase, 1)).alias("n_base"),
        F.min(F.when(phrase, F.col("first_word"))).alias("first_word"),
        F.max(F.when(phrase, F.col("first_word"))).alias("last_word"),
        joined(F.when(phrase, F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"),
        F.max("coverage").alias("score"),
    )
    none = {"n_base": F.lit(0), "base_labels": F.lit(""), "labels": F.lit(""), "score": F.lit(0.0)}
    out = texts.join(found, "row", "left")
    filled = [F.coalesce(c, none[c]).alias(c) if c in none else F.col(c) for c in found.columns[1:]]
    return out.select("doc_id", "n_words", *filled)


def packed_documents(spark: SparkSession, warehouse: str, tokenizer: str | None = None) -> DataFrame:
    """A place in a training sequence for every piece of every document."""
    return pack_by_patterns(read(spark, warehouse, "documents"), tokenizer_path(tokenizer))


def benchmark_contamination(spark: SparkSession, warehouse: str) -> DataFrame:
    """How many words of each document repeat benchmark passages, and a digest of the items concerned."""
    found = contaminated_words(read(spark, warehouse, "documents"), read(spark, warehouse, "benchmark"))
    digest = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def document_secrets(spark: SparkSession, warehouse: str) -> DataFrame:
    """Credentials in every document: counts and a digest of the plain ones, and all spans."""
    found = secret_spans(read(spark, warehouse, "documents"))
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(PLAIN)]
    plain = F.filter("spans", lambda s: s["kind"] < len(PLAIN))
    return found.select("doc_id", *counts, F.sha2(span_text(plain), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))


def url_verdicts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Allow or block every page."""
    return judge_urls(read(spark, warehouse, "pages"), URL_RULES)


def document_quality(spark: SparkSession, warehouse: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones; the others are held out."""
    statistics = stage(document_statistics(read(spark, warehouse, "documents")), "statistics")
    labels = read(spark, warehouse, "labels").select("doc_id", F.col("quality").alias("label"))
    trees = fit_quality(statistics, labels.filter(_share(5) != 0))
    scored = statistics.select("doc_id", (_share(5) == 0).alias("held_out"), quality_score(spark, trees, F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_AT).cast("int"))


def page_texts(spark: SparkSession, warehouse: str) -> DataFrame:
    """The main text of every page and its length."""
    return main_text(read(spark, warehouse, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def word_variants(spark: SparkSession, warehouse: str) -> DataFrame:
    """The words of all documents, grouped by spelling."""
    return spelling_variants(read(spark, warehouse, "documents"))


def benchmark_like_documents(spark: SparkSession, warehouse: str) -> DataFrame:
    """A tenth of the documents, drawn by likeness to the benchmark texts."""
    return resample_to_target(read(spark, warehouse, "documents"), read(spark, warehouse, "benchmark"))
