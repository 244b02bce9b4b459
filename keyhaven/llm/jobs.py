"""One entry point per training-data job: each takes a session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyhaven.llm import (decontaminate, katz, lexical_search, pack, simhash, spot_signatures, substrings, suffixes, token_counts,
                          toxicity, url_rules, web_archive, whitening)
from keyhaven.session import scratch_path
from keyhaven.sources.tables import Tables

#: Sites and sections to take in or leave out: host, start of the path, verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

#: Tokens that fit the context of the model that the corpus is for.
CONTEXT_TOKENS = 1024


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and component of near-duplicates of every document."""
    return simhash.near_duplicates(Tables(spark, tables_dir)["documents"])


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic; a third of the ids is held out from fitting."""
    tables = Tables(spark, tables_dir)
    labels = tables["labels"].where(~toxicity.held_out(F.col("doc_id")))
    scored = toxicity.score(tables["documents"], toxicity.fit(tables["documents"], labels))
    return scored.select("row.doc_id", toxicity.held_out(F.col("row.doc_id")).alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    tables = Tables(spark, tables_dir)
    found = decontaminate.scan(tables["documents"], tables["benchmark"])
    return found.select(
        "row.doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ","), 256).alias("items_sha256"),
        decontaminate.contaminated().alias("contaminated"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; a tenth of the ids is held out from training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    made = katz.score(Tables(spark, tables_dir)["documents"], ~held_out)
    return made.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_word_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the word sequences that the corpus repeats."""
    made = substrings.remove_repeats(Tables(spark, tables_dir)["documents"].select("doc_id", "text"))
    return made.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_byte_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the byte strings that the corpus repeats."""
    made = suffixes.remove_repeats(Tables(spark, tables_dir)["documents"].select("doc_id", "text"))
    return made.select("row.doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                       F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, and how it holds against an edit and another document."""
    made = spot_signatures.compare_with_edits(Tables(spark, tables_dir)["documents"])
    return made.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                       "edited_fingerprint", "near_edited", "near_next")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every crawled page may be used, by the rules for its host and path."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = url_rules.judge(Tables(spark, tables_dir)["pages"], rules)
    return judged.select("row.page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every crawled page and list the records as they are read back."""
    folder = scratch_path(spark, "web-archive")
    web_archive.write_archive(Tables(spark, tables_dir)["pages"], folder)
    return web_archive.read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def word_vocabulary(tokenizer_dir: str | None = None) -> str:
    """The tokenizer file that sequences are packed with; its folder defaults to TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return pack.pack(Tables(spark, tables_dir)["documents"], word_vocabulary(tokenizer_dir))


def token_counts_of_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size and token count of every document, and whether it is longer than 1024 tokens."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    made = token_counts.prefix_counts(Tables(spark, tables_dir)["documents"].select("doc_id", "text"), vocabulary)
    return (made.select("row.doc_id", "n_bytes", token_counts.tokens_of().alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    tables = Tables(spark, tables_dir)
    return lexical_search.search(tables["documents"], tables["benchmark"])


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding in its table's four strongest components, one row for each."""
    vectors = Tables(spark, tables_dir)["embeddings"].select("vec_id", "embedding")
    model, error = whitening.fit(vectors)
    shares = [] if model is None else (model.variances / model.total_variance).tolist()
    made = whitening.whiten(vectors, model).select("row.vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return made.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count if model else 0).cast("long").alias("n"),
                       "deviation", "whitened", F.get(F.array(*map(F.lit, shares)).cast("array<double>"), "at").alias("explained"),
                       F.lit(error).cast("double").alias("identity_error"))
