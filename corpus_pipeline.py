"""Turn crawled documents into packed training sequences.

Toxic documents go first, then near-duplicates, then the byte strings that the remaining documents
repeat, then documents that hold benchmark passages; what is left is packed.  Every stage
works on all rows that the one before it kept, and reads them from where they were written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyhaven.llm import decontaminate, jobs, pack, simhash, suffixes, toxicity
from keyhaven.session import scratch_path
from keyhaven.sources.tables import Tables

#: Bytes of a string that is cut if the corpus repeats it: about 45 words of prose.
REPEATED_BYTES = 256


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = Tables(spark, sf_dir)["labels"].where(~toxicity.held_out(F.col("doc_id")))
    return toxicity.drop_toxic(docs, labels)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return suffixes.drop_repeats(docs, REPEATED_BYTES)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate.drop_contaminated(docs, Tables(spark, sf_dir)["benchmark"])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack.pack(docs, jobs.word_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", drop_repeated_strings),
    ("benchmark", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each one's rows are written before the next."""
    docs, folder = Tables(spark, sf_dir)["documents"], scratch_path(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
