"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages except the last
preserve the `documents` schema. The first stage drops null and empty texts, but every stage handles them, and
empty tables, as documented by its operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.llm.decontamination import drop_contaminated, find_benchmark_items
from ticketloom.llm.mixing import sample_mix, measure_documents, apply_mix
from ticketloom.llm.near_duplicates import drop_near_duplicates
from ticketloom.llm.pii import redact_pii, standard_pii_model
from ticketloom.llm.quality import drop_low_quality, fit_language_references
from ticketloom.llm.queries import build_default_mix_targets
from ticketloom.llm.similarity import SimilarityConfig
from ticketloom.llm.tables import read_corpus_table
from ticketloom.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or outliers for their language."""
    return drop_low_quality(docs, fit_language_references(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(
        docs, find_benchmark_items(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with entity type placeholders and recompute `n_chars`."""
    return redact_pii(docs, standard_pii_model()).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to the default mix targets, adding `epoch`, `shard` and `position`."""
    sizes = measure_documents(docs)
    return apply_mix(docs, sample_mix(sizes, build_default_mix_targets(sizes)))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
