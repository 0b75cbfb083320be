"""Corpus queries. Each takes a SparkSession and a data directory and runs corpus operators over its full tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.llm.decontamination import (
    build_contamination_report,
    find_benchmark_items,
)
from ticketloom.llm.frames import document_key, text_or_empty
from ticketloom.llm.license_templates import FAMILY_NAMES, TEMPLATES
from ticketloom.llm.licenses import WORD_PATTERN, find_licenses
from ticketloom.llm.main_text import (
    extract_main_text,
    fit_token_weights,
    label_by_markup,
)
from ticketloom.llm.mixing import (
    sample_mix,
    measure_documents,
    plan_targets,
    round_robin_weights,
)
from ticketloom.llm.near_duplicates import find_near_duplicates
from ticketloom.llm.pii import find_pii, standard_pii_model
from ticketloom.llm.pii_patterns import PATTERN_KINDS
from ticketloom.llm.quality import assess_quality, fit_language_references
from ticketloom.llm.similarity import SimilarityConfig
from ticketloom.llm.tables import read_corpus_table
from ticketloom.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    filter_urls,
    fit_url_model,
    generate_weak_labels,
)
from ticketloom.operators.joins import join_skewed

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def build_default_mix_targets(sizes_df: DataFrame) -> DataFrame:
    """Plan per-source targets for 1.5x the corpus size, with round-robin 5:2:1 weights and at most two epochs."""
    return plan_targets(
        sizes_df, round_robin_weights(5, 2, 1), volume=1.5, max_epochs=2
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count and output `places` (shard:position) in the default mix."""
    sizes_df = measure_documents(read_corpus_table(spark, sf_dir, "documents"))
    targets_df = build_default_mix_targets(sizes_df)
    sampled_df = (
        sample_mix(sizes_df, targets_df)
        .groupBy("doc_id", "source")
        .agg(
            F.sum("size").alias("taken"),
            _concat_sorted_distinct(F.concat_ws(":", "shard", "position")).alias(
                "places"
            ),
        )
    )
    return join_skewed(
        join_skewed(sizes_df, targets_df, ["source"]),
        sampled_df,
        ["doc_id", "source"],
        "left",
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
        "source",
        "places",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    return find_near_duplicates(
        read_corpus_table(spark, sf_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which benchmark items each document contains."""
    docs_df = read_corpus_table(spark, sf_dir, "documents")
    return build_contamination_report(
        docs_df,
        find_benchmark_items(docs_df, read_corpus_table(spark, sf_dir, "benchmark")),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using language references fitted on the same corpus."""
    docs_df = read_corpus_table(spark, sf_dir, "documents")
    return assess_quality(docs_df, fit_language_references(docs_df))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect each document's licenses. The base columns cover only name matches for the four common families."""
    docs_df = read_corpus_table(spark, sf_dir, "documents")
    is_base = F.col("template").isin([TEMPLATES.index(name) for name in FAMILY_NAMES])
    licenses_df = (
        find_licenses(docs_df, TEMPLATES)
        .groupBy("document")
        .agg(
            F.count_if(is_base).alias("n_base"),
            F.min(F.when(is_base, F.col("first_word"))).alias("first_word"),
            F.max(F.when(is_base, F.col("first_word"))).alias("last_word"),
            _concat_sorted_distinct(F.when(is_base, F.col("label"))).alias(
                "base_labels"
            ),
            _concat_sorted_distinct(F.col("label")).alias("labels"),
            F.max("similarity").alias("score"),
        )
    )
    n_words = F.regexp_count(text_or_empty("text"), F.lit(WORD_PATTERN)).cast("long")
    word_counts_df = docs_df.select(
        "doc_id", n_words.alias("n_words"), document_key().alias("document")
    )
    return (
        join_skewed(word_counts_df, licenses_df, ["document"], "left")
        .drop("document")
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to models trained on the same crawl."""
    pages_df = read_corpus_table(spark, sf_dir, "pages").select("page_id", "url")
    verdicts_df = filter_urls(
        pages_df, URL_RULES, fit_url_model(generate_weak_labels(pages_df, URL_RULES))
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "score", "block_probability"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, using token weights fitted on pages with article markup."""
    pages_df = read_corpus_table(spark, sf_dir, "pages")
    texts_df = extract_main_text(pages_df, fit_token_weights(label_by_markup(pages_df)))
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end, plus counts and a hash of the pattern matches only."""
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_pii(
        read_corpus_table(spark, sf_dir, "documents"), standard_pii_model()
    ).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _concat_sorted_distinct(values: Column) -> Column:
    return F.concat_ws(",", F.sort_array(F.collect_set(values)))
