"""Detect license text in documents by diagonal voting, using only Spark SQL.

Each word n-gram in a document is joined to its occurrences in the templates. Hits from the same match share a
*diagonal*, the document position minus the template position, and each inserted or deleted word shifts later hits
to an adjacent diagonal (Pearson and Lipman, 1988). Votes from nearby diagonals are merged into the one with the
most votes, and its span is verified against the template by word-level edit distance.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketloom.llm.frames import (
    document_key,
    create_literal_df,
    lower_ascii,
    text_or_empty,
    with_non_inlined_columns,
)
from ticketloom.llm.license_templates import TEMPLATES, LicenseTemplate
from ticketloom.operators.joins import join_skewed, split_by_presence
from ticketloom.workspace import materialize

# Words are runs of ASCII letters, digits and non-ASCII characters. Separators are listed individually because
# Java's regex engine checks such a character class with one lookup, whereas it checks ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_SEPARATORS}]+"


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    gram_words: int = 3,
    max_drift: int = 8,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return one row per license template match in `docs` (`doc_id`, `text`).

    The columns are `document` (a `document_key`), `template` (its index), `label`, `first_word` and `end_word`
    (zero-based, end exclusive) and `similarity`, defined as 1 - word edit distance / template length. Templates
    of at most `max_drift` words are treated as names and must match exactly. Longer templates allow word
    substitutions and up to `max_drift` insertions or deletions, subject to `min_similarity`. ASCII case and
    punctuation are always ignored.

    Null and empty text never match, text is never truncated, duplicate rows count once, and other columns are
    ignored. Ties between nearby diagonals go to the highest diagonal.
    """
    lengths = [len(re.findall(WORD_PATTERN, template.text)) for template in templates]
    if not lengths or min(lengths) == 0:
        raise ValueError("Give at least one template, and none without words.")
    widths = sorted({min(length, gram_words) for length in lengths})
    templates_df = _build_templates_df(
        docs.sparkSession, templates, gram_words, max_drift, min_similarity
    )

    template_ngrams = _explode_ngrams(templates_df, widths).filter(
        F.col("width") == F.col("gram_words")
    )
    hits = _explode_ngrams(
        docs.select(document_key().alias("document"), _tokenize().alias("words")),
        widths,
    ).join(
        F.broadcast(
            template_ngrams.select("gram", "template", F.col("at").alias("template_at"))
        ),
        "gram",
    )
    diagonals = (
        hits.groupBy(
            "document",
            "template",
            (F.col("at") - F.col("template_at")).alias("diagonal"),
        )
        .agg(
            F.size(F.collect_set("template_at")).alias("votes"),
            F.min("template_at").alias("template_at"),
        )
        .join(F.broadcast(templates_df.drop("words")), "template")
    )
    return _verify_candidates(
        docs,
        materialize(_merge_diagonals(diagonals, max_drift), "license-spans"),
        templates_df,
    )


def _tokenize() -> Column:
    return F.regexp_extract_all(
        lower_ascii(text_or_empty("text")), F.lit(WORD_PATTERN), 0
    )


def _build_templates_df(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    gram_words: int,
    max_drift: int,
    min_similarity: float,
) -> DataFrame:
    records = (
        {"template": index, **template._asdict()}
        for index, template in enumerate(templates)
    )
    length = F.size("words")
    templates_df = create_literal_df(
        spark, records, "template int, label string, text string"
    )
    return with_non_inlined_columns(templates_df, words=_tokenize()).select(
        "template",
        "label",
        "words",
        length.alias("length"),
        F.least(length, F.lit(gram_words)).alias("gram_words"),
        F.when(length > max_drift, F.floor(F.round(length * (1 - min_similarity), 6)))
        .otherwise(0)
        .alias("max_edits"),
    )


def _explode_ngrams(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode `words` into one row per start position (`at`) and `width`, with the n-gram hash in `gram`."""
    shifted = [
        F.slice("words", offset + 1, F.size("words")).alias(f"w{offset}")
        for offset in range(max(widths))
    ]
    other_cols = [name for name in df.columns if name != "words"]
    word_windows = df.select(
        *other_cols, F.posexplode(F.arrays_zip(*shifted)).alias("at", "run")
    )

    def hash_ngram(width: int) -> Column:
        words = [F.col(f"run.w{offset}") for offset in range(width)]
        return F.when(
            (F.col("width") == width) & words[-1].isNotNull(), F.xxhash64(*words)
        )

    exploded = word_windows.withColumn("width", F.explode(F.lit(list(widths))))
    return exploded.select(
        *other_cols, "at", "width", F.coalesce(*map(hash_ngram, widths)).alias("gram")
    )


def _merge_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge nearby diagonals into the one with the most votes and return its candidate `spans`.

    One span uses only that diagonal; the others start or end on the diagonals of the first and last hit.
    """
    requires_exact_match = F.col("max_edits") == 0
    drift_window = (
        Window.partitionBy(
            "document", "template", F.when(requires_exact_match, F.col("diagonal"))
        )
        .orderBy("diagonal")
        .rangeBetween(-max_drift, max_drift)
    )
    hit = F.struct("template_at", "diagonal")
    merged = diagonals.withColumns(
        {
            "leader": F.max(F.struct("votes", "diagonal")).over(drift_window).diagonal,
            "all_votes": F.sum("votes").over(drift_window),
            "opening": F.min(hit).over(drift_window).diagonal,
            "closing": F.max(hit).over(drift_window).diagonal,
        }
    )
    # Each edit invalidates at most `gram_words` n-grams, which gives a lower bound on the votes for a match.
    min_votes = (
        F.col("length")
        - F.col("gram_words")
        + 1
        - F.col("max_edits") * F.col("gram_words")
    )
    spans = [
        F.struct(
            F.greatest(start, F.lit(0)).alias("first_word"),
            (F.col(end) + F.col("length")).alias("end_word"),
        )
        for start in ("opening", "diagonal")
        for end in ("closing", "diagonal")
    ]
    return merged.filter(
        (F.col("diagonal") == F.col("leader")) & (F.col("all_votes") >= min_votes)
    ).select("document", "template", F.array_distinct(F.array(*spans)).alias("spans"))


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, templates_df: DataFrame
) -> DataFrame:
    """Return each candidate's best span if it is within `max_edits`. Only candidate documents are re-tokenized."""
    per_document = candidates.groupBy("document").agg(
        F.collect_list(F.struct("template", "spans")).alias("candidates")
    )
    prefiltered_docs, _ = split_by_presence(
        docs.select("doc_id", "text"), candidates.select("document.doc_id"), "doc_id"
    )
    texts = join_skewed(
        prefiltered_docs.select(document_key().alias("document"), "text"),
        per_document,
        ["document"],
    )

    def extract_span(span: Column) -> Column:
        words = F.slice(
            "text_words",
            span.first_word + 1,
            F.greatest(span.end_word - span.first_word, F.lit(0)),
        )
        return F.struct(span.first_word.alias("first_word"), words.alias("words"))

    def score_span(span: Column) -> Column:
        edits = F.levenshtein(
            _encode_words_as_chars(span.words, F.col("words")),
            _encode_words_as_chars(F.col("words"), F.col("words")),
        )
        end = span.first_word + F.size(span.words)
        return F.struct(
            edits.alias("edits"),
            span.first_word.alias("first_word"),
            end.alias("end_word"),
        )

    excerpts = F.transform(
        "candidates",
        lambda candidate: candidate.withField(
            "spans", F.transform(candidate.spans, extract_span)
        ),
    )
    candidate_spans = with_non_inlined_columns(texts, text_words=_tokenize()).select(
        "document", F.inline(excerpts)
    )
    return (
        with_non_inlined_columns(
            candidate_spans.join(F.broadcast(templates_df), "template"),
            best=F.array_min(F.transform("spans", score_span)),
        )
        .filter(F.col("best.edits") <= F.col("max_edits"))
        .select(
            "document",
            "template",
            "label",
            F.col("best.first_word").cast("long").alias("first_word"),
            F.col("best.end_word").cast("long").alias("end_word"),
            (1 - F.col("best.edits") / F.col("length")).alias("similarity"),
        )
        .distinct()
    )


def _encode_words_as_chars(words: Column, vocabulary: Column) -> Column:
    """Encode each word as one character for word-level `levenshtein`. Out-of-vocabulary words share a character."""
    codes = F.transform(
        words,
        lambda word: F.lpad(
            F.hex(F.array_position(vocabulary, word) + ord("0")), 4, "0"
        ),
    )
    return F.decode(F.unhex(F.concat_ws("", codes)), "UTF-16BE")
