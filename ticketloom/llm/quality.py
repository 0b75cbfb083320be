"""Quality filters that compare a document's character and common-word distributions with a per-language reference.

Everything here is a Spark SQL expression. Documents are scored and filtered row by row, so texts are never shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.llm.frames import bind_once, text_or_empty, with_non_inlined_columns
from ticketloom.operators.joins import join_skewed
from ticketloom.operators.ordering import top_per_key
from ticketloom.workspace import materialize

# Non-whitespace character classes: uppercase letters, prose punctuation, lowercase or caseless letters, and digits.
# Any other character counts as a symbol.
_CAPITALS = r"\p{Lu}+"
_PUNCTUATION = r"""[-.,;:!?'"()¿¡«»\xA0\u2010-\u201F\u3000-\u3002，]+"""
_LETTERS = r"[\p{L}\p{M}]+"
_DIGITS = r"\p{N}+"
_SYMBOL_TOKEN = r"[\p{P}\p{S}]++"
# Total weight a document contributes to its language's word counts, split across its words. Integer weights make
# the sums independent of aggregation order.
_DOCUMENT_WEIGHT = 10**7
# Frequent words tend to be short, while most distinct words are long, so long words are first counted by hash bucket.
# By Zipf's law the k-th word makes up about 0.1 / k of a text, ten times the mean share of 100 * k buckets. Both
# constants affect performance only, not the results.
_SHORT_WORD_CHARS = 6
_BUCKETS_PER_COMMON_WORD = 100

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    A document needs at least `min_words` words, with at most `max_repeat_percent` of them in repeated trigrams. Its
    Jensen-Shannon distances (0 to 1) must not exceed `max_character_distance` and `max_word_distance`. Histograms
    of short texts are noisy, so each squared threshold is raised by its noise setting divided by the word count.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.25
    character_noise: float = 4.0
    max_word_distance: float = 0.32
    word_noise: float = 8.0


def fit_language_references(
    docs: DataFrame,
    *,
    common_words: int = 20,
    min_words: int = 50,
    min_documents: int = 10,
) -> DataFrame:
    """Compute the reference `character_shares`, `common_words` and `word_shares` for each `lang` in `docs`.

    Character shares are medians and documents are weighted equally, so the references are robust to outliers.
    All texts with at least `min_words` words are used. Those with a null `lang` share one reference, and languages
    with fewer than `min_documents` such texts are omitted.

    Words and shares are exact. Long words are shuffled only as hash bucket totals, and a language's texts are
    scanned a second time only if one of its buckets has enough weight to contain a common word.
    """
    texts = docs.select("lang", text_or_empty("text").alias("text"))
    term, bucket = F.col("term"), F.col("bucket")
    is_share = term.contains(" ")
    # Words contain no spaces, so character shares can be encoded as "class permille" terms in the same aggregation.
    share_terms = F.transform(
        _normalize_histogram(_character_counts()),
        lambda share, char_class: F.concat_ws(
            " ", char_class, F.round(1000 * share).cast("int")
        ),
    )
    counts = materialize(
        _with_word_weights(texts, min_words)
        .select("lang", "weight", "words", share_terms.alias("shares"))
        .select("lang", "weight", F.explode(F.concat("words", "shares")).alias("term"))
        .withColumn("bucket", F.when(~is_share, _word_bucket(term, common_words)))
        .groupBy("lang", "bucket", F.when(bucket.isNull(), term).alias("term"))
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("count")),
        "language-counts",
    )
    character_shares = _compute_median_shares(counts.filter(is_share)).filter(
        F.col("n_documents") >= min_documents
    )
    word_counts = counts.filter(bucket.isNotNull() | ~is_share)
    candidates = word_counts.filter(bucket.isNull()).select("lang", "term", "weight")
    candidate_buckets = materialize(
        join_skewed(
            _find_candidate_buckets(word_counts, common_words),
            character_shares,
            ["lang"],
            "left_semi",
        ),
        "heavy-buckets",
    )
    if not candidate_buckets.isEmpty():
        candidates = candidates.unionByName(
            _count_words_in_buckets(candidate_buckets, texts, common_words, min_words)
        )
    word_shares = _common_word_shares(word_counts, candidates, common_words)
    return materialize(
        join_skewed(character_shares, word_shares, ["lang"]), "language-references"
    )


def assess_quality(
    docs: DataFrame, references: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `METRIC_COLUMNS`, `base_failed`, `kept` and both distances per row of `docs` (`doc_id`, `text`, `lang`).

    `base_failed` flags texts that are too short or too repetitive, including null and empty texts, whose metrics
    are 0. All others are kept unless a distance from the `references` (see `fit_language_references`) exceeds its
    threshold. Both distances are null below `min_words` or without a reference, and the word distance is also null
    for a null `lang`. A null distance never rejects a row. Texts are not truncated, duplicate rows are assessed
    separately, and other columns are ignored.
    """
    return _compute_quality_metrics(docs, F.struct("doc_id"), references, rules).select(
        "row.doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
    )


def drop_low_quality(
    docs: DataFrame, references: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of `docs` that pass `assess_quality`, preserving all columns."""
    return (
        _compute_quality_metrics(docs, F.struct("*"), references, rules)
        .filter("kept")
        .select("row.*")
    )


def jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between histograms with the same bins. Inputs need not sum to 1."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)))

    per_bin = F.zip_with(
        _normalize_histogram(counts),
        _normalize_histogram(reference),
        lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2,
    )
    return F.sqrt(F.abs(_array_sum(per_bin)))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _normalize_histogram(histogram: Column) -> Column:
    return bind_once(
        histogram,
        lambda bins: bind_once(
            _array_sum(bins), lambda n: F.transform(bins, lambda x: F.try_divide(x, n))
        ),
    )


def _compute_quality_metrics(
    docs: DataFrame, passthrough: Column, references: DataFrame, rules: QualityRules
) -> DataFrame:
    text = F.col("text")
    words = F.col("words")
    n_words = F.col("n_words")
    texts = docs.select(
        passthrough.alias("row"), "lang", text_or_empty("text").alias("text")
    )
    is_comparable = (F.size(words) >= max(rules.min_words, 1)) & F.col(
        "common_words"
    ).isNotNull()
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(text) - F.col("n_spaces"),
        "n_symbols": F.length(F.regexp_replace("rest", "[^#*$%&|<>]+", "")),
        "n_dup_lines": bind_once(
            non_blank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    word_distance = jensen_shannon_distance(_word_counts(), F.col("word_shares"))
    distances = {
        "character_distance": jensen_shannon_distance(
            _character_counts(), F.col("character_shares")
        ),
        "word_distance": F.when(F.col("lang").isNotNull(), word_distance),
    }
    metrics_df = with_non_inlined_columns(
        _with_text_features(join_skewed(texts, references, ["lang"], "left")),
        **{name: value.cast("long") for name, value in metrics.items()},
        **{name: F.when(is_comparable, value) for name, value in distances.items()},
    )

    def exceeds_threshold(distance_col: str, threshold: float, noise: float) -> Column:
        return F.coalesce(
            F.col(distance_col) ** 2
            > threshold**2 + F.try_divide(F.lit(noise), n_words),
            F.lit(False),
        )

    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    is_character_outlier = exceeds_threshold(
        "character_distance", rules.max_character_distance, rules.character_noise
    )
    is_word_outlier = exceeds_threshold(
        "word_distance", rules.max_word_distance, rules.word_noise
    )
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~(base_failed | is_character_outlier | is_word_outlier),
        }
    )


def _with_text_features(texts: DataFrame) -> DataFrame:
    """Add the intermediate columns shared by the metrics.

    These are `spaced` (whitespace replaced by spaces), `words`, `n_spaces` and `rest` (the text without a-z and spaces).
    """
    spaced = F.col("spaced")
    return with_non_inlined_columns(
        with_non_inlined_columns(
            texts, spaced=F.regexp_replace("text", r"[\t-\r]", " ")
        ),
        words=F.array_remove(F.split(spaced, " "), ""),
        n_spaces=F.octet_length(spaced) - F.octet_length(F.replace(spaced, F.lit(" "))),
        rest=F.regexp_replace(spaced, "[a-z ]+", ""),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Each trigram is packed into one integer, with its position in the fewest low bits needed and a hash in the high
    bits. Sorting makes equal trigrams adjacent, and neighbours with the same hash are compared by their words to
    rule out collisions.
    """

    def drop_first(values: Column, count: int) -> Column:
        return F.slice(values, count + 1, F.size(values))

    def hash_trigrams(hashes: Column) -> Column:
        combined = hashes
        for offset in (1, 2):
            combined = F.zip_with(
                combined,
                drop_first(hashes, offset),
                lambda a, b: F.shiftleft(a, 1).bitwiseXOR(b),
            )
        return F.slice(combined, 1, F.greatest(F.size(hashes) - 2, F.lit(0)))

    def find_repeated_starts(hashes: Column, position_bits: Column) -> Column:
        def unpack_start(key: Column) -> Column:
            return key.bitwiseAND(
                F.call_function("shiftleft", F.lit(1), position_bits) - 1
            ).cast("int")

        def get_starts_if_equal(a: Column, b: Column) -> Column:
            same_hash = (
                F.call_function("shiftright", a.bitwiseXOR(b), position_bits) == 0
            )
            same_words = F.slice(words, unpack_start(a) + 1, 3) == F.slice(
                words, unpack_start(b) + 1, 3
            )
            return F.when(
                same_hash & same_words, F.array(unpack_start(a), unpack_start(b))
            )

        packed_keys = F.transform(
            hashes,
            lambda h, pos: F.call_function("shiftleft", h, position_bits).bitwiseOR(
                pos
            ),
        )
        pairs = bind_once(
            F.sort_array(packed_keys),
            lambda sorted_keys: F.zip_with(
                sorted_keys, drop_first(sorted_keys, 1), get_starts_if_equal
            ),
        )
        return F.array_distinct(F.flatten(F.array_compact(pairs)))

    def count_covered_words(starts: Column) -> Column:
        second_positions = F.transform(starts, lambda pos: pos + 1)
        third_positions = F.transform(starts, lambda pos: pos + 2)
        return F.size(
            F.array_distinct(F.concat(starts, second_positions, third_positions))
        )

    trigram_hashes = bind_once(
        F.transform(words, lambda word: F.xxhash64(word)), hash_trigrams
    )
    return bind_once(
        bind_once(
            F.length(F.bin(F.size(words))),
            lambda position_bits: find_repeated_starts(trigram_hashes, position_bits),
        ),
        count_covered_words,
    )


def _character_counts() -> Column:
    """Return the counts of spaces, lowercase or caseless letters, uppercase letters, punctuation, digits and symbols.

    The classes are stripped from `rest` in sequence, so the slow Unicode patterns scan little text.
    """

    def get_remaining_lengths(remaining: Column, *patterns: str) -> Column:
        if not patterns:
            return F.array(F.length(remaining))
        next_lengths = bind_once(
            F.regexp_replace(remaining, patterns[0], ""),
            lambda stripped: get_remaining_lengths(stripped, *patterns[1:]),
        )
        return F.array_prepend(next_lengths, F.length(remaining))

    def build_histogram(lengths: Column) -> Column:
        capitals, punctuation, letters, digits = (
            lengths[step] - lengths[step + 1] for step in range(4)
        )
        ascii_lowercase = F.length("text") - F.col("n_spaces") - lengths[0]
        return F.array(
            "n_spaces",
            ascii_lowercase + letters,
            capitals,
            punctuation,
            digits,
            lengths[4],
        )

    return bind_once(
        get_remaining_lengths(
            F.col("rest"), _CAPITALS, _PUNCTUATION, _LETTERS, _DIGITS
        ),
        build_histogram,
    )


def _word_counts() -> Column:
    """Return case-sensitive counts of each of the row's `common_words`, then symbol-only tokens, then all other words."""
    common_words = F.col("common_words")
    pattern = F.concat(
        F.lit(" ("), F.array_join(common_words, "|"), F.lit(rf"|{_SYMBOL_TOKEN})(?!\S)")
    )

    def remove_word(acc: Column, word: Column) -> Column:
        remaining = F.array_remove(acc.rest, word)
        return F.struct(
            remaining.alias("rest"),
            F.array_append(acc.sizes, F.size(acc.rest)).alias("sizes"),
        )

    def sizes_to_counts(acc: Column) -> Column:
        sizes = F.array_append(acc.sizes, F.size(acc.rest))
        return F.zip_with(
            sizes,
            F.slice(sizes, 2, F.size(common_words)),
            lambda before, after: before - F.zeroifnull(after),
        )

    def build_histogram(matches: Column) -> Column:
        initial = F.struct(matches, F.array()).cast(
            "struct<rest: array<string>, sizes: array<int>>"
        )
        return F.array_append(
            F.aggregate(common_words, initial, remove_word, sizes_to_counts),
            F.size("words") - F.size(matches),
        )

    return bind_once(
        F.regexp_extract_all(F.concat(F.lit(" "), "spaced"), pattern), build_histogram
    )


def _compute_median_shares(counts: DataFrame) -> DataFrame:
    char_class, permille = (F.split("term", " ")[i].cast("int") for i in (0, 1))
    return (
        counts.groupBy("lang", char_class.alias("kind"))
        .agg(
            (F.percentile(permille, 0.5, F.col("count")) / 1000).alias("share"),
            F.sum("count").alias("n_documents"),
        )
        .groupBy("lang", "n_documents")
        .agg(
            F.sort_array(F.collect_list(F.struct("kind", "share"))).share.alias(
                "character_shares"
            )
        )
    )


def _with_word_weights(texts: DataFrame, min_words: int) -> DataFrame:
    """Return the texts long enough to be used in a reference, with their text features and per-word `weight`."""
    eligible_texts = _with_text_features(texts).filter(
        F.size("words") >= max(min_words, 1)
    )
    return eligible_texts.withColumn(
        "weight", F.ceil(_DOCUMENT_WEIGHT / F.size("words"))
    )


def _is_symbol_token(word: Column) -> Column:
    return word.rlike(rf"\A{_SYMBOL_TOKEN}\z")


def _word_bucket(word: Column, common_words: int) -> Column:
    """Return a long word's hash bucket, or null for short words and symbol-only tokens, which are counted individually."""
    n_buckets = _BUCKETS_PER_COMMON_WORD * max(common_words, 1)
    return F.when(
        (F.length(word) > _SHORT_WORD_CHARS) & ~_is_symbol_token(word),
        F.pmod(F.hash(word), F.lit(n_buckets)),
    )


def _get_top_words(counts: DataFrame, common_words: int) -> DataFrame:
    letters_only = counts.filter(F.col("term").rlike(rf"\A{_LETTERS}\z"))
    return top_per_key(
        letters_only, ["lang"], [F.desc("weight"), "term"], common_words, "rank"
    )


def _find_candidate_buckets(counts: DataFrame, common_words: int) -> DataFrame:
    """Return the `buckets` that may contain a common word, for each language that has any.

    A bucket's weight is an upper bound for each word in it, so the bucket is pruned if `common_words` short words
    each have a higher weight.
    """
    cutoff_words = _get_top_words(counts, common_words).filter(
        F.col("rank") == common_words
    )
    cutoffs = cutoff_words.select("lang", F.col("weight").alias("cutoff"))
    return (
        join_skewed(
            counts.filter(F.col("bucket").isNotNull()), cutoffs, ["lang"], "left"
        )
        .filter(F.col("weight") >= F.zeroifnull("cutoff"))
        .groupBy("lang")
        .agg(F.collect_list("bucket").alias("buckets"))
    )


def _count_words_in_buckets(
    candidate_buckets: DataFrame, texts: DataFrame, common_words: int, min_words: int
) -> DataFrame:
    """Return the total weight of each word in `candidate_buckets`."""
    return (
        _with_word_weights(join_skewed(texts, candidate_buckets, ["lang"]), min_words)
        .select("lang", "buckets", "weight", F.explode("words").alias("term"))
        .filter(F.array_contains("buckets", _word_bucket(F.col("term"), common_words)))
        .groupBy("lang", "term")
        .agg(F.sum("weight").alias("weight"))
    )


def _common_word_shares(
    counts: DataFrame, candidates: DataFrame, common_words: int
) -> DataFrame:
    term = F.col("term")
    total = F.col("total")
    top = F.col("top")
    totals = counts.groupBy("lang").agg(
        F.sum("weight").alias("total"),
        F.sum(F.when(_is_symbol_token(term), F.col("weight")).otherwise(0)).alias(
            "bare"
        ),
    )
    sorted_by_rank = F.sort_array(F.collect_list(F.struct("rank", term, "weight")))
    top_words = (
        _get_top_words(candidates, common_words)
        .groupBy("lang")
        .agg(sorted_by_rank.alias("top"), F.sum("weight").alias("common"))
    )
    weights = F.concat(
        top.weight, F.array("bare", total - F.col("common") - F.col("bare"))
    )
    return join_skewed(top_words, totals, ["lang"]).select(
        "lang",
        top.term.alias("common_words"),
        _normalize_histogram(weights).alias("word_shares"),
    )
