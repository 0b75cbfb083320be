"""Rule-based URL filtering, falling back to the likelihood ratio of two character-level language models.

One Markov model is trained on allowed URLs and one on blocked URLs. Both use Witten-Bell (1991) interpolation across
context lengths and prune rare contexts, so the effective order depends on the training data. The models are stored
as DataFrames. Training and scoring are Spark SQL joins and aggregations over distinct URLs and distinct n-grams.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.llm.frames import (
    literal_array,
    lower_ascii,
    text_or_empty,
    with_non_inlined_columns,
)
from ticketloom.operators.joins import join_skewed
from ticketloom.workspace import materialize

ALLOW, BLOCK = VERDICTS = ("allow", "block")

# Hostname keywords that indicate gambling, pills, adult content, tracking or spam.
JUNK_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_START, _END = "\x02", "\x03"
_UNSEEN_PROBABILITY = 1 / 256
# Keeps the calibration finite when all held-out URLs in a class have the same score.
_MIN_VARIANCE = 1e-4


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Per-verdict n-gram and context counts, with a linear calibration from score to log odds of `block`."""

    grams: DataFrame
    contexts: DataFrame
    order: int
    slope: float = 0.0
    intercept: float = 0.0


def apply_rules(pages_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add each URL's `host` and `path`, plus the longest matching `rule` and its `verdict` (null if none matches).

    A null URL, or one without `://`, has an empty host and path. Rules of equal length are ranked by longer host,
    then block before allow. Existing columns with any of the four output names are replaced.
    """
    if any(rule.verdict not in VERDICTS for rule in rules):
        raise ValueError(f"A rule's verdict is one of {VERDICTS}.")
    ranked_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    rules_array = literal_array(
        (rule._asdict() for rule in ranked_rules),
        "verdict string, host string, path string",
    )
    host, path = (
        F.regexp_extract(text_or_empty("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )

    def matches_rule(rule: Column) -> Column:
        dot = F.lit(".")
        return F.concat(dot, "host").endswith(
            F.concat(dot, F.lower(rule.host))
        ) & F.col("path").startswith(rule.path)

    best_rule = F.get(F.filter(rules_array, matches_rule), 0)
    parsed_df = with_non_inlined_columns(
        pages_df.drop("host", "path"), host=lower_ascii(host), path=path
    )
    return parsed_df.withColumns(
        {"rule": F.concat(best_rule.host, best_rule.path), "verdict": best_rule.verdict}
    )


def generate_weak_labels(
    pages_df: DataFrame, rules: Sequence[Rule], junk_words: Sequence[str] = JUNK_WORDS
) -> DataFrame:
    """Assign each `url` a heuristic `verdict` to use as a training label for unlabelled crawls.

    A URL is labelled `block` if a rule blocks it or its host contains one of the `junk_words`, and `allow` otherwise.
    """
    is_junk = F.arrays_overlap(
        F.split("host", "[^a-z]+"), F.lit(list(junk_words)).cast("array<string>")
    )
    verdict = F.when(is_junk | (F.col("verdict") == BLOCK), BLOCK).otherwise(ALLOW)
    return apply_rules(pages_df.select("url"), rules).select(
        "url", verdict.alias("verdict")
    )


def fit_url_model(
    labelled_df: DataFrame,
    *,
    order: int = 6,
    min_context_count: int = 2,
    folds: int = 5,
) -> UrlModel:
    """Fit a model on the distinct (`url`, `verdict`) pairs, ignoring rows whose verdict is not in `VERDICTS`.

    Contexts have up to `order` characters. One in `folds` URLs is held out of training to calibrate the scores,
    assuming normally distributed scores per class with a shared variance and equal priors. If the held-out set is
    missing a class, or blocked URLs score no higher than allowed ones on average, every URL gets probability 0.5.
    """
    examples_df = materialize(
        labelled_df.filter(F.col("verdict").isin(*VERDICTS))
        .select(_normalize_url().alias("spelling"), "verdict")
        .distinct(),
        "url-examples",
    )
    is_held_out = F.pmod(F.xxhash64("spelling"), F.lit(folds)) == 0
    ngrams_df = materialize(
        examples_df.filter(~is_held_out)
        .select("verdict", F.explode(_longest_ngrams(order)).alias("longest"))
        .groupBy("longest")
        .agg(
            *(
                F.count_if(F.col("verdict") == verdict).alias(verdict)
                for verdict in VERDICTS
            )
        )
        .withColumn("gram", F.explode(_ngram_suffixes(order)))
        .groupBy("gram")
        .agg(*(F.sum(verdict).alias(verdict) for verdict in VERDICTS)),
        "url-grams",
    )
    contexts_df = materialize(
        ngrams_df.groupBy(_ngram_context().alias("context"))
        .agg(
            *(F.sum(verdict).alias(f"{verdict}_total") for verdict in VERDICTS),
            *(
                F.count_if(F.col(verdict) > 0).alias(f"{verdict}_kinds")
                for verdict in VERDICTS
            ),
        )
        .filter(F.col("allow_total") + F.col("block_total") >= min_context_count),
        "url-contexts",
    )
    held_out_df = examples_df.filter(is_held_out)
    scored_df = held_out_df.join(
        _scores(held_out_df, UrlModel(ngrams_df, contexts_df, order)),
        F.xxhash64("spelling") == F.col("key"),
    )
    return UrlModel(ngrams_df, contexts_df, order, *_fit_calibration(scored_df))


def score_urls(pages_df: DataFrame, model: UrlModel) -> DataFrame:
    """Add each URL's `score` and calibrated `block_probability`, replacing existing columns with those names.

    The score is the per-character log-likelihood ratio of the block model to the allow model. URLs are never
    truncated, a null URL is scored as an empty string, and duplicate rows are preserved.
    """
    normalized_df = pages_df.drop("score", "block_probability").select(
        F.struct("*").alias("row"), _normalize_url().alias("spelling")
    )
    log_odds = model.slope * F.col("score") + model.intercept
    return join_skewed(
        normalized_df.select("row", F.xxhash64("spelling").alias("key")),
        _scores(normalized_df, model),
        ["key"],
    ).select("row.*", "score", (1 / (1 + F.exp(-log_odds))).alias("block_probability"))


def filter_urls(
    pages_df: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel,
    *,
    block_above: float = 0.5,
) -> DataFrame:
    """Add the columns from `apply_rules` and `score_urls`, and assign a `verdict` to every row of `pages_df`.

    A matching rule takes precedence. Otherwise a URL is blocked only if its probability is strictly greater than
    `block_above`. Empty input returns an empty result.
    """
    model_verdict = F.when(F.col("block_probability") > block_above, BLOCK).otherwise(
        ALLOW
    )
    return apply_rules(score_urls(pages_df, model), rules).withColumn(
        "verdict", F.coalesce("verdict", model_verdict)
    )


def _normalize_url() -> Column:
    """Normalize the URL for the models by lowercasing it and replacing every digit with 0."""
    return F.regexp_replace(F.lower(text_or_empty("url")), "[1-9]", "0")


def _longest_ngrams(order: int) -> Column:
    """Extract all character n-grams of length `order + 1` from `spelling`, padded with start and end markers."""
    padded = F.concat(F.lit(_START * order), "spelling", F.lit(_END))
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."))


def _ngram_suffixes(order: int) -> Column:
    return F.array(
        *(F.right("longest", F.lit(length + 1)) for length in range(order + 1))
    )


def _ngram_context() -> Column:
    return F.left("gram", F.length("gram") - 1)


def _scores(urls_df: DataFrame, model: UrlModel) -> DataFrame:
    """Compute the `score` of each distinct normalized URL (`spelling`), with its hash as the join `key`."""
    occurrences_df = (
        urls_df.select("spelling")
        .distinct()
        .select(
            F.xxhash64("spelling").alias("key"),
            F.explode(_longest_ngrams(model.order)).alias("longest"),
        )
    )
    suffixes_df = (
        occurrences_df.select("longest")
        .distinct()
        .select(
            "longest", F.posexplode(_ngram_suffixes(model.order)).alias("level", "gram")
        )
        .withColumn("context", _ngram_context())
    )
    counts_df = join_skewed(
        join_skewed(suffixes_df, model.grams, ["gram"], "left"),
        model.contexts,
        ["context"],
        "left",
    )
    level_counts = F.struct(
        "level",
        *(
            f"{verdict}{suffix}"
            for verdict in VERDICTS
            for suffix in ("", "_total", "_kinds")
        ),
    )

    def log_probability(verdict: str) -> Column:
        def interpolate(lower_order_prob: Column, level: Column) -> Column:
            count = F.zeroifnull(level[verdict])
            total = level[f"{verdict}_total"]
            n_distinct = level[f"{verdict}_kinds"]
            return F.when(
                total > 0,
                (count + n_distinct * lower_order_prob) / (total + n_distinct),
            ).otherwise(lower_order_prob)

        return F.log(F.aggregate("levels", F.lit(_UNSEEN_PROBABILITY), interpolate))

    # Decimal addition is order-independent, so a URL's score does not depend on partitioning.
    ratios_df = (
        counts_df.groupBy("longest")
        .agg(F.sort_array(F.collect_list(level_counts)).alias("levels"))
        .select(
            "longest",
            (log_probability(BLOCK) - log_probability(ALLOW))
            .cast("decimal(12, 8)")
            .alias("ratio"),
        )
    )
    return (
        join_skewed(occurrences_df, materialize(ratios_df, "url-ratios"), ["longest"])
        .groupBy("key")
        .agg(F.avg("ratio").cast("double").alias("score"))
    )


def _fit_calibration(scored_df: DataFrame) -> tuple[float, float]:
    class_scores = [
        F.when(F.col("verdict") == verdict, F.col("score")) for verdict in VERDICTS
    ]
    allow_mean, block_mean, *variances = scored_df.agg(
        *map(F.avg, class_scores), *map(F.var_pop, class_scores)
    ).first()
    if allow_mean is None or block_mean is None or block_mean <= allow_mean:
        return 0.0, 0.0
    slope = (block_mean - allow_mean) / max(sum(variances) / 2, _MIN_VARIANCE)
    return round(slope, 6), round(-slope * (block_mean + allow_mean) / 2, 6)
