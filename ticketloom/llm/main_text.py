"""Extract the main text of web pages by maximum subsequence segmentation.

A naive Bayes model trained on labelled pages estimates the probability p that each token is content. A word scores
p, and a tag is penalized in proportion to 1 - p. A single linear scan then finds the contiguous span with the
highest total score (Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence
Segmentation", 2009).
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache, partial
from math import exp, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.llm.frames import bounded_sample, text_or_empty
from ticketloom.llm.markup import BLOCK_TAGS, join_text_blocks
from ticketloom.llm.page_tokens import FEATURES, tokenize_page
from ticketloom.llm.tasks import map_partitions, get_column_type

Weights = Mapping[tuple[str, str, str], float]

# Tags that typically appear in body text.
_PROSE_TAGS = "b blockquote br code em h1 h2 h3 h4 i p pre strong sub sup".split()
_FEATURE_PRIORS = {
    **{("name", name): 0.0 for name in (*sorted(BLOCK_TAGS), "a", "img", "span")},
    **{("name", name): 1.0 for name in _PROSE_TAGS},
    ("link", "yes"): -1.0,
    ("link", "no"): 0.0,
    ("mark", "yes"): 6.0,
    ("mark", "no"): -4.0,
    ("mark", "none"): 0.0,
    ("dense", "yes"): 3.0,
    ("dense", "no"): -3.0,
}
# Prior log odds that a token is content, keyed by (token kind, feature, value).
PRIOR_WEIGHTS: Weights = {
    (kind, *key): log_odds
    for kind in ("tag", "word")
    for key, log_odds in _FEATURE_PRIORS.items()
}
# Smoothing weight of the prior, as a fraction of the tokens. Prevents overfitting to a crawl with few layouts.
_PRIOR_SHARE = 0.3
# A page has no main text if its best span scores below this. A word with content probability 1 scores 1.
_MIN_SCORE = 0.5


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Return the `html` of pages with exactly one `article` element, using that element as the `content` label."""
    html = F.col("html")
    return pages.filter(F.regexp_count(html, F.lit(r"(?i)<article[\s>]")) == 1).select(
        html,
        F.regexp_extract(html, r"(?is)<article[\s>].*?</article>", 0).alias("content"),
    )


def fit_token_weights(labelled_pages: DataFrame, max_pages: int = 2000) -> Weights:
    """Fit token weights on up to `max_pages` distinct rows of `html` and `content`, its main-text substring.

    Rows whose content is null, empty or not found in the page are skipped. With no usable rows, the weights equal
    the prior.
    """
    sample = bounded_sample(
        labelled_pages.select(text_or_empty("html").alias("html"), "content"), max_pages
    )
    counts = (
        map_partitions(
            sample,
            _count_features,
            "kind string, feature string, value string, is_content boolean, n long",
        )
        .groupBy("kind", "feature", "value", "is_content")
        .sum("n")
        .collect()
    )
    totals: Counter[tuple] = Counter()
    for kind, feature, _, is_content, n in counts:
        totals[kind, feature, is_content] += n
    frequencies = {
        (*key, is_content): n / totals[*key[:2], is_content]
        for *key, is_content, n in counts
        if n
    }

    def likelihood(key: tuple, is_content: bool) -> float:
        prior = _sigmoid(PRIOR_WEIGHTS[key] if is_content else -PRIOR_WEIGHTS[key])
        return frequencies.get((*key, is_content), 0.0) + _PRIOR_SHARE * prior

    return {
        key: log(likelihood(key, True) / likelihood(key, False))
        for key in PRIOR_WEIGHTS
    }


def extract_main_text(
    pages: DataFrame, weights: Weights = PRIOR_WEIGHTS, tag_cost: float = 3.25
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` for each row of `pages` (`page_id`, `url`, `html`).

    The text has one block per line. `tag_cost` is the penalty, in words, for a tag with content probability 0.
    Ties go to the first span. Null, empty and boilerplate-only pages produce an empty string. Pages are processed
    in full regardless of length or nesting depth, duplicate rows are preserved, and other columns are ignored.
    """
    schema = f"page_id {get_column_type(pages, 'page_id')}, url string, text string"
    extract = partial(_extract_page_texts, dict(weights), tag_cost)
    return map_partitions(
        pages.select("page_id", "url", text_or_empty("html")), extract, schema
    )


def find_max_subarray(scores: Iterable[float]) -> tuple[float, int, int]:
    """Return the sum, start and exclusive end of the maximum subarray of `scores`, using Kadane's algorithm."""
    best, start, running_sum = (0.0, 0, 0), 0, 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best[0]:
            best = (running_sum, start, index + 1)
    return best


def _sigmoid(log_odds: float) -> float:
    return 1 / (1 + exp(-log_odds))


def _iter_feature_keys(features: tuple[str, ...]) -> Iterator[tuple[str, str, str]]:
    return (
        (features[0], name, value)
        for name, value in zip(FEATURES, features[1:], strict=True)
    )


def _count_features(pages: Iterator[tuple]) -> Iterator[tuple]:
    """Count each page's token features with and without hints, so the weights also fit pages that have no hints."""
    counts: Counter[tuple] = Counter()
    for page, content in pages:
        if not content or (start := page.find(content)) < 0:
            continue
        for token in (*tokenize_page(page), *tokenize_page(page, read_hints=False)):
            for key in _iter_feature_keys(token.features):
                if key in PRIOR_WEIGHTS:
                    counts[
                        *key, start <= token.offset < start + len(content)
                    ] += token.size
    return ((*key, n) for key, n in counts.items())


def _extract_page_texts(
    weights: Weights, tag_cost: float, pages: Iterator[tuple]
) -> Iterator[tuple]:
    @lru_cache(maxsize=4096)
    def score_token(features: tuple[str, ...]) -> float:
        content_prob = _sigmoid(
            sum(weights.get(key, 0.0) for key in _iter_feature_keys(features))
        )
        return content_prob if features[0] == "word" else tag_cost * (content_prob - 1)

    for page_id, url, page in pages:
        tokens = tokenize_page(page)
        score, start, end = find_max_subarray(
            token.size * score_token(token.features) for token in tokens
        )
        blocks: list[list[str]] = [[]]
        for token in tokens[start:end] if score >= _MIN_SCORE else ():
            if token.text is None:
                blocks.append([])
            else:
                blocks[-1].append(token.text)
        yield page_id, url, join_text_blocks(["".join(block) for block in blocks])
