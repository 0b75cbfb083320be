"""Tests for URL rules against SQL, and language models against plain Python and held-out URLs. URLs are synthetic."""

from collections import Counter
from math import log
from random import Random

import pytest

from tests.llm.support import (
    assert_columns_match_sql,
    assert_native_plan,
    table,
    write_table,
)
from tests.support import assert_same_rows
from ticketloom.llm.queries import url_verdicts
from ticketloom.llm.statements import URL_RULES_SQL
from ticketloom.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    filter_urls,
    fit_url_model,
    score_urls,
)

LABELLED_SCHEMA = "url string, verdict string"
WORDS_BY_VERDICT = {
    ALLOW: "news library science museum garden school history",
    BLOCK: "casino bonus jackpot pills cheap winner slots",
}


def generate_labelled_urls(rng, count):
    for verdict in rng.choices([ALLOW, BLOCK], k=count):
        first, second, third = rng.sample(WORDS_BY_VERDICT[verdict].split(), 3)
        yield f"https://{first}-{second}.example/{third}/{rng.randrange(999)}", verdict


def test_sample_crawl_verdicts_follow_rules_and_block_spam_hosts(spark, sample_data):
    result = url_verdicts(spark, sample_data)
    assert_native_plan(result)
    assert_columns_match_sql(result, sample_data, "pages", URL_RULES_SQL)
    rows = result.collect()
    assert all(
        row.verdict == (ALLOW if row.rule in ("com/", "www.example.com/en/") else BLOCK)
        for row in rows
        if row.rule
    )
    unmatched_counts = Counter(row.verdict for row in rows if not row.rule)
    assert 0 < unmatched_counts[BLOCK] < unmatched_counts[ALLOW] / 3


@pytest.mark.parametrize("empty", [False, True])
def test_edge_case_url_parsing_matches_sql(spark, tmp_path, empty):
    urls = [
        None,
        "",
        "no scheme.com/",
        "x://",
        "http://a.com",
        "http://a.com?q=/en/",
        "HTTP://WWW.Example.COM/en/#x",
    ]
    urls += [
        "http://notexample.com/en/",
        "http://a.example.com/EN/",
        "http://É🙂.net/fr/\n?u=http://b.com/",
    ]
    urls.append("http://a.org/" + "xy" * 50_000)
    data_dir = write_table(
        tmp_path,
        "pages",
        [] if empty else ((n, url, None) for n, url in enumerate(urls)),
    )
    result = url_verdicts(spark, data_dir)
    assert_columns_match_sql(
        result.filter("verdict IN ('allow', 'block')"), data_dir, "pages", URL_RULES_SQL
    )


def test_rule_tie_break_prefers_longer_host_then_block(spark):
    rules = [
        Rule(ALLOW, "b.org"),
        Rule(BLOCK, "org", "/xy"),
        Rule(BLOCK, "c.org"),
        Rule(ALLOW, "c.org"),
    ]
    pages = table(
        spark,
        [("http://b.org/xy", "own"), ("http://c.org/", "own")],
        "url string, host string",
    )
    assert_same_rows(
        apply_rules(pages, rules).select("host", "verdict"),
        [("b.org", ALLOW), ("c.org", BLOCK)],
    )


def test_scores_are_witten_bell_log_ratios_per_character(spark):
    examples = {ALLOW: ["abab", "abc", "b🙂"], BLOCK: ["cab", "ccc"]}

    def log_likelihood(url, verdict):
        def extract_trigrams(text):
            return [f"^^{text}$"[i : i + 3] for i in range(len(text) + 1)]

        counts = Counter(
            trigram[start:]
            for text in examples[verdict]
            for trigram in extract_trigrams(text)
            for start in range(3)
        )
        total = 0.0
        for trigram in extract_trigrams(url):
            probability = 1 / 256
            for suffix in (trigram[2:], trigram[1:], trigram):
                if successor_counts := [
                    count
                    for ngram, count in counts.items()
                    if ngram[:-1] == suffix[:-1]
                ]:
                    probability = (
                        counts[suffix] + len(successor_counts) * probability
                    ) / (sum(successor_counts) + len(successor_counts))
            total += log(probability)
        return total / (len(url) + 1)

    labelled_df = table(
        spark,
        [(url, verdict) for verdict in examples for url in examples[verdict] * 2],
        LABELLED_SCHEMA,
    )
    model = fit_url_model(labelled_df, order=2, min_context_count=1, folds=10**9)
    urls = ["abab", "cca", "z🙂z", ""]
    scores = {
        row.url: row.score
        for row in score_urls(table(spark, zip(urls), "url string"), model).collect()
    }
    assert scores == pytest.approx(
        {url: log_likelihood(url, BLOCK) - log_likelihood(url, ALLOW) for url in urls}
    )


def test_model_classifies_held_out_urls_and_rules_take_precedence(spark):
    urls = list(dict(generate_labelled_urls(Random(0), 700)).items())
    model = fit_url_model(table(spark, urls[:400], LABELLED_SCHEMA))
    held_out_df = table(spark, urls[400:] * 2, "url string, truth string")
    rows = filter_urls(
        held_out_df, [Rule(ALLOW, "example", "/casino/")], model
    ).collect()
    assert len(rows) == 2 * len(urls[400:])
    assert all(row.verdict == (ALLOW if row.rule else row.truth) for row in rows)
    assert all((row.block_probability > 0.9) == (row.truth == BLOCK) for row in rows)
