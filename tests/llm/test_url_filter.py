"""Tests for URL rules and character-level Markov models. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest
import xxhash

from tests.llm.corpus import table, with_conflicting_columns
from tickloom.llm.jobs import URL_RULES
from tickloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    MarkovSettings,
    Rule,
    filter_allowed_pages,
    classify_urls,
)

PAGE_SCHEMA = "page_id long, url string"


def log_likelihood(training_urls, url):
    """Return the URL's mean log-likelihood per character using Witten-Bell interpolation.

    Only contexts of up to four characters that occur at least three times are used.
    """
    counts_by_context = defaultdict(Counter)
    for text in (f"^^^^{training_url}$" for training_url in training_urls):
        for position in range(4, len(text)):
            for order in range(5):
                counts_by_context[text[position - order : position]][
                    text[position]
                ] += 1
    text, total = f"^^^^{url}$", 0
    for position in range(4, len(text)):
        probability = 1 / 256
        for order in range(5):
            counts = counts_by_context[text[position - order : position]]
            if counts.total() >= 3:
                probability = (counts[text[position]] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        total += math.log(probability)
    return total / (len(url) + 1)


def is_held_out(url):
    return ((xxhash.xxh64_intdigest(url.encode(), 42) + 2**63) % 2**64 - 2**63) % 5 == 0


def test_longest_matching_rule_applies_and_malformed_urls_are_classified(spark):
    cases = [
        (
            "https://Blog.EXAMPLE.org/es/1?q=/x#y",
            "blog.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        ("ftp://org/", "org", "/", "org/", ALLOW),
        ("http://a.com/de/x://b.org/", "a.com", "/de/x://b.org/", "com/de/", BLOCK),
        ("http://É.com/fr/\n\U0001f600", "É.com", "/fr/\n\U0001f600", "com/fr/", ALLOW),
        ("http://a.org?x=/", "a.org", "", None, None),
        ("http://a.org:80/", "a.org:80", "/", None, None),
        ("http://a.net/" + "x" * 100_000, "a.net", "/" + "x" * 100_000, None, None),
        *((url, "", "", None, None) for url in ("example.org/es/", "://", "", None)),
    ]
    rows = [
        *((i, case[0]) for i, case in enumerate(cases)),
        (0, cases[0][0]),
        (None, cases[0][0]),
    ]
    classified = classify_urls(
        with_conflicting_columns(
            table(spark, rows, PAGE_SCHEMA), "host", "row", "rule", "score"
        ),
        URL_RULES,
    ).collect()
    assert Counter(row.page_id for row in classified) == Counter(i for i, _ in rows)
    for row in classified:
        _, host, path, rule, rule_verdict = cases[row.page_id or 0]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (
            rule_verdict or (ALLOW if row.allow_chance >= 0.5 else BLOCK)
        )


@pytest.mark.parametrize("broadcast_grams", [30, 100_000])
def test_unmatched_urls_are_classified_by_likelihood_ratio(spark, broadcast_grams):
    rng = random.Random(1)
    topics = {
        ALLOW: ["library", "science", "history"],
        BLOCK: ["casino", "free-bets", "jackpot"],
    }

    def make_urls(label, domain, count):
        names = rng.choices(topics[label], k=count)
        return [
            f"http://{name}{rng.randrange(99)}.{domain}/{rng.randrange(999)}"
            for name in names
        ]

    matched = {ALLOW: make_urls(ALLOW, "org", 150), BLOCK: make_urls(BLOCK, "biz", 60)}
    unmatched = [
        (url, label) for label in topics for url in make_urls(label, "net", 10)
    ]
    pages = table(
        spark,
        enumerate([*(url for url, _ in unmatched), *matched[ALLOW], *matched[BLOCK]]),
        PAGE_SCHEMA,
    )
    rules = [Rule(ALLOW, "org", "/"), Rule(BLOCK, "biz", "/")]
    classified = (
        classify_urls(pages, rules, MarkovSettings(broadcast_grams=broadcast_grams))
        .orderBy("page_id")
        .collect()
    )

    training = {
        label: [url for url in urls if not is_held_out(url)]
        for label, urls in matched.items()
    }
    for row, (url, label) in zip(classified, unmatched):
        assert row.score == pytest.approx(
            log_likelihood(training[ALLOW], url) - log_likelihood(training[BLOCK], url)
        )
        assert (row.rule, row.verdict) == (None, label)


def test_only_rules_apply_when_training_data_has_one_class(spark):
    pages = table(
        spark, [(1, "http://a.com/de/"), (2, "http://a.com/da/")], PAGE_SCHEMA
    )
    assert [
        row.page_id for row in filter_allowed_pages(pages, URL_RULES).collect()
    ] == [2]
    assert classify_urls(table(spark, [], PAGE_SCHEMA), []).collect() == []
