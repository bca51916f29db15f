"""Test site rules, word segmentation and URL classification. All URLs are synthetic."""

import math
import re
from itertools import combinations, pairwise
from random import Random

import pytest

from tests.llm.texts import bag, make_df, stored
from tillbook.llm.segmentation import segment
from tillbook.llm.urls import SEED_WORDS, SITE_RULES, classify_urls, url_verdicts

WORD_COUNTS_SCHEMA = "word string, count long"


def enumerate_splits(name):
    positions = range(1, len(name))
    for n_cuts in range(len(name)):
        for cuts in combinations(positions, n_cuts):
            yield [name[a:b] for a, b in pairwise([0, *cuts, len(name)])]


def test_segment_returns_maximum_likelihood_split(spark):
    rng = Random(0)
    counts = {
        "".join(rng.choices("abc", k=k % 4 + 1)): rng.randint(1, 99) for k in range(30)
    }
    names = {"".join(rng.choices("abcd", k=rng.randint(1, 9))) for _ in range(150)}

    def log_likelihood(words):
        total = sum(counts.values())
        return sum(
            math.log(counts.get(word, 0.1 ** (len(word) + 1)) / total) for word in words
        )

    names_df = make_df(
        spark, [(name,) for name in [*names, *names, None, ""]], "name string"
    )
    actual = segment(
        names_df, make_df(spark, counts.items(), WORD_COUNTS_SCHEMA)
    ).collect()
    assert sorted(name for name, _ in actual) == sorted(names)
    for name, words in actual:
        assert "".join(words) == name
        assert log_likelihood(words) == pytest.approx(
            max(map(log_likelihood, enumerate_splits(name)))
        )


def test_site_rules_handle_edge_case_urls(spark):
    long_name = "ab" * 50_000
    cases = [
        ("http://a.net/x", "a.net", "/x", "net/", "block"),
        ("http://a.net/x", "a.net", "/x", "net/", "block"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        (
            "HTTP://W.Example.NET/en/A?x=/b#c",
            "w.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        (
            "x://example.com/de/#://net/",
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        ("http://casino.org/fr/\n", "casino.org", "/fr/\n", "org/fr/", "allow"),
        ("http://É.info?/fr/", "É.info", "", None, "allow"),
        (f"http://{long_name}/{long_name}", long_name, f"/{long_name}", None, "allow"),
        *[(url, "", "", None, "allow") for url in (None, "", "a.net/", "://")],
    ]
    pages = make_df(
        spark, [case[:1] for case in cases], "url string", "HOST", "part", "weight"
    )
    classified_df = classify_urls(
        pages, make_df(spark, [], WORD_COUNTS_SCHEMA), SITE_RULES
    )
    actual = classified_df.select(
        "url", "host", "path", "rule", "verdict", "part"
    ).collect()
    assert bag(actual) == bag((*case, "extra") for case in cases)


def test_classifies_unseen_hosts_by_url_words(spark):
    spam_words = "lucky slots bonus spin cash".split()
    benign_words = "city library garden news school".split()
    train_urls = [
        (f"http://{first}{second}.example/{third}{first}", words is spam_words)
        for words in (spam_words, benign_words)
        for first, second, third in combinations(words, 3)
    ]
    unseen = [
        ("http://cashspinlucky.example/", True),
        ("http://newsgardencity.example/", False),
    ]
    unseen += [
        ("http://qqq.example/bonusslots", True),
        ("http://qqq.example/schoolnews", False),
    ]
    classified_df = classify_urls(
        make_df(spark, unseen, "url string, blocked boolean"),
        make_df(
            spark,
            [(word, 10) for word in spam_words + benign_words],
            WORD_COUNTS_SCHEMA,
        ),
        labelled=make_df(
            spark, [*train_urls, (None, None)], "url string, blocked boolean"
        ),
    )
    rows_by_url = {row.url: row for row in classified_df.collect()}
    assert all((row.verdict == "block") == row.blocked for row in rows_by_url.values())

    def compute_weight(word):
        count = sum(url.count(word) for url, _ in train_urls)
        return math.log((count / 51 + 1 / 102) * 102)

    log_odds = rows_by_url["http://qqq.example/bonusslots"].block_odds
    assert log_odds == pytest.approx(compute_weight("bonus") + compute_weight("slots"))


def test_empty_input_returns_no_verdicts(spark):
    assert (
        classify_urls(
            make_df(spark, [], "url string"), make_df(spark, [], WORD_COUNTS_SCHEMA)
        ).collect()
        == []
    )


def test_classifier_blocks_exactly_the_spam_hosts_in_sample_dataset(spark, sample_dir):
    verdicts = url_verdicts(spark, sample_dir).collect()
    assert sorted(row[:1] for row in verdicts) == sorted(
        stored(sample_dir, "pages", "page_id")
    )
    unmatched_rows = [row for row in verdicts if row.rule is None]
    is_spam = [
        not set(re.split("[.-]", row.host)).isdisjoint(SEED_WORDS)
        for row in unmatched_rows
    ]
    assert (
        any(is_spam) and [row.verdict == "block" for row in unmatched_rows] == is_spam
    )
