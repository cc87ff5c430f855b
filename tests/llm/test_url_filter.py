"""Tests for URL rules and the boosted tree classifier. All URLs are synthetic."""

import math
import random

import pytest

from stockwire.llm.queries import URL_RULES, url_verdicts
from stockwire.llm.url_filter import (
    UrlClassifier,
    classify_urls,
    lexical_features,
    generate_weak_labels,
)
from stockwire.llm.urls import ALLOW, BLOCK, UrlRule
from tests.llm.corpus import collect_by_id, run_reference_sql, table
from tests.support import assert_same_rows, collect_sorted

PAGES = "page_id long, url string"
LABELLED = "url string, blocked boolean"


def labelled_urls(seed: int) -> list[tuple[str, bool]]:
    """Generate URLs, labelled blocked for a bad TLD, many query parameters or a digit-heavy host."""
    rng, urls = random.Random(seed), []
    for kind in rng.choices(range(6), k=600):
        domain = "".join(rng.choices("0123456789x" if kind == 0 else "aeiklmnst", k=9))
        tld = "invalid" if kind == 1 else "example"
        query = "&".join("k=v" for _ in range(5 if kind == 2 else rng.randrange(3)))
        urls.append(
            (f"https://{domain}.{tld}{'/dir' * rng.randrange(5)}?{query}", kind < 3)
        )
    return urls


@pytest.fixture(scope="module")
def classifier(spark):
    edge_cases = [(None, True), ("", None), ("x", False), ("x", True)]
    return UrlClassifier.train(
        table(spark, labelled_urls(1) + edge_cases, LABELLED), trees=4
    )


def test_sample_rule_verdicts_match_reference_sql(spark, sample):
    verdicts = url_verdicts(spark, sample)
    rule_verdicts = verdicts.selectExpr(
        *verdicts.columns[:4], "nvl2(rule, verdict, NULL) AS verdict"
    )
    assert_same_rows(rule_verdicts, run_reference_sql("url_rule_verdicts", sample))
    assert set(collect_sorted(verdicts.where("rule IS NULL"), "verdict")) == {
        (ALLOW,),
        (BLOCK,),
    }


def test_unseen_hosts_are_classified_by_lexical_features(spark, classifier):
    scored = classifier.score(table(spark, labelled_urls(2), LABELLED))
    assert scored.where("blocked = (block_score > 0.5)").count() > 0.98 * 600


def test_lexical_features(spark):
    url = "a://b-1.c/d/e/?f=2&g#h"
    features = (
        table(spark, [(1, url)], PAGES).select("url").withColumns(lexical_features())
    )
    entropy = -sum(math.log2(url.count(char) / 22) for char in url) / 22
    assert features.first()[1:] == pytest.approx(
        (22, 5, 5, 1, 2, 1, 2 / 22, entropy, 2, 5)
    )


def test_longest_matching_rule_takes_precedence(spark, classifier):
    expected = {
        "HTTP://A.Example.ORG/es/x?y#z": ("a.example.org", "/es/x", "example.org/es/"),
        "x://badexample.org/es/": ("badexample.org", "/es/", "org/"),
        "x://example.org/ES/": ("example.org", "/ES/", "org/"),
        "x://example.org?/es/": ("example.org", "", None),
        "x://example.org:80/es/": ("example.org:80", "/es/", None),
        "x://É.com/de/a://b\nc": ("É.com", "/de/a://b\nc", "com/de/"),
        "x://com/fr/" + "a" * 100_000: ("com", "/fr/" + "a" * 100_000, "com/fr/"),
        "example.org/es/": ("", "", None),
        None: ("", "", None),
    }
    verdicts = classify_urls(
        table(spark, enumerate(expected), PAGES), URL_RULES, classifier
    )
    assert collect_by_id(verdicts, "host", "path", "rule") == dict(
        enumerate(expected.values())
    )
    assert set(collect_sorted(verdicts, "verdict")) == {(ALLOW,), (BLOCK,)}


def test_tied_rules_duplicate_rows_and_empty_training_set(spark):
    untrained = UrlClassifier.train(table(spark, [], LABELLED))
    rules = [UrlRule(ALLOW, "a.test", "/"), UrlRule(BLOCK, "test", "/xy")]
    pages = table(spark, [(1, "h://a.test/xy")] * 2 + [(None, "h://other/")], PAGES)
    verdicts = collect_sorted(
        classify_urls(pages, rules, untrained), "page_id", "verdict"
    )
    assert verdicts == [(1, BLOCK), (1, BLOCK), (None, ALLOW)]
    assert classify_urls(pages.limit(0), [], untrained).isEmpty()


def test_weak_labels_use_rules_then_whole_word_seed_matches(spark):
    expected = {
        "h://casino.org/": False,
        "h://big-casino.test/": True,
        "h://roads.test/": False,
    }
    labels = generate_weak_labels(table(spark, enumerate(expected), PAGES), URL_RULES)
    assert collect_by_id(labels, "blocked") == expected
