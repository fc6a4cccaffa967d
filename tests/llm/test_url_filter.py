"""Tests for URL segmentation, naive Bayes classification and rules. All hosts are synthetic."""

from __future__ import annotations

import math
import random
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_corpus_df,
)
from tests.support import assert_same_rows, create_df, collect_rows, sample_dir
from tillworks.llm import queries, url_filter

UNSAFE_WORDS = "casino poker bets jackpot bonus".split()
SAFE_WORDS = "garden school recipes museum alphabets".split()
NEUTRAL_WORDS = "best online my free world".split()


@pytest.fixture(scope="module")
def lexicon(spark):
    text = " ".join(UNSAFE_WORDS + SAFE_WORDS + NEUTRAL_WORDS + ["test"]).title() + ". "
    return url_filter.count_words(
        create_corpus_df(spark, enumerate([text * 9, *EDGE_CASE_TEXTS]))
    )


@given(
    st.text("ab", min_size=1, max_size=8),
    st.dictionaries(st.text("ab"), st.integers(1, 50)),
)
def test_viterbi_finds_most_likely_split(name, counts):
    def likelihood(words):
        return math.prod(
            counts.get(word, 10 / 26 ** len(word)) / 1000 for word in words
        )

    separator_combos = product(["", " "], repeat=len(name))
    splits = (
        "".join(map(str.__add__, name, combo)).split() for combo in separator_combos
    )
    actual = url_filter.viterbi_split(name, counts, 1000)
    assert "".join(actual) == name
    assert likelihood(actual) == pytest.approx(
        max(map(likelihood, splits)), rel=1e-9, abs=0
    )


def test_tokenize_urls_splits_compounds_and_preserves_known_words(spark, lexicon):
    urls = create_df(
        spark, [("http://MyFreeBets-24.test/alphabets/qzxgarden?poker",)], "url string"
    )
    assert_same_rows(
        url_filter.tokenize_urls(urls, lexicon).select("field", "word"),
        [("host", word) for word in ("my", "free", "bets", "test")]
        + [("path", word) for word in ("alphabets", "qzx", "garden")],
    )


def test_classifies_held_out_hosts_by_tokens(spark, lexicon, as_on_a_cluster):
    rng = random.Random(1)
    rows = [
        (
            f"https://{prefix}{first}{second}.test/{rng.choice(words + NEUTRAL_WORDS)}",
            words is UNSAFE_WORDS,
        )
        for words in (UNSAFE_WORDS, SAFE_WORDS)
        for prefix, first, second in product(NEUTRAL_WORDS, words, words)
    ]
    urls = create_corpus_df(spark, rows, "url string, blocked boolean")
    is_held_out = F.hash("url") % 3 == 0
    words = url_filter.tokenize_urls(urls, lexicon)
    model = url_filter.fit_url_model(urls.filter(~is_held_out), words)
    classified = url_filter.classify_urls(urls.filter(is_held_out), words, model)
    assert set(collect_rows(classified.select("blocked", "verdict"))) == {
        (True, "block"),
        (False, "allow"),
    }
    assert_extra_columns_preserved(classified)


def test_classify_urls_applies_rules_and_handles_edge_cases(spark, lexicon):
    cases = [
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("x://example.org", "example.org", "", None, "allow"),
        (
            "x://A.Example.ORG/es/?q#r",
            "a.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        ("x://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("x://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("x://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
        ("x://com/de/", "com", "/de/", "com/de/", "block"),
        ("x://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("x://É.com?y://b.com/de/", "É.com", "", None, "allow"),
        ("x://casinopoker.com/fr/", "casinopoker.com", "/fr/", "com/fr/", "allow"),
        ("x://casinopoker.com/en/", "casinopoker.com", "/en/", None, "block"),
        (f"://{'ab' * 2000}/\n", "ab" * 2000, "/\n", None, "allow"),
    ]
    urls = create_corpus_df(
        spark, [(case[0], "old") for case in cases], "url string, host string"
    )
    words = url_filter.tokenize_urls(urls, lexicon)
    model = url_filter.fit_url_model(url_filter.label_by_terms(urls, words), words)
    classified = url_filter.classify_urls(urls, words, model, queries.URL_RULES)
    assert_same_rows(classified.select("url", "host", "path", "rule", "verdict"), cases)


def test_blocks_only_unsafe_hosts_in_sample_data(spark):
    urls_without_rule = queries.url_verdicts(spark, sample_dir("sf0.01")).filter(
        "rule IS NULL"
    )
    is_unsafe = col("host").rlike("casino|bets|pills|adult|spam|ads-")
    assert set(collect_rows(urls_without_rule.select(is_unsafe, "verdict"))) == {
        (True, "block"),
        (False, "allow"),
    }
