"""Tests for text statistics against a Python reference and boosted trees on held-out labels."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql.functions import avg, col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_corpus_df,
    random_text,
    words_of,
)
from tests.support import assert_same_rows, create_df, sample_dir
from tillworks.llm import quality, queries
from tillworks.llm.boosting import fit_forest

LABELS_SCHEMA = "doc_id bigint, quality int"


def expected_statistics(text):
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            n + offset
            for n, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
        not base_failed,
    )


def test_statistics_and_base_rules_without_labels(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a\n", "A ", "é#> ", "\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    texts += [
        f"{'a b c d e f g h i ' * 2}{random_text(rng, num_words)}"
        for num_words in (1, 2, 41, 42)
    ]
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *texts, random_text(rng, 19), random_text(rng, 20)]
        ),
        (None, texts[-1]),
    ]
    docs_df = create_corpus_df(spark, rows * 2)
    model = quality.fit_quality_model(docs_df, create_df(spark, [], LABELS_SCHEMA))
    fields = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
    verdicts_df = docs_df.select(
        "doc_id", quality.verdict("text", model).alias("judged")
    )
    assert_same_rows(
        verdicts_df.select("doc_id", *(f"judged.{field}" for field in fields)),
        [(doc_id, *expected_statistics(text)) for doc_id, text in rows * 2],
    )


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(1)
    features = rng.uniform(0, 1, (4000, 3))
    signal = features[:, 0] - features[:, 1] + 0.4 * np.sin(12 * features).sum(axis=1)
    labels = (signal + rng.normal(0, 0.1, 4000) > 0).astype(float)

    def compute_slopes(forest, feature_index):
        grid = np.repeat(features[:100], 50, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(-0.1, 1.1, 50), 100)
        return np.diff(forest.probability(grid).reshape(100, 50))

    constrained = fit_forest(features, labels, [1, -1, 0])
    unconstrained = fit_forest(features, labels, [0, 0, 0])
    assert (
        compute_slopes(constrained, 0).min()
        >= 0
        >= compute_slopes(constrained, 1).max()
    )
    assert (
        compute_slopes(constrained, 0).max() > 0 > compute_slopes(constrained, 2).min()
        and compute_slopes(unconstrained, 0).min() < 0
    )
    assert ((unconstrained.probability(features) > 0.5) == labels).mean() > 0.9


def test_trains_on_bounded_sample_with_null_duplicate_and_unmatched_labels(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, random_text(rng, 40).replace(" ", " " if doc_id % 4 else "$$ "))
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(2000)] * 2 + [
        (None, 1),
        (1, None),
    ]
    docs_df = create_corpus_df(spark, [*rows, rows[1], (None, rows[2][1]), (7, None)])
    model = quality.fit_quality_model(
        docs_df, create_df(spark, labels, LABELS_SCHEMA), max_rows=80
    )
    filtered_df = quality.filter_by_quality(docs_df, model)
    assert_same_rows(
        filtered_df.select("doc_id"),
        zip([*(doc_id for doc_id in range(400) if doc_id % 4), 1, None]),
    )
    assert_extra_columns_preserved(filtered_df)


def test_accuracy_on_held_out_sample_data(spark):
    docs_df = queries.load(spark, sample_dir("sf0.1"), "documents")
    labels_df = queries.load(spark, sample_dir("sf0.1"), "labels")
    model = quality.fit_quality_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    verdicts_df = docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id").select(
        "quality", quality.verdict("text", model).alias("judged")
    )
    by_label = verdicts_df.filter("NOT judged.base_failed").groupBy("quality")
    pass_rates = dict(by_label.agg(avg(col("judged.kept").cast("int"))).collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.02
