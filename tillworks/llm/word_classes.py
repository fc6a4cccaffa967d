"""Exchange clustering of words for a class-based bigram model (Martin, Liermann, Ney, 1998).

Each word's neighbours are stored in one row. In every pass, tasks move half of their words to the
class that maximizes the likelihood, and the class bigrams are then recounted (Uszkoreit and
Brants, 2008). Only the class assignments and class bigram counts are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillworks.llm.arrays import (
    as_lists,
    pack_buckets,
    from_lists,
    run_offsets,
    sum_by_key,
    make_bucket_reducer,
)
from tillworks.sources.tables import materialize

_PAIR_COUNTS_SCHEMA = "bucket int, pair array<long>, count array<long>"
_CONTEXTS_SCHEMA = "word int, neighbours array<int>, counts array<long>"
_WORDS_PER_BUCKET = 64


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def log_likelihood(bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the training text's log likelihood."""
    return _x_log_x(bigrams).sum() - 2 * _x_log_x(bigrams.sum(axis=1)).sum()


def find_best_class(
    bigrams: np.ndarray,
    current_class: int,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_count: float,
) -> int:
    """Return the class assignment for a word that maximizes the likelihood, excluding class 0.

    `successors` and `predecessors` are counts by class; `self_count` counts (word, word) bigrams.
    """
    self_by_class = self_count * (np.arange(len(bigrams)) == current_class)
    total = successors.sum()
    successors = successors - self_by_class
    predecessors = predecessors - self_by_class
    base = bigrams.copy()
    class_counts = bigrams.sum(axis=1)
    class_counts[current_class] -= total
    base[current_class] -= successors + self_by_class
    base[:, current_class] -= predecessors
    base_terms = _x_log_x(base)
    diagonal = base.diagonal()
    row_gain = _x_log_x(base + successors) - base_terms
    col_gain = _x_log_x(base + predecessors[:, None]) - base_terms
    gain = (
        row_gain.sum(axis=1)
        - row_gain.diagonal()
        + col_gain.sum(axis=0)
        - col_gain.diagonal()
    )
    gain += (
        _x_log_x(diagonal + successors + predecessors + self_count)
        - base_terms.diagonal()
    )
    gain -= 2 * (_x_log_x(class_counts + total) - _x_log_x(class_counts))
    return 1 + int(gain[1:].argmax())


def build_word_contexts(pairs: DataFrame, n_words: int) -> DataFrame:
    """Aggregate bucketed `pair` (left * n_words + right) and `count` arrays to one row per `word`.

    `neighbours` holds the word's successor ids, then its predecessor ids offset by `n_words`. Pairs
    are summed before grouping by word, which bounds the row size even for the most frequent word.
    """
    n_buckets = 1 + n_words // _WORDS_PER_BUCKET

    def sum_pairs(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        keys, counts = sum_by_key(keys, counts)
        left, right = np.divmod(keys, n_words)
        word = np.concatenate([left, right])
        neighbour = np.concatenate([right, left + n_words])
        return pack_buckets(
            word % n_buckets,
            pair=word * 2 * n_words + neighbour,
            count=np.tile(counts, 2),
        )

    def group_by_word(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        keys, counts = sum_by_key(keys, counts)
        word, neighbour = (
            part.astype(np.int32) for part in np.divmod(keys, 2 * n_words)
        )
        offsets = run_offsets(word)
        list_columns = {
            "neighbours": as_lists(neighbour, offsets),
            "counts": as_lists(counts, offsets),
        }
        return pa.record_batch({"word": word[offsets[:-1]], **list_columns})

    return materialize(
        pairs.groupBy("bucket")
        .applyInArrow(make_bucket_reducer(sum_pairs, sum_by_key), _PAIR_COUNTS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(make_bucket_reducer(group_by_word, sum_by_key), _CONTEXTS_SCHEMA),
        "word-contexts",
    )


def _iter_neighbour_class_counts(
    batch: pa.RecordBatch, assignments: np.ndarray, n_classes: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, float]]:
    """Yield each word with its `successors`, `predecessors` and `self_count` for `find_best_class`."""
    neighbours, offsets = from_lists(batch["neighbours"])
    counts, _ = from_lists(batch["counts"])
    class_lookup = np.concatenate([assignments, assignments + n_classes])
    for word, (start, end) in zip(
        batch["word"].to_pylist(), pairwise(offsets.tolist())
    ):
        neighbour_ids = neighbours[start:end]
        freqs = counts[start:end]
        successors, predecessors = np.bincount(
            class_lookup[neighbour_ids], freqs, 2 * n_classes
        ).reshape(2, n_classes)
        yield word, successors, predecessors, freqs[neighbour_ids == word].sum()


def _count_class_bigrams(
    contexts: DataFrame, assignments: np.ndarray, n_classes: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros((n_classes, n_classes))
        for batch in batches:
            for word, successors, _, _ in _iter_neighbour_class_counts(
                batch, assignments, n_classes
            ):
                partial_counts[assignments[word]] += successors
        cells = np.flatnonzero(partial_counts)
        yield pa.record_batch({"cell": cells, "count": partial_counts.ravel()[cells]})

    totals = (
        contexts.mapInArrow(count_partition, "cell long, count double")
        .groupBy("cell")
        .sum("count")
    )
    cells, counts = (column.to_numpy() for column in totals.toArrow().columns)
    return (
        np.bincount(cells, counts, n_classes * n_classes)
        .reshape(n_classes, n_classes)
        .astype(float)
    )


def _run_exchange_pass(
    contexts: DataFrame, assignments: np.ndarray, bigrams: np.ndarray
) -> np.ndarray:
    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_stats = _iter_neighbour_class_counts(batch, assignments, len(bigrams))
            best_classes = [
                find_best_class(bigrams, assignments[word], *context)
                for word, *context in word_stats
            ]
            yield pa.record_batch(
                {"word": batch["word"], "class": pa.array(best_classes, pa.int32())}
            )

    moves = contexts.mapInArrow(assign_classes, "word int, class int").toArrow()
    new_assignments = assignments.copy()
    new_assignments[moves["word"].to_numpy()] = moves["class"].to_numpy()
    return new_assignments


def cluster_words(
    contexts: DataFrame, n_words: int, n_classes: int, n_passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class assignments and class bigram counts from the highest-likelihood pass.

    Word ids are ordered by descending frequency. The most frequent words start in their own classes
    and all others start in the last class. Class 0 is reserved for word 0.
    """
    assignments = np.minimum(np.arange(n_words), n_classes - 1)
    results = [(assignments, _count_class_bigrams(contexts, assignments, n_classes))]
    for pass_index in range(n_passes):
        active_contexts = contexts.filter(
            (col("word") % 2 == pass_index % 2) & (col("word") > 0)
        )
        assignments = _run_exchange_pass(active_contexts, *results[-1])
        results.append(
            (assignments, _count_class_bigrams(contexts, assignments, n_classes))
        )
    return max(results, key=lambda result: log_likelihood(result[1]))
