"""Score texts with a class-based bigram model (Brown et al., 1992).

    P(word | previous) = P(class of word | class of previous) * P(word | its class)

Transitions are interpolated with the class frequencies (Witten-Bell). Emissions use add-one
smoothing with one extra count reserved for out-of-vocabulary words. With a single class this
reduces to the add-one unigram model, whose score is also returned as a baseline.

Frequent words are clustered individually. Rare words have too few contexts for that, so they are
clustered in groups by byte suffix, which also assigns a class to out-of-vocabulary words. Per-word
counts are stored in an uncapped vocabulary table, keyed by a 64-bit hash of the word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from tillworks.llm.arrays import (
    as_lists,
    bucket_count,
    pack_buckets,
    mix64,
    lengths_to_offsets,
    row_sums,
)
from tillworks.llm.text import TextBuffer, iter_batch_slices
from tillworks.llm.word_classes import cluster_words, build_word_contexts
from tillworks.operators.skew import join_lookup
from tillworks.sources.tables import materialize

_END_TOKEN = 0
_SUFFIX_BYTES = 3
_SUFFIX_GROUPS = 4096
_COUNT_BATCH_BYTES = 4 * 2**20


def _tokenize(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token hashes, suffix groups and row offsets, appending an end token to each text."""
    words, texts = texts.words(), texts.lowered()
    suffixes = words._replace(
        starts=np.maximum(words.starts, words.ends - _SUFFIX_BYTES)
    )
    groups = (texts.hashes(suffixes) % np.uint64(_SUFFIX_GROUPS)).astype(np.int32)
    tokens = np.insert(
        texts.hashes(words).view(np.int64), words.offsets[1:], _END_TOKEN
    )
    offsets = words.offsets + np.arange(len(words.offsets))
    return tokens, np.insert(groups, words.offsets[1:], 0), offsets


@dataclass(frozen=True)
class _FrequentWords:
    """The end token, then words by descending count. The first `own_units` cluster individually."""

    words: np.ndarray
    counts: np.ndarray
    own_units: int

    def look_up(
        self, tokens: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's index (-1 if absent) and clustering unit (word or suffix group)."""
        indices = pc.index_in(tokens, pa.array(self.words)).fill_null(-1).to_numpy()
        has_own_unit = (indices >= 0) & (indices < self.own_units)
        return indices, np.where(has_own_unit, indices, self.own_units + groups)


@dataclass(frozen=True)
class ClassModel:
    """A fitted model: the `vocabulary` table (word, count) and the arrays shipped to every task."""

    vocabulary: DataFrame
    frequent: _FrequentWords
    class_of: np.ndarray
    bigrams: np.ndarray
    class_types: np.ndarray

    def transitions(self) -> np.ndarray:
        """Return the class transition probabilities, with one row per previous class."""
        totals = self.bigrams.sum(axis=1)
        successors = np.maximum((self.bigrams > 0).sum(axis=1), 1)
        unigram = (totals + 1) / (totals + 1).sum()
        return (self.bigrams + successors[:, None] * unigram) / (totals + successors)[
            :, None
        ]

    def emission_totals(self) -> np.ndarray:
        """Return each class's denominator for the add-one smoothed emission probabilities."""
        return self.bigrams.sum(axis=0) + self.class_types + 1


def _count_words(texts: DataFrame) -> DataFrame:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, text_buffer in iter_batch_slices(batches, _COUNT_BATCH_BYTES):
            tokens, groups, _ = _tokenize(text_buffer)
            encoded = pa.array(tokens).dictionary_encode()
            indices = encoded.indices.to_numpy()
            group = np.empty(len(encoded.dictionary), np.int32)
            group[indices] = groups
            columns = {
                "word": encoded.dictionary,
                "group": group,
                "count": np.bincount(indices),
            }
            yield pa.record_batch(columns)

    partial_counts = texts.mapInArrow(count_batches, "word long, group int, count long")
    aggregates = F.min("group").alias("group"), F.sum("count").alias("count")
    return materialize(partial_counts.groupBy("word").agg(*aggregates), "vocabulary")


def _find_count_threshold(histogram: list[tuple[int, int]], max_words: int) -> int:
    """Return the lowest count threshold that selects at most `max_words` words."""
    descending = sorted(histogram, reverse=True)
    cumulative = zip(descending, accumulate(n_words for _, n_words in descending))
    return 1 + next(
        (count for (count, _), n_words in cumulative if n_words > max_words), 0
    )


def _count_pairs(
    texts: DataFrame, frequent: _FrequentWords, n_units: int, total: int
) -> DataFrame:
    n_buckets = np.uint64(bucket_count(total))

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, text_buffer in iter_batch_slices(batches, _COUNT_BATCH_BYTES):
            _, unit_ids = frequent.look_up(*_tokenize(text_buffer)[:2])
            # Every text ends with the end token, so after the roll it also acts as the start token.
            previous_ids = np.roll(unit_ids, 1).astype(np.int64)
            pairs, counts = np.unique(
                previous_ids * n_units + unit_ids, return_counts=True
            )
            bucket = mix64(pairs.astype(np.uint64)) % n_buckets
            yield pack_buckets(bucket, pair=pairs, count=counts.astype(np.int32))

    return texts.mapInArrow(
        count_batches, "bucket int, pair array<long>, count array<int>"
    )


def fit_class_model(
    documents: DataFrame,
    classes: int = 64,
    passes: int = 8,
    clustered_words: int | None = None,
    min_count: int = 20,
    held_words: int = 2**18,
) -> ClassModel:
    """Fit the model on the full `text` of every row, including duplicates. Nulls count as empty.

    Words with at least `min_count` occurrences are clustered individually, up to `clustered_words`
    words if given. Tasks keep the counts of these words in memory, or those of the top `held_words`
    words if that is more. The remaining counts are looked up with a join, with the same result.
    """
    if (
        classes < 2
        or held_words < 1
        or (clustered_words is not None and clustered_words < 1)
    ):
        raise ValueError(
            "there must be two classes, and limits on words must be positive"
        )
    texts = documents.select("text")
    vocabulary = _count_words(texts)
    is_word = col("word") != _END_TOKEN
    histogram = vocabulary.filter(is_word).groupBy("count").count().collect()
    cluster_cutoff = max(
        min_count,
        _find_count_threshold(histogram, clustered_words) if clustered_words else 1,
    )
    in_memory_cutoff = min(cluster_cutoff, _find_count_threshold(histogram, held_words))
    top_words = vocabulary.filter(~is_word | (col("count") >= in_memory_cutoff))
    words, groups, counts = (
        column.to_numpy() for column in top_words.toArrow().columns
    )
    order = np.lexsort((words, -counts, words != _END_TOKEN))
    words = words[order]
    groups = groups[order]
    counts = counts[order]
    n_word_units = 1 + int((counts[1:] >= cluster_cutoff).sum())
    frequent = _FrequentWords(words, counts, n_word_units)
    n_units = n_word_units + _SUFFIX_GROUPS

    type_counts, total_tokens = np.zeros(n_units), 0
    group_stats = vocabulary.groupBy("group").agg(F.count("*"), F.sum("count"))
    for group, n_types, n_tokens in group_stats.collect():
        type_counts[n_word_units + group], total_tokens = (
            n_types,
            total_tokens + n_tokens,
        )
    type_counts[: len(groups[:n_word_units])] = 1
    type_counts -= np.bincount(n_word_units + groups[:n_word_units], minlength=n_units)

    contexts = build_word_contexts(
        _count_pairs(texts, frequent, n_units, total_tokens), n_units
    )
    unit_classes, bigrams = cluster_words(contexts, n_units, classes, passes)
    class_types = np.bincount(unit_classes, type_counts, classes)
    return ClassModel(vocabulary, frequent, unit_classes, bigrams, class_types)


def score_documents(documents: DataFrame, model: ClassModel) -> DataFrame:
    """Return doc_id, n_tokens, n_known, train_tokens, base_score, score and perplexity per row.

    Tokens are the ASCII-lowercased words of `text` plus an end token. Scores are log10
    probabilities. Null or empty text has only the end token. Every row is scored, even if its id is
    null or duplicated, and other columns are ignored. Empty input returns no rows, and a model
    fitted on no data treats every token as out of vocabulary.
    """
    frequent = model.frequent
    unit_classes = model.class_of
    class_scores = np.log10(model.transitions() / model.emission_totals())
    log_counts = np.append(np.log10(frequent.counts + 1.0), 0.0)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_batch_slices(batches):
            tokens, groups, offsets = _tokenize(texts)
            indices, unit_ids = frequent.look_up(tokens, groups)
            classes = unit_classes[unit_ids]
            is_rare = indices < 0
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "class_score": row_sums(
                        class_scores[np.roll(classes, 1), classes], offsets
                    ),
                    "known": row_sums(~is_rare, offsets),
                    "log_counts": row_sums(log_counts[indices], offsets),
                    "rare": as_lists(
                        tokens[is_rare], lengths_to_offsets(is_rare)[offsets]
                    ),
                }
            )

    scores = documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        score_batches,
        "doc_id long, n_tokens long, class_score double, known long, log_counts double, "
        "rare array<long>",
    )
    scores = materialize(
        scores.withColumn("row", monotonically_increasing_id()), "text-scores"
    )
    rare_words = scores.select("row", explode("rare").alias("word"))
    rare_stats = (
        join_lookup(rare_words, model.vocabulary.drop("group"), ["word"], "inner")
        .groupBy("row")
        .agg(expr("count(*) AS rare_known"), expr("sum(log10(count + 1)) AS rare_logs"))
    )
    train_tokens = int(model.bigrams.sum())
    n_types = int(model.class_types.sum())
    log_count_sum = col("log_counts") + zeroifnull("rare_logs")
    log_prob = log_count_sum + col("class_score")
    return scores.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("known") + zeroifnull("rare_known")).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (
            log_count_sum
            - col("n_tokens") * float(np.log10(train_tokens + n_types + 1))
        ).alias("base_score"),
        log_prob.alias("score"),
        F.pow(10.0, -log_prob / col("n_tokens")).alias("perplexity"),
    )
