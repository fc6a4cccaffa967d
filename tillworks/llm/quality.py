"""Filter documents by quality using two heuristic rules and boosted trees over text statistics.

The model is trained on a bounded sample of labelled documents. Scoring takes a single pass over the
texts and needs no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, xxhash64

from tillworks.llm.arrays import GOLDEN_RATIO_64, row_numbers, row_sums, window_hashes
from tillworks.llm.boosting import Forest, fit_forest
from tillworks.llm.text import TextBuffer, iter_text_slices

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_COUNTED_BYTES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_stops": b".,;:",
    "n_exclamations": b"!?",
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutter_words",
    *_COUNTED_BYTES,
)
# Each feature is a ratio of statistics: (numerator, denominator, monotonic constraint). With -1,
# a higher value never raises the score; with 1, it never lowers it.
FEATURES = (
    ("n_words", None, 1),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_stops", "n_words", 0),
    ("n_symbols", "n_words", -1),
    ("n_exclamations", "n_words", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_stutter_words", "n_words", -1),
)


def _find_duplicate_pairs(
    hashes: np.ndarray, doc_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of equal hashes within a document, pairing neighbours in sort order."""
    keys = hashes + doc_idx.astype(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[duplicate_idx], order[duplicate_idx + 1]


def _byte_counts(texts: TextBuffer) -> dict[str, np.ndarray]:
    groups = {**_COUNTED_BYTES, "continuations": bytes(range(0x80, 0xC0))}
    lookup = bytearray([len(groups)] * 256)
    for group_id, group_bytes in enumerate(groups.values()):
        for byte in group_bytes:
            lookup[byte] = group_id
    group_ids = np.frombuffer(texts.data.tobytes().translate(lookup), np.uint8)
    return {
        name: np.diff(
            np.searchsorted(np.flatnonzero(group_ids == group_id), texts.offsets)
        )
        for group_id, name in enumerate(groups)
    }


def _compute_statistics(texts: TextBuffer) -> dict[str, np.ndarray]:
    words = texts.words()
    lines, _ = texts.lines(words)
    hashes = texts.hashes(words)
    doc_idx = row_numbers(words.offsets)

    ngram_hashes = window_hashes(hashes, REPEAT_WINDOW)
    starts = np.flatnonzero(
        doc_idx[: len(ngram_hashes)] == doc_idx[REPEAT_WINDOW - 1 :]
    )
    repeat_starts = starts[
        np.concatenate(_find_duplicate_pairs(ngram_hashes[starts], doc_idx[starts]))
    ]
    in_repeated_ngram = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        in_repeated_ngram[repeat_starts + offset] = True

    repeats_previous_word = np.zeros(len(hashes), bool)
    repeats_previous_word[1:] = (hashes[1:] == hashes[:-1]) & (
        doc_idx[1:] == doc_idx[:-1]
    )
    is_duplicate_line = np.zeros(len(lines.starts), bool)
    is_duplicate_line[
        _find_duplicate_pairs(texts.hashes(lines), row_numbers(lines.offsets))[1]
    ] = True

    counts = _byte_counts(texts)
    word_chars = row_sums(words.ends - words.starts, words.offsets) - counts.pop(
        "continuations"
    )
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": word_chars,
        "n_lines": np.diff(lines.offsets),
        "n_dup_lines": row_sums(is_duplicate_line, lines.offsets),
        "n_repeat_words": row_sums(in_repeated_ngram, words.offsets),
        "n_stutter_words": row_sums(repeats_previous_word, words.offsets),
        **counts,
    }


def _compute_features(statistics: dict[str, np.ndarray]) -> np.ndarray:
    ratios = [
        statistics[num] / np.maximum(statistics.get(denom, 1), 1)
        for num, denom, _ in FEATURES
    ]
    return np.stack(ratios, axis=1)


def _fails_base_rules(statistics: dict[str, np.ndarray]) -> np.ndarray:
    n_words = statistics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> Forest:
    """Train a quality model on `documents` (doc_id, text) and `labels` (doc_id, quality 0 or 1).

    Samples at most `max_rows` labelled documents by id hash. Null or unmatched labels are ignored,
    duplicate labels are averaged, and duplicate documents count once. Texts under `MIN_WORDS` words
    carry too little signal and are excluded. Without labels, every score is 0.5.
    """
    targets_df = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .join(documents.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )

    @arrow_udf(", ".join(f"{name} long" for name in STATISTICS))
    def compute_text_statistics(strings: pa.Array) -> pa.Array:
        batches = (
            pa.record_batch(_compute_statistics(texts))
            for texts in iter_text_slices(strings)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    sample = (
        documents.select("doc_id", "text")
        .join(broadcast(targets_df), "doc_id")
        .select(
            "doc_id", "quality", compute_text_statistics("text").alias("statistics")
        )
        .distinct()
        .orderBy("doc_id", "statistics")
        .limit(max_rows)
        .select("quality", "statistics.*")
        .toArrow()
    )
    sample = sample.filter(sample["n_words"].to_numpy() >= MIN_WORDS)
    features = _compute_features({name: sample[name].to_numpy() for name in STATISTICS})
    return fit_forest(
        features, sample["quality"].to_numpy(), [sign for *_, sign in FEATURES]
    )


def verdict(text: Column | str, model: Forest, min_score: float = 0.5) -> Column:
    """Return a struct column with a text's `STATISTICS`, `base_failed`, `quality_score` and `kept`.

    A text fails the base rules if it has fewer than `MIN_WORDS` words (including null or empty
    text), or if more than `MAX_REPEAT_PERCENT` percent of its words are in repeated n-grams. Any
    other text is kept if its model score is at least `min_score`.
    """

    def score_slice(texts: TextBuffer) -> pa.StructArray:
        statistics = _compute_statistics(texts)
        failed = _fails_base_rules(statistics)
        features = _compute_features(statistics)
        batches = np.array_split(features, 1 + len(features) // 4096)
        scores = np.concatenate([model.probability(batch) for batch in batches])
        is_kept = ~failed & (scores >= min_score)
        columns = {
            **statistics,
            "base_failed": failed,
            "quality_score": scores,
            "kept": is_kept,
        }
        return pa.record_batch(columns).to_struct_array()

    statistics_ddl = ", ".join(f"{name} long" for name in STATISTICS)

    @arrow_udf(
        f"{statistics_ddl}, base_failed boolean, quality_score double, kept boolean"
    )
    def score_texts(strings: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [score_slice(texts) for texts in iter_text_slices(strings)]
        )

    return score_texts(text)


def filter_by_quality(
    documents: DataFrame, model: Forest, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose full `text` passes the checks in `verdict`, preserving all columns.

    Only the text is evaluated, so null and duplicate ids get no special handling. Empty input
    produces empty output.
    """
    return documents.filter(verdict("text", model, min_score)["kept"])
