"""Deduplicate runs of lines across the corpus using winnowing, keeping the first occurrence.

A *window* is a minimal run of lines that meets the length threshold. Each window uses its minimum
line hash as a fingerprint (Schleimer, Wilkerson and Aiken, 2003), so identical windows always share
one. Line positions are joined on fingerprint, and only those with a match are expanded to the
windows that selected them. Each window is compared only with the first occurrence of its content,
so a line shared by all documents does not cause a quadratic join. Overlapping matches are then
merged into maximal runs.

A line below the length threshold also forms a single-line window, which matches only if it occurs
often enough in the corpus. This detects boilerplate between unique lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillworks.llm.arrays import (
    GOLDEN_RATIO_64,
    as_lists,
    mix64,
    row_numbers,
    run_offsets,
)
from tillworks.llm.text import ByteSpans, TextBuffer, iter_batch_slices
from tillworks.operators.skew import join_lookup, join_group_aggregates, split_by_bitmap
from tillworks.sources.tables import materialize

# Documents are keyed by id and text hash, so rows that match on both count as one document.
_DOCUMENT_KEY = ("doc_id", "version")
_FINGERPRINTS_SCHEMA = (
    "doc_id long, version long, fingerprint long, "
    "extensions array<struct<content long, first int, last int, next int, is_short boolean>>"
)


def _winnow(
    texts: TextBuffer, min_lines: int, min_words: int
) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Return each fingerprint line's text index, its hash, and the windows that selected it."""
    words = texts.words()
    lines, first_words = texts.lines(words)
    trimmed = ByteSpans(
        words.starts[first_words[:-1]], words.ends[first_words[1:] - 1], lines.offsets
    )
    hashes = texts.hashes(trimmed)
    doc_idx = row_numbers(lines.offsets)
    newlines = np.flatnonzero(texts.data == ord("\n"))
    line_nums = (
        newlines.searchsorted(lines.starts)
        - newlines.searchsorted(texts.offsets)[doc_idx]
    )

    first = np.arange(len(hashes))
    end = np.minimum(
        first + min_lines, np.searchsorted(first_words, first_words[:-1] + min_words)
    )
    # Also extend windows backwards so that short lines after a long one are covered.
    start = np.searchsorted(first_words, first_words[1:] - min_words, "right") - 1
    start = np.maximum(first + 1 - min_lines, start)
    fits_forward = end <= lines.offsets[doc_idx + 1]
    fits_backward = start >= lines.offsets[doc_idx]
    fits_backward[fits_backward] = end[start[fits_backward]] != first[fits_backward] + 1
    short_lines = first[end > first + 1]
    first, last = (
        np.concatenate([short_lines, first[fits_forward], start[fits_backward]]),
        np.concatenate([short_lines, end[fits_forward] - 1, first[fits_backward]]),
    )

    selected = first.copy()
    content_hashes = hashes[first]
    for step in range(1, min_lines):
        active = np.flatnonzero(first + step <= last)
        line_idx = first[active] + step
        content_hashes[active] = mix64(
            content_hashes[active] * GOLDEN_RATIO_64 + hashes[line_idx]
        )
        is_new_min = hashes[line_idx] <= hashes[selected[active]]
        selected[active[is_new_min]] = line_idx[is_new_min]

    order = np.argsort(selected, kind="stable")
    group_offsets = run_offsets(selected[order])
    first = first[order]
    last = last[order]
    next_line = np.minimum(last + 1, lines.offsets[doc_idx[last] + 1] - 1)
    fields = [
        content_hashes[order].view(np.int64),
        *line_nums[[first, last, next_line]].astype(np.int32),
    ]
    fields.append(order < len(short_lines))
    windows = pa.StructArray.from_arrays(
        fields, ["content", "first", "last", "next", "is_short"]
    )
    anchors = selected[order[group_offsets[:-1]]]
    return (
        doc_idx[anchors],
        hashes[anchors].view(np.int64),
        as_lists(windows, group_offsets),
    )


def _document_key_columns() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("version"),
    ]


def _compute_fingerprints(
    documents: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_batch_slices(batches):
            row_idx, fingerprints, windows = _winnow(texts, min_lines, min_words)
            doc_keys = {name: batch[name].take(row_idx) for name in _DOCUMENT_KEY}
            yield pa.record_batch(
                {**doc_keys, "fingerprint": fingerprints, "extensions": windows}
            )

    keyed_df = documents.filter(col("doc_id").isNotNull()).select(
        *_document_key_columns(), "text"
    )
    return keyed_df.mapInArrow(fingerprint_batches, _FINGERPRINTS_SCHEMA)


def find_repeated_runs(
    documents: DataFrame, min_lines: int = 3, min_words: int = 20, min_copies: int = 3
) -> DataFrame:
    """Find maximal runs of repeated lines.

    Returns `doc_id`, `version` (the `xxhash64` of the text), the zero-based `first` and `last` line
    numbers, and `source_doc_id` (the earliest document containing part of the run). See
    `remove_repeated_lines` for the matching criteria.
    """
    if min(min_lines, min_words, min_copies) < 1:
        raise ValueError("min_lines, min_words and min_copies must be positive")
    positions_df = materialize(
        _compute_fingerprints(documents, min_lines, min_words), "line-fingerprints"
    )
    candidates_df = join_group_aggregates(
        positions_df, ["fingerprint"], min_rows=2, few=True
    )
    # Duplicate rows count as one document and must not inflate its line occurrence counts.
    exploded_df = candidates_df.select(*_DOCUMENT_KEY, inline("extensions")).distinct()
    windows_df = materialize(exploded_df, "line-extensions")
    position = struct(*_DOCUMENT_KEY, "first")
    matched_df = join_group_aggregates(
        windows_df, ["content"], F.min(position).alias("origin"), min_rows=2
    )
    is_rare_short_line = col("is_short") & (col("count") < min_copies)

    doc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("first", "last")
    previous_end = F.max("next").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matched_df.filter((position > col("origin")) & ~is_rare_short_line)
        .select(
            *_DOCUMENT_KEY,
            "first",
            "last",
            "next",
            col("origin.doc_id").alias("source"),
        )
        .distinct()
        .withColumn(
            "opens", (col("first") > coalesce(previous_end, lit(-1))).cast("int")
        )
        .withColumn("run", F.sum("opens").over(doc_window))
        .groupBy(*_DOCUMENT_KEY, "run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.min("source").alias("source_doc_id"),
        )
        .drop("run")
    )


def _remove_runs(text: Column, runs: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        starts = array_prepend(transform(runs, lambda run: run["last"] + 1), 0)
        ends = array_append(runs["first"], size(lines))
        slices = zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return array_join(flatten(slices), "\n")

    # Bind the lines to a lambda argument so the text is split once rather than once per run.
    return transform(array(split(text, "\n")), join_remaining_lines)[0]


def remove_repeated_lines(
    documents: DataFrame,
    min_lines: int = 3,
    min_words: int = 20,
    report_col: str = "removed_runs",
    min_copies: int = 3,
) -> DataFrame:
    """Remove repeated runs of lines from `text`, keeping the first occurrence in the corpus.

    A run qualifies if it has at least `min_lines` lines or `min_words` words. A line of any length
    qualifies if it occurs at least `min_copies` times, including the first; a value of 2 removes
    every duplicate line. Occurrences are ordered by doc_id, then line number. Lines are trimmed
    before comparison. Blank lines are ignored when matching and removed only inside a run.

    Returns every row, with an array of its removed runs (see `find_repeated_runs`) in `report_col`.
    A text may become empty. Rows with a null text or doc_id are left unchanged. Rows with the same
    doc_id and text count as one document and get the same result; different texts with the same id
    are ordered by hash. Other columns are preserved, but an existing `report_col` is overwritten.
    Empty input produces empty output.
    """
    run = struct("first", "last", "source_doc_id")
    runs_df = materialize(
        find_repeated_runs(documents, min_lines, min_words, min_copies)
        .groupBy(*_DOCUMENT_KEY)
        .agg(sort_array(collect_list(run)).alias("runs")),
        "line-cuts",
    )
    keyed_df = documents.select(*_document_key_columns(), struct("*").alias("row"))
    candidates_df, clean_df = split_by_bitmap(keyed_df, runs_df, ["doc_id"])
    joined_df = join_lookup(candidates_df, runs_df, _DOCUMENT_KEY).unionByName(
        clean_df, allowMissingColumns=True
    )
    text, runs = col("row.text"), col("runs")
    updated_row = (
        col("row")
        .withField(
            "text", when(runs.isNull(), text).otherwise(_remove_runs(text, runs))
        )
        .withField(report_col, coalesce(runs, array()))
    )
    return joined_df.select(updated_row.alias("row")).select("row.*")
