"""Tests that each pipeline stage removes injected defects and leaves clean documents unchanged."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_corpus_df,
    library_ids,
    random_text,
)
from tests.support import assert_same_rows, collect_rows, write_rows

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS_SCHEMA = "doc_id bigint, quality int"


def make_document(doc_id, text):
    return doc_id, text, None, "web", text and len(text) or 0


def test_stages_remove_low_quality_and_duplicate_content(spark, tmp_path):
    # All texts, including the low-quality ones, are synthetic.
    rng = random.Random(1)
    clean = {doc_id: random_text(rng, 200) for doc_id in range(40)}
    low_quality = {
        doc_id: random_text(rng, 200).replace(" ", "### ") for doc_id in range(40, 60)
    }
    unique_text = random_text(rng, 150)
    injected = {60: None, 61: "too short", 62: clean[0]}
    injected |= {63: f"{clean[1]} x", 64: f"{unique_text}\n{clean[2]}"}
    rows = [make_document(*row) for row in (clean | low_quality | injected).items()]
    write_rows(tmp_path / "documents.parquet", [*rows, rows[3]], CORPUS_SCHEMA)
    labels = [(doc_id, int(doc_id in clean)) for doc_id in range(0, 60, 2)]
    write_rows(tmp_path / "labels.parquet", labels, LABELS_SCHEMA)

    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    extra_rows_by_stage = [
        [(3, clean[3]), *((doc_id, injected[doc_id]) for doc_id in (62, 63, 64))],
        [(3, clean[3]), (63, injected[63]), (64, unique_text)],
        [(64, unique_text)],
    ]
    for (name, stage), extra_rows in zip(corpus_pipeline.STAGES, extra_rows_by_stage):
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert_same_rows(
            docs_df, [make_document(*row) for row in [*clean.items(), *extra_rows]]
        )
    assert_same_rows(
        corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").sum("length"),
        [
            (doc_id, len(library_ids(text)) + 1)
            for doc_id, text, *_ in collect_rows(docs_df)
        ],
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tmp_path, name, stage):
    write_rows(tmp_path / "documents.parquet", [], CORPUS_SCHEMA)
    write_rows(tmp_path / "labels.parquet", [], LABELS_SCHEMA)
    long_text = random_text(random.Random(2), 100_000)
    docs_df = create_corpus_df(
        spark,
        [(None,) * 5, make_document(1, ""), make_document(2, long_text)],
        CORPUS_SCHEMA,
    )
    result = stage(spark, docs_df, str(tmp_path))
    doc_ids = {doc_id for (doc_id,) in collect_rows(result.select("doc_id"))}
    assert doc_ids == ({2} if name == "quality_rules" else {None, 1, 2})
    if name != "packing":
        assert result.dtypes == docs_df.dtypes
        assert_extra_columns_preserved(result)
    assert stage(
        spark, create_corpus_df(spark, [], CORPUS_SCHEMA), str(tmp_path)
    ).isEmpty()
