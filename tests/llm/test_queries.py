"""Tests for named queries against reference SQL (SQL-expressible columns only) and on empty tables."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import DOCUMENTS_SCHEMA, run_sample_sql
from tests.support import collect_rows, sample_dir, write_rows
from tillworks.llm import packing, queries, queries_sql, sharding

TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "embeddings": "vec_id bigint, embedding array<float>",
    "labels": "doc_id bigint, quality int",
    "pages": "page_id bigint, url string, html string",
}
REFERENCE_SQL = {
    queries.near_duplicate_components: queries_sql.NEAR_DUPLICATE_COMPONENTS,
    queries.language_model_scores: queries_sql.UNIGRAM_SCORES,
    queries.url_verdicts: queries_sql.LONGEST_URL_RULES,
    queries.quality_verdicts: queries_sql.BASE_QUALITY_RULES,
    queries.document_shards: queries_sql.DOCUMENT_SIZES,
}
OTHER_QUERIES = [
    queries.packed_pieces,
    queries.nearest_embeddings,
    queries.page_texts,
    queries.token_round_trip,
    queries.deduplicated_lines,
]


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql_on_sample_data(spark, query):
    expected = run_sample_sql(REFERENCE_SQL[query])
    actual = query(spark, sample_dir("sf0.01")).select(*expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    for actual_row, expected_row in zip(
        sorted(collect_rows(actual)), sorted(collect_rows(expected)), strict=True
    ):
        approx_values = (
            pytest.approx(v, rel=1e-11) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == tuple(approx_values)


@pytest.mark.parametrize(
    ("query", "module", "operator", "content"),
    [
        (queries.document_shards, sharding, "assign_shards", "text"),
        (queries.packed_pieces, packing, "pack_pieces", "ids"),
    ],
)
def test_checksums_are_computed_from_operator_output(
    spark, monkeypatch, query, module, operator, content
):
    original_operator = getattr(module, operator)

    def run_and_corrupt(*args):
        result = original_operator(*args)
        assert content in result.columns
        # Simulate data corruption.
        return result.withColumn(
            content, lit("damaged").cast(result.schema[content].dataType)
        )

    monkeypatch.setattr(module, operator, run_and_corrupt)
    checksums_df = query(spark, sample_dir("sf0.001")).select(f"{content}_crc32")
    assert set(collect_rows(checksums_df)) == {(zlib.crc32(b"damaged"),)}


@pytest.mark.parametrize("query", [*REFERENCE_SQL, *OTHER_QUERIES])
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(tmp_path / f"{name}.parquet", [], schema)
    assert query(spark, str(tmp_path)).collect() == []
