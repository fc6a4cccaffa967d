"""Jobs that read corpus tables and publish texts, scores, token sequences and shards.

Each output is published atomically as a new table version and can be used as the next job's input.
See the operator each job calls for how it handles nulls, duplicate rows and extra columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillworks.llm import (
    bpe,
    class_lm,
    html_text,
    jaccard,
    line_dedup,
    neighbours,
    packing,
    quality,
    sharding,
    url_filter,
)
from tillworks.llm.queries import SEQUENCE_TOKENS, SHARDS, classify_page_urls, read
from tillworks.sources.tables import publish_table, read_table


def _parse_url_rules(
    verdict: str, url_prefixes: Sequence[str]
) -> list[url_filter.UrlRule]:
    parts = (prefix.partition("/") for prefix in url_prefixes)
    return [
        url_filter.UrlRule(verdict, host.lower(), slash + path)
        for host, slash, path in parts
    ]


def judge_urls(
    spark: SparkSession,
    pages: str,
    output: str,
    allow: Sequence[str] = (),
    block: Sequence[str] = (),
) -> DataFrame:
    """Publish an allow/block verdict per page, using the longest matching rule or URL keywords."""
    rules = _parse_url_rules("allow", allow) + _parse_url_rules("block", block)
    return publish_table(classify_page_urls(read(spark, pages), rules), output)


def extract_documents(spark: SparkSession, pages: str, output: str) -> DataFrame:
    """Publish the main text of each page as a document, using page_id as the doc_id."""
    texts_df = html_text.extract_main_text(read(spark, pages))
    return publish_table(
        texts_df.select(col("page_id").alias("doc_id"), "text", "url"), output
    )


def filter_quality(
    spark: SparkSession,
    documents: str,
    labels: str,
    output: str,
    min_score: float = 0.5,
) -> DataFrame:
    """Train a quality model on `labels` and publish documents that pass it and the base rules."""
    documents_df = read(spark, documents)
    model = quality.fit_quality_model(documents_df, read(spark, labels))
    return publish_table(
        quality.filter_by_quality(documents_df, model, min_score), output
    )


def remove_repeated_lines(
    spark: SparkSession,
    documents: str,
    output: str,
    min_lines: int = 3,
    min_words: int = 20,
    min_copies: int = 3,
) -> DataFrame:
    """Deduplicate runs of lines and publish each document with a report of the removed runs."""
    df = read(spark, documents)
    deduped_df = line_dedup.remove_repeated_lines(
        df, min_lines, min_words, min_copies=min_copies
    )
    return publish_table(deduped_df, output)


def drop_near_duplicates(
    spark: SparkSession,
    documents: str,
    output: str,
    width: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Publish the document with the smallest id in each cluster of near-duplicates."""
    return publish_table(
        jaccard.drop_near_duplicates(read(spark, documents), width, threshold), output
    )


def score_documents(
    spark: SparkSession, training: str, documents: str, output: str, classes: int = 64
) -> DataFrame:
    """Publish each document's perplexity under a language model fitted on the training texts."""
    model = class_lm.fit_class_model(read(spark, training), classes)
    return publish_table(
        class_lm.score_documents(read(spark, documents), model), output
    )


def find_neighbours(
    spark: SparkSession,
    embeddings: str,
    output: str,
    count: int = 5,
    recall: float = 0.97,
) -> DataFrame:
    """Publish the nearest neighbours of every vector."""
    vectors_df = read(spark, embeddings)
    neighbours_df = neighbours.nearest_neighbours(
        vectors_df, lit(True), count, recall=recall
    )
    return publish_table(neighbours_df, output)


def encode_documents(
    spark: SparkSession, documents: str, tokenizer: str, output: str
) -> DataFrame:
    """Publish each document with its text replaced by token ids."""
    encoded_df = bpe.encode(read(spark, documents), bpe.Vocabulary.load(tokenizer))
    return publish_table(encoded_df.drop("text"), output)


def pack_sequences(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    end_id: int,
    output: str,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Publish packed training sequences with their token ids, document ids and chunk lengths."""
    vocabulary = bpe.Vocabulary.load(tokenizer)
    chunks_df = packing.tokenize_and_chunk(
        read(spark, documents), vocabulary, capacity, end_id
    )
    return publish_table(
        packing.assemble_sequences(packing.pack_pieces(chunks_df, capacity)), output
    )


def shard_documents(
    spark: SparkSession, documents: str, output: str, shards: int = SHARDS
) -> DataFrame:
    """Publish documents in shards of similar byte size and return the shard assignments."""
    documents_df = read(spark, documents)
    sharding.write_shards(documents_df, output, shards)
    doc_id_ddl = documents_df.select("doc_id").schema.toDDL()
    return read_table(spark, output, f"{doc_id_ddl}, slot long, shard int")
