"""Run each operator with production parameters on the corpus tables in a data directory."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    xxhash64,
)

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
from tillworks.llm.url_filter import UrlRule
from tillworks.sources.tables import get_current_version_path, get_table_path

SEQUENCE_TOKENS = 1024
END_ID = 2
SHARDS = 16
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at the size a Python worker processes at once, unless already configured.

    The JVM and Python each hold several off-heap copies of a batch. Its size never affects results.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, bpe.INDEX_BYTES)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns of a corpus table, from plain Parquet or the latest published version."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(get_current_version_path(spark, path))


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `pages` or `embeddings` from a data directory."""
    return read(spark, get_table_path(data_dir, name))


def load_default_vocabulary(directory: str | None = None) -> bpe.Vocabulary:
    """Load the `byte_bpe_50k.json` tokenizer from `directory`, which defaults to TOKENIZER_DIR."""
    return bpe.Vocabulary.load(
        f"{directory or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.Forest:
    """Train the quality tree ensemble on the labelled documents in a data directory."""
    documents = load(spark, data_dir, "documents")
    labels = load(spark, data_dir, "labels")
    return quality.fit_quality_model(documents, labels)


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Return each document piece's packed position, with its token ids replaced by a checksum."""
    pieces = packing.tokenize_and_chunk(
        documents, load_default_vocabulary(), SEQUENCE_TOKENS, END_ID
    )
    packed = packing.pack_pieces(pieces, SEQUENCE_TOKENS)
    return packed.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def classify_page_urls(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Classify page URLs using word counts from the pages and weak labels from blocked terms."""
    urls = pages.select("page_id", "url")
    texts = pages.select(col("html").alias("text"))
    url_words = url_filter.tokenize_urls(
        urls, url_filter.count_words(texts, url_filter.BLOCKED_TERMS)
    )
    model = url_filter.fit_url_model(
        url_filter.label_by_terms(urls, url_words), url_words
    )
    return url_filter.classify_urls(urls, url_words, model, rules)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the manifest."""
    return packing_manifest(load(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th vector, searching all vectors."""
    vectors = load(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, col("vec_id") % 50 == 0, k=5)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = html_text.extract_main_text(load(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents at Jaccard similarity >= 0.85 on 4-word shingles."""
    documents = load(spark, data_dir, "documents")
    return jaccard.jaccard_components(documents, width=4, threshold=0.85).drop(
        "version"
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 7).eqNullSafe(2)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model with 1/7 of the documents held out, then score every document."""
    documents = load(spark, data_dir, "documents")
    model = class_lm.fit_class_model(documents.filter(~_is_held_out()))
    scores = class_lm.score_documents(documents, model)
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), *scores.columns[1:]
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded text."""
    vocabulary = load_default_vocabulary()
    encoded = bpe.encode(load(spark, data_dir, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document, and count what was removed."""
    documents = load(spark, data_dir, "documents").select("doc_id", "text")
    zero = lit(0).cast("long")
    n_removed = aggregate(
        "removed_runs", zero, lambda acc, run: acc + run["last"] - run["first"] + 1
    )
    return line_dedup.remove_repeated_lines(documents).select(
        "doc_id",
        "text",
        length("text").cast("long").alias("n_chars"),
        n_removed.alias("n_removed_lines"),
        F.size("removed_runs").cast("long").alias("n_removed_runs"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an allow or block verdict for every page's URL."""
    return classify_page_urls(load(spark, data_dir, "pages"), URL_RULES)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and quality model."""
    verdict = quality.verdict("text", train_quality_model(spark, data_dir)).alias(
        "judged"
    )
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    fields = (
        f"judged.{name}"
        for name in (*count_fields, "base_failed", "kept", "quality_score")
    )
    return (
        load(spark, data_dir, "documents")
        .select("doc_id", verdict)
        .select("doc_id", *fields)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, across 16 shards of roughly equal byte size."""
    documents = load(spark, data_dir, "documents").select("doc_id", "text")
    size = sharding.text_size()
    sharded = sharding.assign_shards(
        documents, SHARDS, xxhash64("text"), col("doc_id"), size
    )
    return sharded.select(
        "doc_id",
        size.alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
