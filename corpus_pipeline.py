"""Turn raw documents into training sequences: quality filter, line dedup, near-dedup, packing.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is a data directory, and processes the full
output of the previous stage. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from tillworks.llm import jaccard, line_dedup, quality, queries
from tillworks.sources.tables import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base rules or the tree model, including null and empty texts.

    The model is trained on the labelled documents in the data directory.
    """
    queries.limit_arrow_batch_size(spark)
    return quality.filter_by_quality(docs, queries.train_quality_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen runs of lines and drop documents that become blank as a result.

    `n_chars` is recomputed for modified texts. Texts that were already null or blank are kept.
    """
    queries.limit_arrow_batch_size(spark)
    nested_df = docs.select("doc_id", "text", struct("*").alias("row"))
    has_removed_runs = size("removed_runs") > 0
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return (
        line_dedup.remove_repeated_lines(nested_df)
        .filter(~has_removed_runs | col("text").rlike(r"\S"))
        .select(when(has_removed_runs, updated_row).otherwise(col("row")).alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Texts with no words are not clustered and are kept. Rows with the same ID and text are
    deduplicated.
    """
    queries.limit_arrow_batch_size(spark)
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row to a 1,024-token sequence, treating null text as empty."""
    queries.limit_arrow_batch_size(spark)
    return queries.packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = queries.load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
