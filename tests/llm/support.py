"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re
import string
from functools import cache

import duckdb
import pyarrow as pa
from tokenizers import Tokenizer

from tests.support import create_df, collect_rows, sample_dir

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Éé İ 漢字 😀 no break\x85here\x00\x1f",
    "a <|endoftext|>b<|endoftext|>",
    "it's 'quoted'  we'll\n\n\n see   ",
    "x" * 20_000,
    "same line\nsame line\r\n\n \nsame line",
]
# Names that could collide with the operators' temporary columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "size",
    "count",
    "version",
    "range",
    "label",
    "runs",
    "position",
    "a.b",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(r"[^ \t-\r]+", (text or "").translate(_LOWER if lower else {}))


def random_text(rng: random.Random, num_words: int, vocab_size: int = 100_000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def create_corpus_df(spark, rows, schema: str = DOCUMENTS_SCHEMA):
    """Create a multi-partition DataFrame, adding `CONFLICTING_COLUMNS` set to their own names."""
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    return create_df(
        spark,
        [(*row, *CONFLICTING_COLUMNS) for row in rows],
        f"{schema}, {extra_schema}",
    ).repartition(3)


def assert_extra_columns_preserved(result_df) -> None:
    assert set(
        collect_rows(result_df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)))
    ) == {CONFLICTING_COLUMNS}


def run_sample_sql(statement: str, scale_factor: str = "sf0.01") -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "labels", "pages"):
            connection.read_parquet(
                f"{sample_dir(scale_factor)}/{name}.parquet"
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def load_sample_texts(scale_factor: str = "sf0.01") -> list[tuple[int, str]]:
    return collect_rows(
        run_sample_sql(
            "SELECT doc_id, text FROM documents ORDER BY doc_id", scale_factor
        )
    )


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


def library_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids
