"""Fuzzy matching finds every match with little shuffling. Names and typos are synthetic."""

from __future__ import annotations

import itertools

import pytest

from tests.support import (
    assert_same_rows,
    time_at,
    create_df,
    money,
    product,
    sha256,
    measure_query,
)
from tillworks import schemas
from tillworks.operators import matching


def match(spark, texts, names):
    """Match one order per text, priced at 1, to a catalog using each name's index as id and price."""
    orders = [(None, "ann", text, money(1), None, None, time_at()) for text in texts]
    catalog = [product(id, id, name=name) for id, name in enumerate(names)]
    return matching.match_single_orders(
        create_df(spark, orders, schemas.LEDGER_SCHEMA),
        create_df(spark, catalog, schemas.PRODUCTS_SCHEMA),
    )


def find_closest_match(text: str, names: list[str]) -> tuple:
    """Return the closest name's id and edit distance by trying every single-character edit."""
    if text in names:
        return names.index(text), 0
    alphabet = {"", *"".join(names)}
    variants = {
        text[:position] + char + text[position + num_deleted :]
        for position in range(len(text) + 1)
        for num_deleted in (0, 1)
        for char in alphabet
    }
    return next(
        ((id, 1) for id, name in enumerate(names) if name in variants), (None, None)
    )


def assert_closest_matches(matches_df, texts, names):
    closest_matches = ((text, *find_closest_match(text, names)) for text in texts)
    expected = [(text, id, edits, money(id)) for text, id, edits in closest_matches]
    assert_same_rows(
        matches_df.select("product", "product_id", "edits", "catalog_price"), expected
    )


@pytest.mark.parametrize("texts_per_frame", [0, 8, 1_000])
def test_finds_all_single_edits_in_sparse_and_dense_frames(
    spark, as_on_a_cluster, monkeypatch, texts_per_frame
):
    monkeypatch.setattr(matching, "_TEXTS_PER_FRAME", texts_per_frame)
    texts = [
        "".join(text)
        for n in range(1, 8)
        for text in itertools.product("aé😀", repeat=n)
    ]
    names = [*texts[::-47], "é", "a😀"]
    assert_closest_matches(match(spark, texts, names), texts, names)


def test_shuffled_row_count_does_not_grow_with_name_length(spark):
    def count_shuffled_rows(length: int) -> int:
        names = [sha256(str(id))[:length] for id in range(300)]
        typos = [f"{name[:5]}x{name[6:]}" for name in names[:50]]
        return measure_query(spark, lambda: match(spark, typos, names)).shuffled_rows

    assert count_shuffled_rows(60) < 1.1 * count_shuffled_rows(15)


def test_excluding_exact_matches_shuffles_texts_and_names_once(
    spark, as_on_a_cluster, monkeypatch, capsys
):
    captured_dfs = {}
    original_materialize = matching.materialize
    monkeypatch.setattr(
        matching,
        "materialize",
        lambda df, label: original_materialize(
            captured_dfs.setdefault(label, df), label
        ),
    )
    match(spark, ["Pot", "pot", "pit"], ["pot"])
    captured_dfs["inexact-texts"].explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    assert_same_rows(captured_dfs["inexact-texts"], [("pit",)])


def test_dense_frame_avoids_pairwise_comparison(spark):
    suffixes = [chr(0x4E00 + n) for n in range(600)]
    names, texts = (
        [f"lamp {suffix}" for suffix in half]
        for half in (suffixes[:300], suffixes[300:])
    )
    assert (
        measure_query(spark, lambda: match(spark, texts, names)).read_rows
        < 300 * 300 / 4
    )
    assert_closest_matches(match(spark, texts, names), texts, names)


def test_handles_null_blank_duplicate_and_overlong_texts(spark, as_on_a_cluster):
    texts = [None, "", "  ", "a", "Pot", "Pot", " POT ", "pit", "pit", "pot" * 1_000]
    names = [None, "", " ", "pot", "POT", "b", "kettle" * 50]
    assert_same_rows(
        match(spark, texts, names),
        [
            ("", 1, None, None, None, 0),
            ("  ", 1, None, None, None, 0),
            ("a", 1, 5, 1, money(5), 1),
            ("Pot", 2, 3, 0, money(3), 2),
            (" POT ", 1, 3, 0, money(3), 1),
            ("pit", 2, 3, 1, money(3), 2),
            ("pot" * 1_000, 1, None, None, None, 0),
        ],
    )
