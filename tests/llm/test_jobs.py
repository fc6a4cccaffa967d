"""End-to-end tests for the README's CLI examples, from raw pages to token sequences."""

from __future__ import annotations

import os
import random
import re
import shlex
from pathlib import Path

import numpy as np
import pytest

from tests.llm.support import library_ids, random_text
from tests.support import assert_same_rows, collect_rows, write_rows
from tillworks.llm import cli
from tillworks.llm.queries import read


def read_example_commands() -> list[list[str]]:
    text = Path(cli.__file__).with_name("README.md").read_text().replace("\\\n", " ")
    return [
        shlex.split(line)
        for line in re.findall(r"(?m)^python -m tillworks\.llm (.*)", text)
    ]


def test_every_job_has_an_example():
    job_names = {job.__name__.replace("_", "-") for job in cli.JOBS}
    assert {command for command, *_ in read_example_commands()} == job_names | {"query"}


@pytest.mark.parametrize("command", [[], ["query"], ["judge-urls"]])
def test_help_prints_usage(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command, "--help"])
    assert "usage: tillworks.llm" in capsys.readouterr().out


def test_readme_examples_produce_expected_outputs(spark, tmp_path):
    # The pages, URLs and low-quality texts are synthetic.
    rng = random.Random(1)
    clean = {doc_id: random_text(rng, 150) for doc_id in range(30)}
    low_quality = {
        doc_id: random_text(rng, 150).replace(" ", "### ") for doc_id in range(30, 50)
    }
    unique_text = random_text(rng, 600)
    texts = (
        clean | low_quality | {50: f"{clean[0]} more", 51: f"{unique_text}\n{clean[1]}"}
    )
    urls = {
        0: "http://www.example.org/forum/1",
        1: "http://example.org/",
        2: "http://casino.test",
    }
    pages = [
        (
            doc_id,
            urls.get(doc_id, f"http://site{doc_id}.test"),
            "<nav>Home</nav><p>" + t.replace("\n", "<p>"),
        )
        for doc_id, t in texts.items()
    ]
    labels = [(doc_id, int(doc_id in clean)) for doc_id in range(50)]
    vectors = enumerate([[1.0, 0.0], [1.0, 0.1], [0.0, 1.0]])
    write_rows(
        tmp_path / "in/pages.parquet", pages, "page_id bigint, url string, html string"
    )
    write_rows(tmp_path / "in/labels.parquet", labels, "doc_id bigint, quality int")
    write_rows(
        tmp_path / "in/embeddings.parquet",
        vectors,
        "vec_id int, embedding array<float>",
    )
    (tmp_path / "models").symlink_to(os.environ["TOKENIZER_DIR"])

    for example in read_example_commands():
        cli.main([f"{tmp_path}{arg}" if arg[0] == "/" else arg for arg in example])

    def read_output(name, *columns):
        return collect_rows(read(spark, f"{tmp_path}/out/{name}").select(*columns))

    verdicts = read_output("verdicts", "page_id", "verdict")
    assert sorted(page_id for page_id, verdict in verdicts if verdict == "block") == [
        0,
        2,
    ]
    assert_same_rows(read_output("documents", "doc_id", "text"), texts.items())
    assert_same_rows(read_output("texts", "page_id", "text"), texts.items())
    expected_docs = clean | {51: unique_text}
    assert_same_rows(read_output("unique", "doc_id", "text"), expected_docs.items())
    assert_same_rows(read_output("shards", "doc_id", "text"), expected_docs.items())
    assert_same_rows(
        read_output("scores", "doc_id"), [(doc_id,) for doc_id in expected_docs]
    )
    assert_same_rows(
        read_output("neighbours", "query_id", "vec_id"), [(0, 1), (1, 0), (2, 1)]
    )
    expected_tokens = {
        doc_id: library_ids(text) for doc_id, text in expected_docs.items()
    }
    assert {
        doc_id: list(tokens)
        for doc_id, tokens in read_output("tokens", "doc_id", "ids")
    } == expected_tokens

    pieces = [
        (doc_id, tuple(piece.tolist()))
        for tokens, doc_ids, lengths in read_output(
            "sequences", "ids", "doc_ids", "lengths"
        )
        for doc_id, piece in zip(
            doc_ids, np.split(np.frombuffer(tokens, "<u4"), np.cumsum(lengths))
        )
    ]
    expected_pieces = [
        (doc_id, (*tokens, 50256)[max(end - 1024, 0) : end])
        for doc_id, tokens in expected_tokens.items()
        for end in range(len(tokens) + 1, 0, -1024)
    ]
    assert sorted(pieces) == sorted(expected_pieces)
