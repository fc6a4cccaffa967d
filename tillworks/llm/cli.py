"""The command line for training data: run a named corpus query or a job."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tillworks import commands
from tillworks.llm import jobs, queries

QUERIES = (
    queries.url_verdicts,
    queries.page_texts,
    queries.quality_verdicts,
    queries.deduplicated_lines,
    queries.near_duplicate_components,
    queries.language_model_scores,
    queries.nearest_embeddings,
    queries.token_round_trip,
    queries.packed_pieces,
    queries.document_shards,
)
JOBS = (
    jobs.judge_urls,
    jobs.extract_documents,
    jobs.filter_quality,
    jobs.remove_repeated_lines,
    jobs.drop_near_duplicates,
    jobs.score_documents,
    jobs.find_neighbours,
    jobs.encode_documents,
    jobs.pack_sequences,
    jobs.shard_documents,
)

# Help text by parameter name; each name has the same meaning across all jobs and queries.
_OPTION_HELP = {
    "allow": "hosts to allow with their subdomains, each with or without the start of a path",
    "block": "hosts to block with their subdomains, each with or without the start of a path",
    "capacity": "most tokens in a sequence",
    "classes": "number of word classes",
    "count": "neighbours to find for each vector",
    "data_dir": "folder that holds the corpus tables",
    "documents": "table of doc_id and text",
    "embeddings": "table of vec_id and embedding",
    "end_id": "token id that closes each document",
    "labels": "table of doc_id and quality, 0 or 1",
    "min_copies": "copies in the corpus from which a line of any length is kept only once",
    "min_lines": "lines from which a repeated run is deleted",
    "min_score": "lowest quality score to keep",
    "min_words": "words from which a repeated run is deleted",
    "output": "where to publish the result",
    "pages": "table of page_id, url and html",
    "recall": "share of the true neighbours to find",
    "shards": "number of shards",
    "threshold": "Jaccard similarity from which two documents link",
    "tokenizer": "byte-level BPE file of the tokenizers library",
    "training": "table of the texts to learn from",
    "width": "words in a shingle",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all corpus commands."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    return commands.build_parser(
        "tillworks.llm", __doc__, queries_by_name, JOBS, _OPTION_HELP
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command to completion."""
    commands.run(build_parser().parse_args(argv))
