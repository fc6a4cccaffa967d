"""Classify URLs with allow/block rules, falling back to a model of their host and path words.

Names such as `freebetsonline` are segmented into the most likely words under a unigram model, and
a multinomial naive Bayes model scores the words. Word counts and model weights remain DataFrames,
so neither has a size limit, and each distinct host, path and name is processed once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    least,
    lit,
    log,
    lower,
    map_from_entries,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sequence,
    stack,
    struct,
    substr,
    tanh,
    translate,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillworks.llm.arrays import as_binaries, lengths_to_offsets
from tillworks.llm.text import iter_batch_slices
from tillworks.operators.skew import join_lookup
from tillworks.sources.tables import materialize

# Terms that indicate gambling, pornography, pill-selling, piracy, spam and tracking sites.
BLOCKED_TERMS = (
    *"bets betting casino gambling jackpot lottery poker roulette slots".split(),
    *"adult erotic escort hentai porn xxx".split(),
    *"cialis pills steroids viagra".split(),
    *"keygen torrent warez".split(),
    *"ads adserver malware payday phishing scam spam".split(),
)

_MAX_WORD_LENGTH = 24
# Assume 1% of words are out of vocabulary, with each letter drawn uniformly from a-z.
_UNKNOWN_COST = math.log(100)
_LETTER_COST = math.log(26)
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """An allow or block `verdict` for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = ""


class UrlModel(NamedTuple):
    """Log odds of blocking: a `prior`, plus a `weight` for each (`field`, `word`) pair."""

    prior: float
    weights: DataFrame


def parse_host_and_path(url_col: str = "url") -> list[Column]:
    """Extract the ASCII-lowercased host and the path after the first `://`, or empty strings."""
    url, pattern = coalesce(url_col, lit("")), "://([^/?#]*)([^?#]*)"
    host = translate(regexp_extract(url, pattern, 1), _UPPER, _UPPER.lower())
    return [host.alias("host"), regexp_extract(url, pattern, 2).alias("path")]


def count_words(texts_df: DataFrame, known_words: Sequence[str] = ()) -> DataFrame:
    """Count runs of the letters a-z in the lowercased `text` column, returning (word, count).

    Hostname labels are excluded; otherwise each concatenated name would become a word itself.
    Each of the `known_words` gets a count of at least 1/10,000 of the total.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in iter_batch_slices(batches, 8 * 2**20):
            texts = texts.lowered()
            is_letter = texts.within("a", "z")
            starts, ends, _ = texts.runs(is_letter)
            tokens = as_binaries(
                texts.data[is_letter], lengths_to_offsets(ends - starts)
            )
            data = np.pad(texts.data, (0, 2))
            is_letter = np.pad(is_letter, (0, 2))
            is_letter[texts.offsets] = False
            is_host_label = (data[ends] == ord(".")) & is_letter[ends + 1]
            counts = tokens.filter(~is_host_label).value_counts()
            words = counts.field("values").cast(pa.string())
            batch = pa.record_batch({"word": words, "count": counts.field("counts")})
            yield batch.filter(pc.less_equal(pc.binary_length(words), _MAX_WORD_LENGTH))

    partial_counts = texts_df.select("text").mapInArrow(
        count_batches, "word string, count long"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    total = counts.agg(F.sum("count")).first()[0] or 0
    is_known = col("word").isin(*known_words)
    observed = dict(counts.filter(is_known).collect())
    known_counts = [
        (word, max(observed.get(word, 1), total // 10_000)) for word in set(known_words)
    ]
    return counts.filter(~is_known).union(
        texts_df.sparkSession.createDataFrame(known_counts, counts.schema)
    )


def viterbi_split(name: str, counts: dict[str, int], total: int) -> list[str]:
    """Segment `name` into its most likely word sequence, given unigram counts of its substrings."""
    costs, backpointers = [0.0], [0]

    def compute_path_cost(start: int, end: int) -> float:
        count = counts.get(name[start:end])
        word_cost = (
            math.log(total / count)
            if count
            else _UNKNOWN_COST + _LETTER_COST * (end - start)
        )
        return costs[start] + word_cost

    for end in range(1, len(name) + 1):
        cost, start = min(
            (compute_path_cost(s, end), s)
            for s in range(max(0, end - _MAX_WORD_LENGTH), end)
        )
        costs.append(cost)
        backpointers.append(start)
    words, end = [], len(name)
    while end:
        words.append(name[backpointers[end] : end])
        end = backpointers[end]
    return words[::-1]


def _segment_names(names: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Segment each distinct `name` into `words`, joining its substrings to `lexicon` for counts."""
    total = lexicon.agg(F.sum("count")).first()[0] or 0
    names = materialize(
        names.distinct().withColumn("key", xxhash64("name")), "url-names"
    )
    max_length = least(lit(_MAX_WORD_LENGTH), octet_length("name") - col("start") + 1)
    substrings = (
        names.select("key", col("name").cast("binary"))
        .withColumn("start", explode(sequence(lit(1), octet_length("name"))))
        .withColumn("length", explode(sequence(lit(1), max_length)))
        .select("key", substr("name", "start", "length").cast("string").alias("word"))
    )
    lattices = (
        join_lookup(substrings, lexicon, ["word"], "inner")
        .groupBy("key")
        .agg(map_from_entries(collect_set(struct("word", "count"))).alias("counts"))
    )

    @arrow_udf("array<string>")
    def segment(texts: pa.Array, counts: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), counts.to_pylist())
        words = [
            viterbi_split(name, dict(entries or ()), total) for name, entries in pairs
        ]
        return pa.array(words, pa.list_(pa.string()))

    words = segment("name", "counts").alias("words")
    return names.join(lattices, "key", "left").select("name", words)


def tokenize_urls(urls: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Tokenize the hosts and paths in the `url` column into distinct (field, part, word) rows.

    Runs of letters are segmented using `lexicon` (word, count); digits and symbols are delimiters.
    """
    host, path = parse_host_and_path()
    parts = urls.select(stack(lit(2), lit("host"), host, lit("path"), path))
    letter_runs = regexp_extract_all(lower("part"), lit("[a-z]+"), 0)
    names = (
        parts.toDF("field", "part").distinct().withColumn("name", explode(letter_runs))
    )
    names = materialize(names, "url-parts")
    segments = materialize(
        _segment_names(names.select("name"), lexicon), "url-segments"
    )
    url_words = join_lookup(names, segments, ["name"], "inner")
    url_words = url_words.select("field", "part", explode("words").alias("word"))
    return materialize(url_words.distinct(), "url-words")


def _join_url_parts(df: DataFrame, part_values: DataFrame, column: str) -> DataFrame:
    """Add `host_<column>` and `path_<column>` from a lookup table keyed by (field, part)."""
    for field in ("host", "path"):
        field_values = part_values.filter(col("field") == field)
        lookup = field_values.select(
            col("part").alias(field), col(column).alias(f"{field}_{column}")
        )
        df = join_lookup(df, materialize(lookup, f"url-{field}s"), [field])
    return df


def label_by_terms(
    urls: DataFrame, url_words: DataFrame, terms: Sequence[str] = BLOCKED_TERMS
) -> DataFrame:
    """Weakly label each `url` as `blocked` if its host has a term, in place of reviewed labels."""
    matches = url_words.filter((col("field") == "host") & col("word").isin(*terms))
    blocked_hosts = matches.select(
        col("part").alias("host"), lit(True).alias("blocked")
    ).distinct()
    url_hosts = urls.select("url", parse_host_and_path()[0])
    labelled = join_lookup(
        url_hosts, materialize(blocked_hosts, "marked-hosts"), ["host"]
    )
    return labelled.select("url", col("blocked").isNotNull().alias("blocked"))


def fit_url_model(
    labelled: DataFrame, url_words: DataFrame, smoothing: float = 0.01
) -> UrlModel:
    """Fit multinomial naive Bayes to `labelled` (url, blocked) and its `tokenize_urls` output.

    Host words and path words have separate distributions. Each host or path counts once per label,
    so that a single large site does not dominate. Null labels are ignored.
    """
    examples = labelled.dropna(subset="blocked").select(
        "blocked", *parse_host_and_path()
    )
    parts = materialize(
        examples.unpivot("blocked", None, "field", "part").distinct(), "url-labels"
    )
    labels = {"bad": col("blocked"), "good": ~col("blocked")}
    count_exprs = [
        count_if(condition).alias(label) for label, condition in labels.items()
    ]
    counts = (
        parts.join(url_words, ["field", "part"])
        .groupBy("field", "word")
        .agg(*count_exprs)
    )
    counts = materialize(counts, "url-word-counts")
    totals = counts.groupBy("field").agg(
        *(F.sum(label).alias(f"all_{label}") for label in labels)
    )

    def log_likelihood(label: str) -> Column:
        # Smooth towards the pooled frequency so that words favouring neither class stay neutral.
        pooled_freq = (col("bad") + col("good")) / (col("all_bad") + col("all_good"))
        class_freq = coalesce(try_divide(label, f"all_{label}"), pooled_freq)
        return log((1 - smoothing) * class_freq + smoothing * pooled_freq)

    weight = (log_likelihood("bad") - log_likelihood("good")).alias("weight")
    weights = counts.join(broadcast(totals), "field").select("field", "word", weight)
    host_counts = parts.filter(col("field") == "host").agg(*count_exprs).first()
    return UrlModel(
        math.log((host_counts.bad + 1) / (host_counts.good + 1)),
        materialize(weights, "url-model"),
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching rule as a (rule, verdict) struct. Block rules win ties."""
    host, path = col("host"), col("path")
    ranked = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    matches = (
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in ranked
    )
    return coalesce(*matches, lit(None)).cast("struct<rule string, verdict string>")


def classify_urls(
    pages: DataFrame,
    url_words: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
) -> DataFrame:
    """Add host, path, rule, verdict and `block_score` for each `url`, given `tokenize_urls` output.

    The longest matching rule sets the verdict. If none matches, the URL is blocked when the model's
    probability exceeds 0.5. Unseen words carry no weight, and a null or malformed URL, whose host
    and path are empty, gets the prior. All rows are kept, including duplicates. Existing columns
    with the output names are replaced. Empty input produces empty output.
    """
    word_weights = join_lookup(url_words, model.weights, ["field", "word"], "inner")
    part_weights = word_weights.groupBy("field", "part").agg(
        F.sum("weight").alias("weight")
    )
    row = (
        struct("*")
        .dropFields("host", "path", "rule", "verdict", "block_score")
        .alias("row")
    )
    scored = _join_url_parts(
        pages.select(row, *parse_host_and_path()), part_weights, "weight"
    )
    log_odds = model.prior + zeroifnull("host_weight") + zeroifnull("path_weight")
    matched_rule = _longest_matching_rule(rules)
    verdict = coalesce(
        matched_rule["verdict"], when(log_odds > 0, "block").otherwise("allow")
    )
    return scored.select(
        "row.*",
        "host",
        "path",
        matched_rule["rule"].alias("rule"),
        verdict.alias("verdict"),
        (0.5 + 0.5 * tanh(log_odds / 2)).alias("block_score"),
    )
