"""Token authentication and route resolution for recorded gateway requests.

All decisions are row-level, require no shuffle, and support both streaming and batch DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from posixpath import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    length,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from tillworks.functions import tokens
from tillworks.functions.columns import evaluate_once
from tillworks.functions.times import day_of, epoch_seconds
from tillworks.functions.urls import PUBLIC_PATHS, url_path
from tillworks.operators.sizing import repartition_if_small
from tillworks.operators.skew import join_lookup

# Responses generated by the gateway itself, for authentication failures and unrouted requests.
UNAUTHORIZED = 401
REFUSAL_MESSAGES = {"missing": "Missing token", "invalid": "Invalid token"}
UNROUTED_STATUSES = {"not_found": 404, "method_not_allowed": 405}


def _map_values(column: str, mapping: dict[str, str] | dict[str, int]) -> Column:
    return coalesce(
        *(when(col(column) == key, value) for key, value in mapping.items())
    )


def filter_by_route(requests: DataFrame, method: str, *paths: str) -> DataFrame:
    """Filter requests by method and path. The two cheap predicates are pushed down to the scan."""
    is_candidate = (col("http_method") == method) & col("url").contains(
        commonprefix(paths)
    )
    return requests.filter(is_candidate & url_path().isin(*paths))


def filter_protected(
    requests: DataFrame, public_paths: Sequence[str] = PUBLIC_PATHS
) -> DataFrame:
    """Return the requests that require a token, with a `path` column added."""
    with_path = requests.withColumn("path", evaluate_once(url_path()))
    return with_path.filter(~col("path").isin(list(public_paths)))


def describe_tokens(requests: DataFrame) -> DataFrame:
    """Return non-sensitive token metadata per request: prefix flag, length and fingerprint."""
    return requests.withColumn("token", tokens.bearer_token("auth_header")).select(
        "request_id",
        tokens.has_bearer_prefix("auth_header").alias("had_prefix"),
        length("token").alias("token_length"),
        tokens.fingerprint("token").alias("token_sha256"),
    )


def verify_tokens(requests: DataFrame, signing_key: str) -> DataFrame:
    """Validate each request's token as of its `ts`. Malformed headers never fail the job.

    Adds `token_fault`, which is null for a valid token and otherwise the first applicable error:
    malformed, algorithm, signature, claims, expired or not_yet_valid. Also adds `token_valid` and,
    for valid tokens, the claims `user_name` and `exp`. A correctly signed token is authentic even
    outside its validity period, so `signed_user` and `seconds_left` are populated in that case too.
    """
    return _verify_auth_header(
        repartition_if_small(requests), signing_key, col("auth_header")
    )


def _verify_auth_header(
    requests: DataFrame, signing_key: str, header: Column
) -> DataFrame:
    token = col("_token")
    is_authentic = col("_authentic")
    request_time = epoch_seconds("ts")
    # Nearly all tokens have the login service's exact format and take a codegen fast path.
    # Only the rest fall back to the JSON parser.
    is_plain = col("_plain_claims").isNotNull()
    parsed_columns = {
        "_header_fault": when(~is_plain, tokens.header_error(token)),
        "_claims": coalesce(
            "_plain_claims", when(is_authentic, tokens.read_claims(token))
        ),
    }
    token_error = (
        when(col("_header_fault").isNotNull(), col("_header_fault"))
        .when(~is_authentic, "signature")
        .when(col("_claims").isNull(), "claims")
        .when(col("_claims.expires") <= request_time, "expired")
        .when(col("_claims.starts") > request_time, "not_yet_valid")
    )
    is_valid = col("token_fault").isNull()
    has_trusted_claims = is_valid | col("token_fault").isin("expired", "not_yet_valid")
    return (
        requests.withColumn("_header", header)
        .withColumn("_token", tokens.bearer_token("_header"))
        .withColumn("_signed", tokens.signing_input(token))
        .withColumn(
            "_authentic", token == tokens.sign_token(col("_signed"), signing_key)
        )
        .withColumn(
            "_plain_text", when(is_authentic, tokens.plain_claims_text(col("_signed")))
        )
        .withColumn("_plain_claims", tokens.read_plain_claims(col("_plain_text")))
        .withColumns(parsed_columns)
        .withColumn("token_fault", evaluate_once(token_error))
        .select(
            *requests.columns,
            "token_fault",
            is_valid.alias("token_valid"),
            when(is_valid, col("_claims.user")).alias("user_name"),
            when(is_valid, col("_claims.exp")).alias("exp"),
            when(has_trusted_claims, col("_claims.user")).alias("signed_user"),
            when(has_trusted_claims, col("_claims.expires") - request_time).alias(
                "seconds_left"
            ),
        )
    )


def is_refused() -> Column:
    """Return a predicate that matches the requests rejected by `authorize`."""
    return col("outcome").isin(*REFUSAL_MESSAGES)


def authorize(
    requests: DataFrame,
    signing_key: str,
    public_paths: Sequence[str] = PUBLIC_PATHS,
    verify_public: bool = True,
) -> DataFrame:
    """Add the `verify_tokens` columns, `path`, `outcome` and, if rejected, `status` and `detail`.

    Outcomes, in order of precedence, are public, missing, invalid and allowed. The auth header is
    dropped so that tokens cannot leak downstream. Callers that need no claims on public paths can
    disable `verify_public` to ignore tokens on those paths.
    """
    is_public = col("path").isin(list(public_paths))
    header = col("auth_header")
    with_path = repartition_if_small(requests).withColumn("path", url_path())
    outcome = (
        when(is_public, "public")
        .when(coalesce("auth_header", lit("")) == "", "missing")
        .when(col("token_valid"), "allowed")
        .otherwise("invalid")
    )
    return (
        _verify_auth_header(
            with_path,
            signing_key,
            header if verify_public else when(~is_public, header),
        )
        .withColumn("outcome", evaluate_once(outcome))
        .withColumns(
            {
                "status": when(is_refused(), UNAUTHORIZED),
                "detail": _map_values("outcome", REFUSAL_MESSAGES),
            }
        )
        .drop("auth_header")
    )


def resolve_routes(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """Add `path`, `route_status` and, for matched requests, `service` and `upstream_path`.

    `route_status` is matched, method_not_allowed or not_found. Routes must match exactly.
    """
    target = struct("http_method", struct("service", "upstream_path"))
    routes_by_path = routes.groupBy(col("route_path").alias("path")).agg(
        map_from_entries(collect_set(target)).alias("_targets")
    )
    with_path = (
        requests
        if "path" in requests.columns
        else requests.withColumn("path", url_path())
    )
    matched_route = try_element_at("_targets", col("http_method"))
    route_status = (
        when(col("_targets").isNull(), "not_found")
        .when(matched_route.isNull(), "method_not_allowed")
        .otherwise("matched")
    )
    return join_lookup(with_path, routes_by_path, ["path"]).select(
        *with_path.columns,
        route_status.alias("route_status"),
        matched_route["service"].alias("service"),
        matched_route["upstream_path"].alias("upstream_path"),
    )


def decide(requests: DataFrame, routes: DataFrame, signing_key: str) -> DataFrame:
    """Return each request's gateway error status or the service it was forwarded to.

    Authentication precedes routing, so an unknown path without a token gets 401 rather than 404.
    """
    is_forwarded = col("status").isNull()
    return (
        resolve_routes(authorize(requests, signing_key, verify_public=False), routes)
        .withColumn(
            "status", coalesce("status", _map_values("route_status", UNROUTED_STATUSES))
        )
        .select(
            "request_id",
            day_of("ts").alias("request_date"),
            "http_method",
            "path",
            "outcome",
            "status",
            when(is_forwarded, col("service")).alias("service"),
            when(is_forwarded, col("upstream_path")).alias("upstream_path"),
        )
    )
