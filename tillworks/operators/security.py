"""Identity and token audits covering checks that the services do not perform themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    when,
    xxhash64,
    zeroifnull,
)

from tillworks.functions import tokens
from tillworks.functions.times import day_of, hour_start
from tillworks.functions.urls import SINGLE_ORDER_PATH
from tillworks.operators import orders
from tillworks.operators.gateway import authorize, verify_tokens
from tillworks.operators.graphs import connected_components, find_nearest_sources
from tillworks.operators.logins import GUEST, filter_accepted_logins
from tillworks.operators.ordered import with_lags
from tillworks.operators.sessions import filter_known_clients
from tillworks.operators.skew import (
    join_lookup,
    materialize_summary,
    deduplicate_requests,
)
from tillworks.sources.tables import materialize


def get_client_addresses(requests: DataFrame) -> DataFrame:
    """Return one (request_id, client_addr) row per gateway request with a known client."""
    return deduplicate_requests(
        filter_known_clients(requests).select("request_id", "client_addr")
    )


def _filter_has_auth_header(requests: DataFrame) -> DataFrame:
    return requests.filter(col("auth_header") != "")


def _filter_invalid_tokens(requests: DataFrame, signing_key: str) -> DataFrame:
    return authorize(_filter_has_auth_header(requests), signing_key).filter(
        col("outcome") == "invalid"
    )


def _filter_valid_tokens(requests: DataFrame, signing_key: str) -> DataFrame:
    return verify_tokens(_filter_has_auth_header(requests), signing_key).filter(
        "token_valid"
    )


def _prefilter_order_calls(requests: DataFrame, order_requests: DataFrame) -> DataFrame:
    """Return request_id, ts and auth_header for a small superset of requests that led to an order.

    Headers make up most of the table, so requests to non-order paths are matched on id alone and
    headers are fetched only for the rare matches. Duplicates are not removed.
    """
    columns = ["request_id", "ts", "auth_header"]
    is_order_path = col("url").contains(SINGLE_ORDER_PATH)
    other_calls = requests.filter(~is_order_path).select(*columns)
    order_request_ids = order_requests.select("request_id").distinct()
    matched_ids = (
        other_calls.select("request_id")
        .distinct()
        .join(order_request_ids, "request_id", "semi")
    )
    matched_calls = join_lookup(
        other_calls,
        materialize_summary(matched_ids, "stray-orders"),
        ["request_id"],
        "semi",
    )
    return requests.filter(is_order_path).select(*columns).union(matched_calls)


def verify_order_identities(
    order_requests: DataFrame, requests: DataFrame, signing_key: str
) -> DataFrame:
    """Compare each accepted order's user with the user in its gateway token.

    The verdict is bypassed, no_valid_token, anonymous, mismatch or match.
    """
    accepted_orders = orders.filter_accepted(order_requests).select(
        "request_id", col("user_name").alias("order_user")
    )
    # Signatures do not compress, so verify tokens first and shuffle only the result.
    calls = verify_tokens(
        _prefilter_order_calls(requests, order_requests), signing_key
    ).select(
        "request_id",
        when(col("ts").isNotNull(), col("token_valid")).alias("token_valid"),
        col("user_name").alias("token_user"),
    )
    joined = deduplicate_requests(accepted_orders).join(
        deduplicate_requests(calls), "request_id", "left"
    )
    verdict = (
        when(col("token_valid").isNull(), "bypassed")
        .when(~col("token_valid"), "no_valid_token")
        .when(col("order_user") == col("token_user"), "match")
        .when(col("order_user") != col("token_user"), "mismatch")
        .otherwise("anonymous")
    )
    return joined.select(
        "request_id", "order_user", "token_user", verdict.alias("verdict")
    )


def summarise_token_failures(requests: DataFrame, signing_key: str) -> DataFrame:
    """The causes behind the gateway's one answer 'Invalid token', per day."""
    return (
        _filter_invalid_tokens(requests, signing_key)
        .select(
            "request_id",
            "client_addr",
            day_of("ts").alias("request_date"),
            col("token_fault").alias("reason"),
        )
        .distinct()
        .groupBy("request_date", "reason")
        .agg(
            count("*").alias("request_count"),
            count_distinct("client_addr").alias("client_count"),
        )
    )


def trace_tokens(requests: DataFrame, logins: DataFrame, signing_key: str) -> DataFrame:
    """Return usage statistics and the issuing login for each valid (user_name, exp) claim pair.

    If a pair has no login, either the login was not recorded or the token was signed elsewhere with
    a leaked key.
    """
    token_uses = _filter_valid_tokens(requests, signing_key).select(
        "request_id", "ts", "user_name", "exp"
    )
    issued_tokens = filter_accepted_logins(logins).select(
        "user_name", "exp", col("request_id").alias("login_request_id")
    )
    # Grouping the union matches null keys and partially aggregates a hot user's rows in each task.
    return (
        token_uses.distinct()
        .unionByName(issued_tokens, allowMissingColumns=True)
        .groupBy("user_name", "exp")
        .agg(
            count("request_id").alias("request_count"),
            F.min("ts").alias("first_used"),
            F.max("ts").alias("last_used"),
            F.min("login_request_id").alias("login_request_id"),
        )
        .filter(col("request_count") > 0)
    )


def _filter_multi_address_tokens(requests: DataFrame) -> DataFrame:
    """Return requests whose token, valid or not, was sent from more than one address."""
    hashed = _filter_has_auth_header(filter_known_clients(requests)).select(
        "request_id",
        "ts",
        "client_addr",
        "auth_header",
        xxhash64(tokens.bearer_token("auth_header")).alias("token_hash"),
    )
    shared_hashes = (
        hashed.groupBy("token_hash")
        .agg(count_distinct("client_addr").alias("addresses"))
        .filter(col("addresses") > 1)
        .select("token_hash")
    )
    return join_lookup(
        hashed,
        materialize_summary(shared_hashes, "travelled-tokens"),
        ["token_hash"],
        "semi",
    )


def find_shared_tokens(requests: DataFrame, signing_key: str) -> DataFrame:
    """Find valid tokens used from multiple addresses and count their address switches.

    Most tokens are used from a single address, so a cheap prefilter drops them before verification.
    """
    fingerprint = tokens.fingerprint(tokens.bearer_token("auth_header"))
    token_uses = (
        _filter_valid_tokens(_filter_multi_address_tokens(requests), signing_key)
        .select(
            fingerprint.alias("token_sha256"),
            "user_name",
            "ts",
            "request_id",
            "client_addr",
        )
        .distinct()
    )
    return (
        with_lags(
            token_uses,
            ["token_sha256"],
            ["ts", "request_id"],
            "client_addr",
            previous=1,
        )
        .groupBy("token_sha256", "user_name")
        .agg(
            count_distinct("client_addr").alias("address_count"),
            count("*").alias("request_count"),
            count_if(col("client_addr") != col("previous")).alias("switch_count"),
        )
        .filter(col("address_count") > 1)
    )


def _get_named_logins(logins: DataFrame) -> DataFrame:
    named_logins = filter_accepted_logins(logins).filter(col("user_name").isNotNull())
    return deduplicate_requests(named_logins.select("request_id", "ts", "user_name"))


def detect_username_spraying(
    logins: DataFrame, requests: DataFrame, min_names: int = 5
) -> DataFrame:
    """Find addresses that log in with at least `min_names` usernames within one clock hour."""
    return (
        _get_named_logins(logins)
        .join(get_client_addresses(requests), "request_id")
        .groupBy("client_addr", hour_start("ts").alias("hour_start"))
        .agg(
            count_distinct("user_name").alias("name_count"),
            count("*").alias("login_count"),
        )
        .filter(col("name_count") >= min_names)
    )


def _build_account_links(logins: DataFrame, requests: DataFrame) -> DataFrame:
    """Return distinct (user_name, client_addr) for personal accounts; the address may be null."""
    return materialize(
        _get_named_logins(logins)
        .filter(~col("user_name").isin("", GUEST))
        .join(get_client_addresses(requests), "request_id", "left")
        .select("user_name", "client_addr")
        .distinct(),
        "account-links",
    )


def cluster_linked_accounts(logins: DataFrame, requests: DataFrame) -> DataFrame:
    """Cluster accounts into connected components linked by shared login addresses."""
    links = _build_account_links(logins, requests)
    # Link users to one anchor user per address, so n users produce n edges instead of all pairs.
    anchors = (
        filter_known_clients(links)
        .groupBy("client_addr")
        .agg(F.min("user_name").alias("anchor"))
    )
    links_with_anchor = join_lookup(links, anchors, ["client_addr"])
    edges = materialize(
        links_with_anchor.groupBy(
            col("user_name").alias("src"), coalesce("anchor", "user_name").alias("dst")
        ).agg(count_if(col("anchor") == col("user_name")).alias("addresses")),
        "account-edges",
    )
    address_counts = edges.filter(col("src") == col("dst")).select(
        col("src").alias("node"), "addresses"
    )
    members = materialize(
        connected_components(edges).join(address_counts, "node", "left"), "clusters"
    )
    clusters = members.groupBy("label").agg(
        F.min("node").alias("cluster_name"),
        count("*").alias("user_count"),
        zeroifnull(F.sum("addresses")).alias("address_count"),
    )
    return join_lookup(members, clusters, ["label"]).select(
        col("node").alias("user_name"), "cluster_name", "user_count", "address_count"
    )


def compute_forgery_exposure(
    logins: DataFrame, requests: DataFrame, signing_key: str
) -> DataFrame:
    """Compute each account's distance, in shared-address hops, to the nearest forgery source.

    A forgery source is an address that sent a token with an unexpected signing algorithm.
    """
    links = _build_account_links(logins, requests)
    # Skip tokens with the login service's own header, which always names the expected algorithm.
    has_issued_header = tokens.has_issued_header(tokens.bearer_token("auth_header"))
    forgery_sources = (
        _filter_invalid_tokens(
            filter_known_clients(requests).filter(~has_issued_header), signing_key
        )
        .filter(col("token_fault") == "algorithm")
        .select(col("client_addr").alias("place"))
        .distinct()
    )
    nearest_sources = find_nearest_sources(
        filter_known_clients(links).toDF("member", "place"), forgery_sources
    ).select(
        col("member").alias("user_name"), "hops", col("source").alias("source_addr")
    )
    return (
        links.select("user_name").distinct().join(nearest_sources, "user_name", "left")
    )
