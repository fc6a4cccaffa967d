"""Python reference checks for queries that have no reference SQL.

Each check takes the query's result rows and the data directory it ran on.
"""

from __future__ import annotations

import json
import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, time, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from itertools import islice, permutations
from statistics import mean, median
from urllib.parse import unquote

import numpy as np
import pytest

from tests.support import assert_same_rows, collect_rows, run_sql, sha256, token
from tillworks.plans.common_sql import (
    AMOUNT,
    AUDITED,
    CALLS,
    ITEMS_TOTAL,
    LOGINS,
    SHAPE,
)
from tillworks.plans.ledger_sql import FILE_ORDERS
from tillworks.plans.logs_sql import ACCESS_LOG_READ
from tillworks.plans.streams_sql import BULK_ORDER_STREAM

_VIEWS = """
SELECT DISTINCT client_addr, ts, request_id, product_id FROM product_requests
WHERE client_addr IS NOT NULL AND product_id IN (SELECT id FROM products) ORDER BY ALL"""


def _query_rows(data_dir: str, statement: str) -> list[tuple]:
    return collect_rows(run_sql(data_dir, statement))


def page_rank(edge_weights: dict[tuple[int, int], int]) -> dict[int, float]:
    nodes = sorted({node for edge in edge_weights for node in edge})
    if not nodes:
        return {}
    source, target = np.searchsorted(nodes, np.array(list(edge_weights))).T
    weights = np.array(list(edge_weights.values()), dtype=float)
    transition_probs = weights / np.bincount(source, weights)[source]
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(300):
        contributions = 0.85 * np.bincount(
            target, scores[source] * transition_probs, len(nodes)
        )
        scores = contributions + (1 - contributions.sum()) / len(nodes)
    return dict(zip(nodes, scores))


def product_browse_rank(rows, data_dir):
    views = _query_rows(data_dir, _VIEWS)
    edge_weights = Counter(
        (previous[3], current[3])
        for previous, current in zip(views, views[1:])
        if previous[0] == current[0]
        and previous[3] != current[3]
        and current[1] - previous[1] <= timedelta(minutes=30)
    )
    assert len(dict(rows)) == len(rows)
    assert dict(rows) == pytest.approx(page_rank(edge_weights), rel=1e-6)


def _parse_strict_json(text: str):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return [json.loads(text, parse_float=Decimal, parse_constant=reject_constant)]
    except ValueError:
        return None


def _expected_salvaged_row(order: dict) -> tuple:
    def to_string(value):
        is_string_or_null = value is None or isinstance(value, str)
        return (
            value
            if is_string_or_null
            else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        )

    def to_decimal(value, integer_digits):
        is_valid = type(value) in (int, Decimal) and abs(value) < 10**integer_digits
        return (
            Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if is_valid
            else None
        )

    def to_timestamp(value):
        try:
            match = re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{6})?", value)
            return match and datetime.fromisoformat(value)
        except (TypeError, ValueError):
            return None

    items = order.get("products")
    is_item_list = isinstance(items, list) and all(
        isinstance(item, dict | None) for item in items
    )
    return (
        to_string(order.get("user")),
        to_string(order.get("product")),
        to_decimal(order.get("price"), 16),
        len(items) if is_item_list else None,
        to_decimal(order.get("total_price"), 26),
        to_timestamp(order.get("timestamp")),
    )


def _parse_leading_orders(text: str) -> list[dict]:
    end_offsets = [match.end() for match in re.finditer("}", text)]
    candidates = filter(
        None, (_parse_strict_json(text[:end] + "]") for end in reversed(end_offsets))
    )
    return next(
        (
            entries
            for (entries,) in candidates
            if all(isinstance(o, dict) for o in entries)
        ),
        [],
    )


def ledger_salvage(rows, data_dir):
    expected = []
    for name, text in _query_rows(
        data_dir, "FROM ledger_files WHERE file_text IS NOT NULL"
    ):
        if not _parse_strict_json(text):
            orders = enumerate(_parse_leading_orders(text), start=1)
            expected += [
                (name, position, *_expected_salvaged_row(order))
                for position, order in orders
            ]
    assert_same_rows(rows, expected)


def ledger_files_repair_job(rows, data_dir):
    expected = []
    files_sql = "SELECT file_name, coalesce(file_text, '') FROM ledger_files"
    for name, text in _query_rows(data_dir, files_sql):
        (parsed,) = _parse_strict_json(text) or [None]
        if isinstance(parsed, list | dict):
            repair, entries = (
                ("kept", parsed) if isinstance(parsed, list) else ("wrapped", [parsed])
            )
        else:
            entries = _parse_leading_orders(text)
            repair = "salvaged" if entries else "reset"
        orders = [entry for entry in entries if isinstance(entry, dict)]
        null_user_count = sum(order.get("user", "") is None for order in orders)
        item_lists = [
            items
            for order in orders
            if isinstance(items := order.get("products"), list)
        ]
        counts = (
            len(orders),
            null_user_count,
            sum(map(len, orders)),
            sum(map(len, item_lists)),
        )
        expected.append((name, repair, *counts))
    assert_same_rows(rows, expected)


def unanswered_requests(rows, data_dir):
    requests = {row[:2]: row[2:] for row in _query_rows(data_dir, ACCESS_LOG_READ)}
    pending = defaultdict(list)
    latest_request = {}
    crashed = set()
    for file, line_number, line in _query_rows(
        data_dir, "SELECT DISTINCT * FROM gateway_log ORDER BY ALL"
    ):
        if (file, line_number) in requests:
            ts, method, _, path = requests[file, line_number]
            latest_request[file] = (file, line_number, ts, path)
            pending[file, method, path].append(latest_request[file])
        elif response := re.match(
            r'INFO: +[^ ]+ - "([^ ]+) ([^ ]+) HTTP/[^ ]+" \d{3}( |\Z)', line
        ):
            del pending[file, response[1], unquote(response[2].partition("?")[0])][-1:]
        elif line == "Traceback (most recent call last):":
            crashed.add(latest_request.get(file))
    unanswered = (request for stack in pending.values() for request in stack)
    assert_same_rows(rows, [(*request, request in crashed) for request in unanswered])


def ledger_normalize(rows, data_dir):
    expected_sql = f"""
        SELECT len(products), {ITEMS_TOTAL}, count(*), min(ordered_at), max(ordered_at)
        FROM order_ledger WHERE products IS NOT NULL GROUP BY products"""
    assert_same_rows([row[1:] for row in rows], _query_rows(data_dir, expected_sql))
    assert len({row[0] for row in rows} - {None}) == len(rows)


def order_value_quantiles(rows, data_dir):
    amounts_sql = f"""
        SELECT date_trunc('month', ordered_at)::DATE, {SHAPE}, list_sort(list({AMOUNT}))
        FROM order_ledger WHERE {AMOUNT} IS NOT NULL GROUP BY ALL"""
    amounts = {
        (month, order_type): values
        for month, order_type, values in _query_rows(data_dir, amounts_sql)
    }
    assert_same_rows(
        [row[:3] for row in rows], [(*key, len(v)) for key, v in amounts.items()]
    )
    for month, order_type, count, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            lower_rank = bisect_left(amounts[month, order_type], estimate)
            upper_rank = bisect_right(amounts[month, order_type], estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.002) * count + 1
                and upper_rank >= (quantile - 0.002) * count - 1
            )


def _one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    prefix_len = next(
        (n for n, pair in enumerate(zip(shorter, longer)) if pair[0] != pair[1]),
        len(shorter),
    )
    return (
        longer[prefix_len + 1 :]
        == shorter[prefix_len + (len(shorter) == len(longer)) :]
    )


@cache
def _build_product_matcher(data_dir):
    """Return a function that maps a product name to its catalog ID, edit distance and price."""

    def normalize(text):
        return " ".join(filter(None, (text or "").lower().split(" ")))

    products_by_name = {}
    for id, name, price in _query_rows(
        data_dir, "SELECT id, name, price FROM products ORDER BY id"
    ):
        products_by_name.setdefault(normalize(name), (id, price))
    products_by_name.pop("", None)

    @cache
    def match_product(raw_name):
        normalized = normalize(raw_name)
        fuzzy_matches = (
            product
            for name, product in products_by_name.items()
            if normalized
            and abs(len(name) - len(normalized)) < 2
            and _one_edit_apart(name, normalized)
        )
        id, list_price = products_by_name.get(normalized) or next(
            fuzzy_matches, (None, None)
        )
        return (
            id,
            None if id is None else int(normalized not in products_by_name),
            list_price,
        )

    return match_product


def single_order_catalog_match(rows, data_dir):
    prices_sql = """
        SELECT product, list(price) FROM order_ledger
        WHERE products IS NULL AND product IS NOT NULL GROUP BY product"""
    expected = []
    for raw_name, prices in _query_rows(data_dir, prices_sql):
        id, edit_distance, list_price = _build_product_matcher(data_dir)(raw_name)
        underpaid_count = sum(
            None not in (paid, list_price) and paid < list_price for paid in prices
        )
        expected.append(
            (raw_name, len(prices), id, edit_distance, list_price, underpaid_count)
        )
    assert_same_rows(rows, expected)


def product_sales_job(rows, data_dir):
    ledger_sql = (
        "SELECT user_name, product, price, ordered_at, products FROM order_ledger"
    )
    valid_files_sql = f"WITH {FILE_ORDERS} SELECT file_text FROM sound_files NATURAL JOIN ledger_files"
    orders = _query_rows(data_dir, ledger_sql)
    for (parsed,) in (
        _parse_strict_json(text) for (text,) in _query_rows(data_dir, valid_files_sql)
    ):
        for order in parsed if isinstance(parsed, list) else [parsed]:
            user, product_name, price, _, _, ts = _expected_salvaged_row(order)
            orders.append((user, product_name, price, ts, order.get("products")))
    line_items = defaultdict(list)
    for user, product_name, price, ts, items in orders:
        month = ts and ts.date().replace(day=1)
        if items is None:
            line_items[month, _build_product_matcher(data_dir)(product_name)[0]].append(
                ("single", user, price or 0)
            )
        for item in (item for item in items or () if item is not None):
            line_items[month, item.get("id")].append(
                ("bulk", user, _expected_salvaged_row(item)[2] or 0)
            )
    categories = dict(_query_rows(data_dir, "SELECT id, category FROM products"))
    expected = []
    for (month, id), group in line_items.items():
        order_types, users, prices = zip(*group)
        counts = (
            order_types.count("single"),
            order_types.count("bulk"),
            len(set(users) - {None}),
        )
        expected.append((month, id, categories.get(id), *counts, sum(prices)))
    assert_same_rows(rows, expected)


def products_bought_together(rows, data_dir):
    orders_sql = "SELECT user_name, product FROM order_ledger WHERE products IS NULL"
    baskets = defaultdict(set)
    for user, product_name in _query_rows(data_dir, orders_sql):
        if (
            user is not None
            and (id := _build_product_matcher(data_dir)(product_name)[0]) is not None
        ):
            baskets[user].add(id)
    item_counts = Counter(id for ids in baskets.values() for id in ids)
    pair_counts = Counter(
        pair for ids in baskets.values() for pair in permutations(ids, 2)
    )
    expected = [
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            count / item_counts[a],
            count * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= 3
    ]
    assert_same_rows(rows, expected)


def login_token_register(rows, data_dir):
    logins_sql = f"""
        WITH {LOGINS} SELECT DISTINCT request_id, user_name, exp, body
        FROM accepted_logins JOIN login_requests USING (request_id)"""
    expected = [
        (request_id, user_name, exp, sha256(token({"user": user, "exp": exp})))
        for request_id, user_name, exp, body in _query_rows(data_dir, logins_sql)
        for user in [json.loads(body).get("username", "guest")]
    ]
    assert_same_rows(rows, expected)


def active_clients_approx(rows, data_dir):
    daily_clients_sql = """
        SELECT ts::DATE, list(DISTINCT client_addr) FROM gateway_requests
        WHERE client_addr IS NOT NULL GROUP BY ALL"""
    clients_by_day = dict(_query_rows(data_dir, daily_clients_sql))
    assert sorted(row[0] for row in rows) == sorted(clients_by_day)
    for day, *estimates in rows:
        for window_days, estimate in zip((1, 7, 28), estimates):
            active_clients = set().union(
                *(
                    clients_by_day.get(day - timedelta(n), ())
                    for n in range(window_days)
                )
            )
            assert abs(estimate - len(active_clients)) <= max(
                2, 0.05 * len(active_clients)
            )


def _load_account_links(data_dir):
    links_sql = f"""
        WITH {LOGINS}, {CALLS} SELECT user_name, client_addr
        FROM accepted_logins LEFT JOIN calls USING (request_id)
        WHERE user_name NOT IN ('', 'guest')"""
    addrs_by_user = defaultdict(set)
    users_by_addr = defaultdict(set)
    for user, addr in _query_rows(data_dir, links_sql):
        addrs_by_user[user] |= {addr} - {None}
        users_by_addr[addr].add(user)
    return addrs_by_user, users_by_addr


def _compute_hop_distances(start, addrs_by_user, users_by_addr):
    """Return the hop count of every reachable user, counting the users in `start` as hop 1."""
    hops, frontier, level = {}, set(start), 1
    while frontier:
        hops.update(dict.fromkeys(frontier, level))
        addrs = set().union(*(addrs_by_user[user] for user in frontier))
        frontier, level = (
            set().union(*(users_by_addr[addr] for addr in addrs)) - set(hops),
            level + 1,
        )
    return hops


def linked_accounts(rows, data_dir):
    addrs_by_user, users_by_addr = _load_account_links(data_dir)
    expected = {}
    for root in sorted(addrs_by_user):
        if root not in expected:
            component = _compute_hop_distances([root], addrs_by_user, users_by_addr)
            addrs = set().union(*(addrs_by_user[user] for user in component))
            expected.update(
                {user: (user, root, len(component), len(addrs)) for user in component}
            )
    assert_same_rows(rows, expected.values())


def forgery_exposure_hops(rows, data_dir):
    addrs_by_user, users_by_addr = _load_account_links(data_dir)
    forgery_sources_sql = f"""
        WITH {AUDITED} SELECT DISTINCT client_addr FROM audited
        WHERE outcome = 'invalid' AND fault = 'algorithm' AND client_addr IS NOT NULL"""
    distances = defaultdict(list)
    for (source,) in _query_rows(data_dir, forgery_sources_sql):
        for user, hops in _compute_hop_distances(
            users_by_addr[source], addrs_by_user, users_by_addr
        ).items():
            distances[user].append((hops, source))
    assert_same_rows(
        rows,
        [(user, *min(distances[user], default=(None, None))) for user in addrs_by_user],
    )


def bulk_order_live_catalog_stream(rows, data_dir):
    assert_same_rows(
        rows, [(*row, 0) for row in _query_rows(data_dir, BULK_ORDER_STREAM)]
    )


def buyer_segments(rows, data_dir):
    rfm_sql = f"""
        SELECT user_name, (SELECT max(ordered_at)::DATE FROM order_ledger) - max(ordered_at)::DATE,
            count(*), coalesce(sum({AMOUNT}), 0)
        FROM order_ledger WHERE user_name IS NOT NULL GROUP BY user_name"""
    assert_same_rows([row[:4] for row in rows], _query_rows(data_dir, rfm_sql))
    labels = np.array([row[4] for row in rows])
    assert set(labels) <= set(range(5))
    if len({row[1:4] for row in rows}) >= 100:
        features = np.log1p(
            np.array([row[1:4] for row in rows], dtype=float).clip(min=0)
        )
        features = (features - features.mean(axis=0)) / features.std(axis=0).clip(
            min=1e-12
        )
        assert set(labels) == set(range(5))
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(5)]
        )
        distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == labels).mean() >= 0.95
        assert ((features - centroids[labels]) ** 2).sum() <= 0.45 * (features**2).sum()


def repeat_purchase_model(rows, data_dir):
    outcomes_sql = """
        SELECT user_name, count(*) FILTER (NOT is_recent) AS earlier, bool_or(is_recent)
        FROM (SELECT *, max(ordered_at::DATE) OVER () - ordered_at::DATE < 28 AS is_recent
            FROM order_ledger)
        WHERE user_name IS NOT NULL GROUP BY user_name HAVING earlier > 0"""
    assert_same_rows([row[:3] for row in rows], _query_rows(data_dir, outcomes_sql))
    assert all(0 <= row[3] <= 1 for row in rows)
    positive_probs = np.array([prob for *_, repurchased, prob in rows if repurchased])
    negative_probs = np.array(
        [prob for *_, repurchased, prob in rows if not repurchased]
    )
    if min(len(positive_probs), len(negative_probs)) >= 100:
        assert (1 + np.sign(positive_probs[:, None] - negative_probs).mean()) / 2 >= 0.7
        assert (
            abs(mean(row[3] for row in rows) - len(positive_probs) / len(rows)) <= 0.15
        )


def _check_train_test_split(rows, data_dir, label, is_labelled):
    expected_sql = f"""
        SELECT id, {label}, CASE WHEN {is_labelled} AND id % 5 = 0 THEN 'test'
            WHEN {is_labelled} THEN 'train' ELSE 'unlabelled' END FROM products"""
    assert_same_rows([row[:3] for row in rows], _query_rows(data_dir, expected_sql))
    train_labels = [row[1] for row in rows if row[2] == "train"]
    assert all((row[3] is None) == (not train_labels) for row in rows)
    return train_labels, [(row[1], row[3]) for row in rows if row[2] == "test"]


def product_category_model(rows, data_dir):
    train_labels, test_pairs = _check_train_test_split(
        rows, data_dir, "category", "category <> ''"
    )
    assert {row[3] for row in rows} <= {*train_labels, None}
    if len(test_pairs) >= 400:
        ((majority_class, _),) = Counter(train_labels).most_common(1)
        errors = sum(actual != predicted for actual, predicted in test_pairs)
        assert errors <= sum(actual != majority_class for actual, _ in test_pairs) / 2


def product_price_model(rows, data_dir):
    train_labels, test_pairs = _check_train_test_split(
        rows, data_dir, "price", "price > 0"
    )
    assert not train_labels or all(0 < row[3] < math.inf for row in rows)
    if len(test_pairs) >= 400:
        median_price = median(train_labels)
        error = mean(
            abs(math.log(predicted / float(actual))) for actual, predicted in test_pairs
        )
        assert error <= 0.7 * mean(
            abs(math.log(median_price / actual)) for actual, _ in test_pairs
        )


def product_recommendations(rows, data_dir):
    ((last_day,),) = _query_rows(data_dir, "SELECT max(ts)::DATE FROM product_requests")
    train_views = defaultdict(set)
    holdout_views = defaultdict(set)
    recommendations = defaultdict(list)
    for client, ts, _, id in _query_rows(data_dir, _VIEWS):
        (holdout_views if (last_day - ts.date()).days < 7 else train_views)[client].add(
            id
        )
    viewer_counts = Counter(id for ids in train_views.values() for id in ids)
    for client, *entry in sorted(rows):
        recommendations[client].append(entry)
    assert set(recommendations) <= set(train_views)

    popular_ids = sorted(viewer_counts, key=lambda id: (-viewer_counts[id], id))
    hits = baseline_hits = 0
    for client, seen_ids in train_views.items():
        ranks, ids, scores = (
            map(list, zip(*recommendations[client]))
            if recommendations[client]
            else ([], [], [])
        )
        assert ranks == list(range(1, min(10, len(viewer_counts) - len(seen_ids)) + 1))
        assert len(set(ids) - seen_ids) == len(ids) and all(
            id in viewer_counts for id in ids
        )
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
        relevant_ids = holdout_views.get(client, set())
        hits += len(relevant_ids.intersection(ids))
        baseline_ids = islice((id for id in popular_ids if id not in seen_ids), 10)
        baseline_hits += len(relevant_ids.intersection(baseline_ids))
    if len(set(train_views) & set(holdout_views)) >= 1000:
        assert hits > baseline_hits


def traffic_forecast(rows, data_dir):
    hourly_counts_sql = (
        f"WITH {CALLS} SELECT date_trunc('hour', ts), count(*) FROM calls GROUP BY ALL"
    )
    counts = dict(_query_rows(data_dir, hourly_counts_sql))
    if not counts:
        assert not rows
        return
    start = datetime.combine(max(counts).date() - timedelta(6), time())
    hours = [start + timedelta(hours=n) for n in range(168)]
    assert_same_rows(
        [row[:2] for row in rows], [(hour, counts.get(hour, 0)) for hour in hours]
    )
    train_total = sum(count for hour, count in counts.items() if hour < start)
    assert all(0 <= row[2] <= train_total for row in rows)
    if train_total >= 100_000:
        hourly_mean = train_total / (24 * (start.date() - min(counts).date()).days)
        error = sum(abs(count - forecast) for _, count, forecast in rows)
        assert error <= 0.6 * sum(abs(count - hourly_mean) for _, count, _ in rows)


def client_anomaly_scores(rows, data_dir):
    daily_stats_sql = f"""
        WITH {AUDITED}
        SELECT client_addr, ts::DATE, count(*), max(in_minute), count(*) - count(service),
            count(status)
        FROM (
            SELECT *, count(*) OVER (PARTITION BY client_addr, date_trunc('minute', ts)) in_minute
            FROM (SELECT DISTINCT * FROM audited WHERE client_addr IS NOT NULL)
        ) AS g
        LEFT JOIN gateway_routes AS r ON r.route_path = g.path AND r.http_method = g.http_method
        GROUP BY ALL"""
    assert_same_rows([row[:6] for row in rows], _query_rows(data_dir, daily_stats_sql))
    for *_, rate_score, path_score, token_score, score, main_signal in rows:
        signals = {"pace": rate_score, "path": path_score, "token": token_score}
        assert all(0 <= signal < math.inf for signal in signals.values())
        assert score == pytest.approx(math.hypot(*signals.values()))
        assert signals.get(main_signal, 0) == max(signals.values())
