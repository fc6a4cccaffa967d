"""Command-line interface for running named queries, batch jobs and streaming jobs."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tillworks import commands
from tillworks.jobs import catalog, gateway, ledger, models, orders
from tillworks.plans.index import QUERIES
from tillworks.streaming import catalog as catalog_streams
from tillworks.streaming import gateway as gateway_streams
from tillworks.streaming import orders as order_streams

JOBS = (
    catalog.generate_catalog,
    catalog.publish_catalog,
    catalog.snapshot_catalog,
    catalog.update_catalog,
    catalog.validate_catalog,
    catalog.publish_price_history,
    orders.take_bulk_orders,
    orders.take_versioned_orders,
    orders.take_single_orders,
    orders.publish_order_lines,
    orders.replay_orders,
    ledger.inspect_ledger,
    ledger.import_ledger,
    ledger.salvage_ledger,
    ledger.repair_ledger_files,
    ledger.publish_product_sales,
    ledger.export_ledger,
    ledger.export_ledger_files,
    ledger.compact_ledger,
    ledger.normalize_ledger,
    ledger.restore_ledger,
    gateway.audit_gateway,
    gateway.import_console_log,
    gateway.check_out_bulk_orders,
    gateway.check_out_single_orders,
    gateway.register_tokens,
    gateway.count_active_clients,
    models.train_product_models,
    models.score_products,
    models.train_buyer_models,
    models.score_buyers,
    models.recommend_products,
    models.forecast_traffic,
    order_streams.stream_bulk_orders,
    order_streams.stream_single_orders,
    order_streams.stream_buyer_spend,
    order_streams.stream_ledger_import,
    gateway_streams.stream_request_audit,
    gateway_streams.stream_authorized_orders,
    gateway_streams.stream_auth_alerts,
    catalog_streams.stream_browse_sessions,
    catalog_streams.stream_category_totals,
)

# Keyed by parameter name, which has the same meaning in every job and query that uses it.
_OPTION_HELP = {
    "alerts": "table of alerts to keep current",
    "answers": "table to publish the answers to",
    "audit": "table to write the audit to",
    "batch": "name of this run; a second run under the same name adds nothing",
    "buyers": "table of buyers to keep current",
    "catalog": "table of products to read",
    "catalog_table": "published catalog that gets a new version",
    "categories": "the filters to apply",
    "checkpoint": "folder in which the stream records its progress",
    "clean": "table to publish the sound products to",
    "data_dir": "folder that holds the shop's tables",
    "every": "keep running at this interval, such as '30 seconds'; without it, catch up and stop",
    "folder": "folder or glob pattern of the files to read",
    "follow_catalog": "embed the newest catalog version in each micro-batch",
    "gateway_requests": "table of calls to the gateway",
    "held_out_days": "most recent days to leave out",
    "ids": "the product ids to look up",
    "items": "table of the products in each catalog version",
    "ledger": "table of stored orders",
    "lines": "table to publish the order lines to",
    "log": "folder to publish the access log to",
    "login_requests": "table of calls to the login service",
    "max_seconds_apart": "how far the gateway's and the service's times may differ",
    "min_failures": "refusals in a window that raise an alert",
    "models": "folder of the stored models",
    "order_requests": "table of calls to the order service",
    "orders": "table of orders that refer to their product list by key",
    "output": "where to write the result",
    "product_requests": "table of calls to the product service",
    "products": "table of products to read",
    "quarantine": "table that takes what is rejected",
    "replace": "replace an earlier export, or add to it",
    "routes": "table of the gateway's routes",
    "sessions": "table of sessions to keep current",
    "signing_key": "file that holds the key under which tokens are signed",
    "size": "number of products",
    "sketches": "table of daily sketches to merge into",
    "snapshots": "table of distinct product lists",
    "totals": "table of totals to keep current",
    "updates": "table of changes to products",
    "versions": "table of the times from which each catalog version holds",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    return commands.build_parser("tillworks", __doc__, QUERIES, JOBS, _OPTION_HELP)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command to completion."""
    commands.run(build_parser().parse_args(argv))
