"""Registry of all queries and their reference SQL, keyed by query name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillworks.plans import (
    catalog,
    catalog_sql,
    gateway,
    gateway_sql,
    ledger,
    ledger_sql,
    logs,
    logs_sql,
    models,
    orders,
    orders_sql,
    sales,
    sales_sql,
    security,
    security_sql,
    streams,
    streams_sql,
    traffic,
    traffic_sql,
)

_SQL_MODULES = {
    catalog: catalog_sql,
    orders: orders_sql,
    ledger: ledger_sql,
    sales: sales_sql,
    gateway: gateway_sql,
    logs: logs_sql,
    traffic: traffic_sql,
    security: security_sql,
    streams: streams_sql,
    models: None,
}

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _SQL_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getmodule(function) is module
    and name[0] != "_"
}

SQL: dict[str, str] = {
    name: statement
    for name, function in QUERIES.items()
    if (
        statement := getattr(
            _SQL_MODULES[inspect.getmodule(function)], name.upper(), None
        )
    )
}
