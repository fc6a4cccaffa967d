"""Gateway paths, service endpoints and column expressions for parsing URLs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, regexp_extract, try_url_decode

# Gateway paths. Public paths do not require a token.
LOGIN_PATH = "/api/auth/login"
PRODUCTS_PATH = "/api/products"
SINGLE_ORDER_PATH = "/api/orders"
BULK_ORDER_PATH = "/api/orders/bulk-auto"
ORDER_PATHS = (SINGLE_ORDER_PATH, BULK_ORDER_PATH)
PUBLIC_PATHS = (LOGIN_PATH, "/favicon.ico")

# Backend service endpoints.
LOGIN_ENDPOINT = "/login"
SINGLE_ENDPOINT = "/orders"
BULK_ENDPOINT = "/orders/bulk-auto"


def url_path(url: Column | str = "url") -> Column:
    """Extract the raw path between scheme://host and any '?' or '#', or an empty string if absent.

    `parse_url` is not used because it cannot parse paths that contain spaces.
    """
    return regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)


def query_parameter(name: str, url: Column | str = "url") -> Column:
    """Return the last value of a query parameter, URL-decoded, or an empty string if absent.

    A value with invalid percent-encoding is returned unchanged.
    """
    pattern = rf"^[^?#]*+\?(?:[^#]*&)?{re.escape(name)}=([^&#]*+)"
    value = regexp_extract(url, pattern, 1)
    return coalesce(try_url_decode(value), value)
