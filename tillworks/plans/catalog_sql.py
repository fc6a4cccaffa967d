"""DuckDB SQL equivalents of the queries in `tillworks.plans.catalog`."""

from tillworks.plans.common_sql import UPDATED_CATALOG

CATALOG_GENERATE = """
WITH numbered AS (
    SELECT id,
        ['Electronics', 'Accessories', 'Home', 'Sports', 'Fashion'][(id - 1) % 5 + 1] AS category,
        ['Acme', 'Nova', 'Zenith', 'Pulse', 'Orion', 'Vertex', 'Atlas', 'Luna'][(id - 1) % 8 + 1]
            AS brand
    FROM (SELECT unnest(generate_series(1, greatest(count(*), 500))) AS id FROM products)
)
SELECT id, category || ' Item ' || id AS name, (20 + 17 * id % 980)::DECIMAL(18,2) AS price,
    category, brand, 5 + 11 * id % 95 AS stock, (30 + 13 * id % 20) / 10 AS rating,
    'Sample ' || lower(category) || ' product number ' || id || '.' AS description
FROM numbered"""

CATALOG_SCAN = (
    "SELECT id, name, price, category, brand, stock, rating, description FROM products"
)

CATALOG_COUNT = "SELECT count(*) AS total_products FROM products"

CATALOG_TOTAL_PRICE = (
    "SELECT coalesce(sum(price), 0)::DECIMAL(28,2) AS total_price FROM products"
)

CATALOG_SNAPSHOT = (
    "SELECT row_number() OVER (ORDER BY id) AS item_no, * FROM bulk_catalog"
)

PRODUCTS_BY_CATEGORY = """
SELECT wanted, products.*
FROM (VALUES ('Kitchen'), ('Boats'), ('')) AS filters(wanted)
JOIN products ON wanted = '' OR wanted = category"""

PRODUCT_BY_ID = """
SELECT wanted_id, products.*, CASE WHEN id IS NULL THEN 'Not found' END AS error
FROM (VALUES (42::BIGINT), (-1)) AS wanted(wanted_id) LEFT JOIN products ON id = wanted_id"""

PRODUCT_LOOKUP = """
SELECT request_id, product_id, p.* EXCLUDE (id), CASE WHEN id IS NULL THEN 'Not found' END AS error
FROM product_requests LEFT JOIN products AS p ON id = product_id
WHERE product_id IS NOT NULL"""

PRODUCT_REQUEST_ANSWERS = """
WITH lists AS (
    SELECT wanted, count(id) AS result_count, sum(price) AS price, min(id) AS first_id
    FROM (SELECT DISTINCT coalesce(category, '') AS wanted FROM product_requests)
    LEFT JOIN products ON wanted = '' OR wanted = category
    GROUP BY wanted
)
SELECT request_id, 'lookup' AS kind, (id IS NOT NULL)::BIGINT AS result_count,
    coalesce(price, 0)::DECIMAL(28,2) AS total_price, id AS first_id,
    CASE WHEN id IS NULL THEN 'Not found' END AS error
FROM product_requests LEFT JOIN products ON id = product_id
WHERE product_id IS NOT NULL
UNION ALL
SELECT request_id, 'list', result_count, coalesce(price, 0)::DECIMAL(28,2), first_id, NULL
FROM product_requests JOIN lists ON wanted = coalesce(category, '')
WHERE product_id IS NULL"""

CATALOG_FACETS = """
SELECT ['both', 'category', 'brand', 'all'][grouping(category, brand) + 1] AS grain,
    category, brand, count(*) AS total_products, count(*) FILTER (stock > 0) AS in_stock,
    coalesce(sum(price), 0)::DECIMAL(28,2) AS total_price, min(price) AS min_price,
    max(price) AS max_price, avg(rating) FILTER (rating BETWEEN 0 AND 5) AS mean_rating
FROM products GROUP BY CUBE (category, brand)"""

CATALOG_VALIDATE = """
WITH variants AS (
    SELECT category FROM products WHERE trim(category, ' ') <> '' GROUP BY category
    QUALIFY row_number() OVER (
        PARTITION BY lower(trim(category, ' ')) ORDER BY count(*) DESC, category) > 1
)
SELECT id, 'no_name' AS problem FROM products WHERE coalesce(trim(name, ' '), '') = ''
UNION ALL SELECT id, 'no_category' FROM products WHERE coalesce(trim(category, ' '), '') = ''
UNION ALL SELECT id, 'no_price' FROM products WHERE price IS NULL
UNION ALL SELECT id, 'bad_price' FROM products WHERE price <= 0
UNION ALL SELECT id, 'bad_stock' FROM products WHERE stock < 0
UNION ALL SELECT id, 'bad_rating' FROM products WHERE isnan(rating) OR rating < 0 OR rating > 5
UNION ALL SELECT id, 'category_variant' FROM products JOIN variants USING (category)"""

CATALOG_UPSERT = f"WITH {UPDATED_CATALOG} SELECT * FROM updated_catalog"

PRODUCT_PRICE_HISTORY = """
WITH states AS (
    SELECT id, changed_at, NOT is_delete AS present, CASE WHEN NOT is_delete THEN price END AS price
    FROM product_updates
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY update_id DESC) = 1
    UNION ALL SELECT id, NULL, true, price FROM products
),
changes AS (
    SELECT * FROM states
    WINDOW in_time AS (PARTITION BY id ORDER BY changed_at NULLS FIRST)
    QUALIFY present <> lag(present, 1, false) OVER in_time
        OR price IS DISTINCT FROM lag(price) OVER in_time
)
SELECT id, count(*) FILTER (present) OVER in_time AS version_no, price, changed_at AS valid_from,
    lead(changed_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY id ORDER BY changed_at NULLS FIRST)
QUALIFY present"""

TOP_VIEWED_PRODUCTS = """
WITH viewed AS (
    SELECT p.category, id, name, count(DISTINCT client_addr) AS client_count,
        count(DISTINCT request_id) AS view_count
    FROM product_requests JOIN products AS p ON id = product_id
    WHERE p.category IS NOT NULL GROUP BY ALL
)
SELECT category,
    row_number() OVER (PARTITION BY category ORDER BY client_count DESC, view_count DESC, id)::INT
        AS place,
    id, name, client_count, view_count
FROM viewed QUALIFY place <= 10"""

HOT_PRODUCTS_APPROX = """
SELECT product_id, count(*) AS lookup_estimate, (sum(count(*)) OVER ())::BIGINT AS total_lookups
FROM product_requests WHERE product_id IS NOT NULL GROUP BY product_id
QUALIFY lookup_estimate * 500 >= total_lookups"""
