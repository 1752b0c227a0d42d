"""Reference SQL for the shop jobs whose result plain SQL can state.

Each constant is a DuckDB query over views named after the tables
(``customers``, ``customer_orders``, ``products``, ``order_products``,
``replica_docs``, ``change_feed``, ``sync_runs``), with the same mark and run
time as :mod:`docfold.plans.shop`.  The tests compare every job that has one
with its SQL; jobs whose result depends on content hashes, streaming or
ordered request semantics are checked by other means.
"""

_W = "TIMESTAMP '2025-12-01 00:00:00'"

_CUSTOMERS = "(SELECT DISTINCT * FROM customers)"
_ORDERS = "(SELECT DISTINCT * FROM customer_orders)"
_PRODUCTS = "(SELECT DISTINCT * FROM products)"
_LINES = "(SELECT DISTINCT * FROM order_products)"
_FOLDED = f"""(SELECT order_id, product_id, CAST(SUM(quantity) AS INTEGER) AS quantity,
       MAX(price_at_time) AS price_at_time FROM {_LINES} l GROUP BY order_id, product_id)"""
_CHANGED_CUSTOMER = f"(updated_at > {_W} OR created_at > {_W} OR deleted_at IS NOT NULL)"
_CHANGED_ORDER = f"(updated_at > {_W} OR deleted_at > {_W})"
_EMBEDDABLE_ORDER = f"(updated_at > {_W} OR deleted_at IS NOT NULL)"
_UNCHANGED_OWNER_ORDERS = f"""(SELECT o.* FROM {_ORDERS} o
 WHERE (o.updated_at > {_W} OR o.deleted_at > {_W})
   AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = o.customer_id
                   AND (c.updated_at > {_W} OR c.deleted_at > {_W})))"""
_ANY_AFTER = f"(created_at > {_W} OR updated_at > {_W} OR deleted_at > {_W})"
_STORED_KEYS = """(SELECT DISTINCT r._id, COALESCE(o.order_id, o.id) AS order_id
 FROM (SELECT _id, UNNEST(orders) AS o FROM replica_docs) r(_id, o)
 WHERE o IS NOT NULL AND COALESCE(o.order_id, o.id) IS NOT NULL)"""

CHANGED_CUSTOMERS_SQL = f"SELECT * FROM {_CUSTOMERS} c WHERE {_CHANGED_CUSTOMER}"

EMBEDDABLE_ORDERS_SQL = f"SELECT * FROM {_ORDERS} o WHERE {_EMBEDDABLE_ORDER}"

CHANGED_ORDERS_SQL = f"SELECT * FROM {_ORDERS} o WHERE {_CHANGED_ORDER}"

DELETED_CUSTOMERS_SQL = f"SELECT DISTINCT id FROM customers WHERE deleted_at > {_W}"

DELETED_ORDERS_SQL = f"SELECT DISTINCT id, customer_id FROM customer_orders WHERE deleted_at > {_W}"

CUSTOMER_CHANGED_ORDERS_SQL = f"""
SELECT c.id AS customer_id, o.id AS order_id, o.status, o.created_at AS order_created_at,
       o.updated_at AS order_updated_at, o.deleted_at AS order_deleted_at
FROM (SELECT * FROM {_CUSTOMERS} x WHERE {_CHANGED_CUSTOMER}) c
LEFT JOIN (SELECT * FROM {_ORDERS} y WHERE {_EMBEDDABLE_ORDER}) o ON o.customer_id = c.id"""

ORDERS_OF_UNCHANGED_CUSTOMERS_SQL = f"SELECT * FROM {_UNCHANGED_OWNER_ORDERS} u"

BACKFILL_PARENTS_SQL = f"""
SELECT * FROM {_CUSTOMERS} c
WHERE c.id IN (SELECT customer_id FROM {_UNCHANGED_OWNER_ORDERS} u)
  AND NOT COALESCE({_CHANGED_CUSTOMER}, FALSE)"""

CHANGE_COUNTS_SQL = f"""
SELECT (SELECT COUNT(*) FROM {_CUSTOMERS} c WHERE {_CHANGED_CUSTOMER}) AS changed_customers,
       (SELECT COUNT(*) FROM {_UNCHANGED_OWNER_ORDERS} u) AS unchanged_customer_orders,
       (SELECT COUNT(DISTINCT id) FROM customers WHERE deleted_at > {_W}) AS deleted_customers,
       (SELECT COUNT(*) FROM {_ORDERS} o WHERE deleted_at > {_W}) AS deleted_orders"""

FOLD_ORDER_LINES_SQL = f"SELECT * FROM {_FOLDED} f"

ORDER_LINES_SQL = f"""
SELECT f.order_id, f.product_id, p.name, p.price, f.quantity, f.price_at_time
FROM {_FOLDED} f JOIN {_PRODUCTS} p ON p.id = f.product_id"""

ORDER_LINES_OUTER_SQL = f"""
SELECT o.id AS order_id, o.customer_id, o.status, p.id AS product_id, p.name, p.price,
       f.quantity, f.price_at_time
FROM {_ORDERS} o LEFT JOIN {_FOLDED} f ON f.order_id = o.id
LEFT JOIN {_PRODUCTS} p ON p.id = f.product_id"""

DOCUMENT_SIZES_SQL = f"""
WITH live AS (SELECT * FROM {_ORDERS} o WHERE deleted_at IS NULL),
     per_order AS (SELECT f.order_id, COUNT(*) AS n FROM {_FOLDED} f
                   JOIN {_PRODUCTS} p ON p.id = f.product_id GROUP BY f.order_id)
SELECT c.id AS _id, COUNT(l.id) AS orders, COALESCE(SUM(po.n), 0)::BIGINT AS lines
FROM {_CUSTOMERS} c LEFT JOIN live l ON l.customer_id = c.id
LEFT JOIN per_order po ON po.order_id = l.id
GROUP BY c.id"""

STAMP_DOCUMENTS_SQL = f"""
SELECT id AS _id, id, '2026-01-01T00:00:00' AS synced_at FROM {_CUSTOMERS} c
WHERE {_CHANGED_CUSTOMER}"""

REPRICED_PRODUCT_BUYERS_SQL = f"""
SELECT DISTINCT l.product_id, o.customer_id
FROM order_products l JOIN customer_orders o ON o.id = l.order_id
WHERE o.customer_id IS NOT NULL
  AND l.product_id IN (SELECT id FROM products WHERE {_ANY_AFTER})"""

AFFECTED_CUSTOMERS_SQL = f"""
SELECT DISTINCT id FROM (
  SELECT id FROM customers WHERE {_ANY_AFTER}
  UNION ALL SELECT customer_id FROM customer_orders WHERE {_ANY_AFTER}
  UNION ALL SELECT k._id FROM {_STORED_KEYS} k
            WHERE k.order_id IN (SELECT id FROM customer_orders WHERE {_ANY_AFTER})
  UNION ALL SELECT customer_id FROM ({REPRICED_PRODUCT_BUYERS_SQL}) b
) x WHERE id IS NOT NULL"""

TABLE_COUNTS_SQL = f"""
SELECT 'customers' AS table_name, COUNT(*) AS n FROM {_CUSTOMERS} a
UNION ALL SELECT 'customer_orders', COUNT(*) FROM {_ORDERS} b
UNION ALL SELECT 'order_products', COUNT(*) FROM {_LINES} c
UNION ALL SELECT 'replica_docs', COUNT(*) FROM replica_docs"""

TOMBSTONE_DOCUMENTS_SQL = f"""
SELECT _id, CASE WHEN _id IN (SELECT id FROM customers WHERE deleted_at > {_W})
                 THEN '2026-01-01T00:00:00' ELSE deleted_at END AS deleted_at
FROM replica_docs"""

WRITE_OPERATIONS_SQL = f"""
SELECT 'upsert' AS op, 1 AS seq, id AS _id, CAST(NULL AS BIGINT) AS order_id FROM (
  SELECT id FROM {_CUSTOMERS} c WHERE {_CHANGED_CUSTOMER}
  UNION SELECT id FROM ({BACKFILL_PARENTS_SQL}) b) u
UNION ALL SELECT 'tombstone', 2, id, NULL FROM ({DELETED_CUSTOMERS_SQL}) d
UNION ALL SELECT 'pull', 3, customer_id, id FROM {_ORDERS} o WHERE deleted_at > {_W}"""

MOVED_ORDERS_SQL = f"""
SELECT k.order_id, k._id AS replica_owner, o.customer_id AS source_owner
FROM {_STORED_KEYS} k JOIN {_ORDERS} o ON o.id = k.order_id
WHERE o.customer_id IS DISTINCT FROM k._id"""

REPLICA_MISSING_ORDERS_SQL = f"""
SELECT o.id AS order_id, o.customer_id,
       NOT (COALESCE(o.updated_at > {_W}, FALSE) OR COALESCE(o.deleted_at > {_W}, FALSE))
         AS stamped_by_mark
FROM {_ORDERS} o
WHERE o.deleted_at IS NULL AND o.customer_id IN (SELECT _id FROM replica_docs)
  AND NOT EXISTS (SELECT 1 FROM {_STORED_KEYS} k
                  WHERE k._id = o.customer_id AND k.order_id = o.id)"""

CHECK_KEYS_SQL = f"""
SELECT 'customers.id' AS rule, CAST(id AS VARCHAR) AS key, COUNT(*) AS n
  FROM {_CUSTOMERS} a WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'customers.email', email, COUNT(*)
  FROM {_CUSTOMERS} b WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1
UNION ALL SELECT 'customer_orders.id', CAST(id AS VARCHAR), COUNT(*)
  FROM {_ORDERS} c WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'products.id', CAST(id AS VARCHAR), COUNT(*)
  FROM {_PRODUCTS} d WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'order_products.order_id,product_id',
  CAST(order_id AS VARCHAR) || ',' || CAST(product_id AS VARCHAR), COUNT(*)
  FROM {_LINES} e WHERE order_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY order_id, product_id HAVING COUNT(*) > 1"""

CHECK_COLUMNS_SQL = f"""
SELECT DISTINCT rule, key FROM (
  SELECT 'customers.name.null' AS rule, CAST(id AS VARCHAR) AS key FROM customers WHERE name IS NULL
  UNION ALL SELECT 'customers.name.length', CAST(id AS VARCHAR) FROM customers WHERE length(name) > 100
  UNION ALL SELECT 'customers.email.null', CAST(id AS VARCHAR) FROM customers WHERE email IS NULL
  UNION ALL SELECT 'customers.email.length', CAST(id AS VARCHAR) FROM customers WHERE length(email) > 150
  UNION ALL SELECT 'customer_orders.status.length', CAST(id AS VARCHAR) FROM customer_orders WHERE length(status) > 50
  UNION ALL SELECT 'products.name.null', CAST(id AS VARCHAR) FROM products WHERE name IS NULL
  UNION ALL SELECT 'products.name.length', CAST(id AS VARCHAR) FROM products WHERE length(name) > 200
  UNION ALL SELECT 'products.price.null', CAST(id AS VARCHAR) FROM products WHERE price IS NULL
  UNION ALL SELECT 'products.price.range', CAST(id AS VARCHAR) FROM products WHERE abs(price) >= 100000000
  UNION ALL SELECT 'order_products.quantity.null', CAST(order_id AS VARCHAR) || ',' || CAST(product_id AS VARCHAR)
    FROM order_products WHERE quantity IS NULL
  UNION ALL SELECT 'order_products.price_at_time.null', CAST(order_id AS VARCHAR) || ',' || CAST(product_id AS VARCHAR)
    FROM order_products WHERE price_at_time IS NULL
  UNION ALL SELECT 'order_products.price_at_time.range', CAST(order_id AS VARCHAR) || ',' || CAST(product_id AS VARCHAR)
    FROM order_products WHERE abs(price_at_time) >= 100000000
) x"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT DISTINCT rule, key FROM (
  SELECT 'customer_orders.customer_id' AS rule, CAST(o.id AS VARCHAR) AS key FROM customer_orders o
   WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = o.customer_id)
  UNION ALL SELECT 'order_products.order_id', CAST(l.order_id AS VARCHAR) || ',' || CAST(l.product_id AS VARCHAR)
    FROM order_products l WHERE NOT EXISTS (SELECT 1 FROM customer_orders o WHERE o.id = l.order_id)
  UNION ALL SELECT 'order_products.product_id', CAST(l.order_id AS VARCHAR) || ',' || CAST(l.product_id AS VARCHAR)
    FROM order_products l WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.id = l.product_id)
) x"""

LAST_COMMITTED_MARK_SQL = """
SELECT run_id, started_at AS mark FROM sync_runs WHERE status = 'committed'
ORDER BY started_at DESC, run_id DESC LIMIT 1"""

MARK_CHAIN_AUDIT_SQL = """
SELECT r.run_id, r.mark, e.expected_mark FROM sync_runs r,
LATERAL (SELECT MAX(c.started_at) AS expected_mark FROM sync_runs c
         WHERE c.status = 'committed' AND c.started_at < r.started_at) e
WHERE e.expected_mark IS NOT NULL AND r.mark IS DISTINCT FROM e.expected_mark"""

FEED_MESSAGES_DEDUPE_SQL = "SELECT DISTINCT * FROM change_feed"

FEED_CHANGE_COUNTS_SQL = """
SELECT table_name, op, COUNT(DISTINCT seq) AS n FROM change_feed GROUP BY table_name, op"""

FEED_AFFECTED_CUSTOMERS_SQL = f"""
WITH m AS (SELECT DISTINCT table_name, row_id FROM change_feed),
     named_orders AS (SELECT row_id AS order_id FROM m
                      WHERE table_name IN ('customer_orders', 'order_products'))
SELECT DISTINCT id FROM (
  SELECT row_id AS id FROM m WHERE table_name = 'customers'
  UNION ALL SELECT o.customer_id FROM customer_orders o WHERE o.id IN (SELECT order_id FROM named_orders)
  UNION ALL SELECT k._id FROM {_STORED_KEYS} k WHERE k.order_id IN (SELECT order_id FROM named_orders)
  UNION ALL SELECT o.customer_id FROM customer_orders o WHERE o.id IN (
    SELECT order_id FROM order_products
    WHERE product_id IN (SELECT row_id FROM m WHERE table_name = 'products'))
) x WHERE id IS NOT NULL"""

SCAN_JDBC_SQL = CHANGED_CUSTOMERS_SQL

APPEND_JDBC_SQL = f"SELECT * FROM {_CUSTOMERS} c"

CHANGE_PICKUP_SQL = """
WITH m AS (SELECT DISTINCT seq, received_at,
             CASE WHEN table_name <> 'order_products' AND op <> 'purge' THEN changed_at END AS changed_at
           FROM change_feed
           WHERE table_name IN ('customers', 'customer_orders', 'products', 'order_products')),
     r AS (SELECT * FROM sync_runs WHERE status = 'committed'),
     p AS (SELECT seq, MIN({'at': started_at, 'id': run_id}) AS run
           FROM m JOIN r ON r.started_at >= m.received_at AND r.mark < m.changed_at GROUP BY seq)
SELECT m.seq, CASE WHEN changed_at IS NULL THEN 'untimed' WHEN run IS NOT NULL THEN 'picked_up'
                   WHEN changed_at <= (SELECT MAX(started_at) FROM r) THEN 'missed'
                   ELSE 'waiting' END AS outcome, run.id AS run_id, run.at AS picked_up_at
FROM m LEFT JOIN p USING (seq)"""

HELD_BACK_DOCUMENTS_SQL = f"""
WITH a AS ({AFFECTED_CUSTOMERS_SQL}),
     c AS (SELECT DISTINCT id, email FROM customers WHERE id IN (SELECT id FROM a)),
     h AS (SELECT c.id, c.email, LEAST(
             (SELECT MIN(_id) FROM replica_docs r
              WHERE r.email IS NOT DISTINCT FROM c.email AND r._id NOT IN (SELECT id FROM a)),
             (SELECT MIN(o.id) FROM c o WHERE o.email IS NOT DISTINCT FROM c.email AND o.id < c.id)
           ) AS held_by FROM c)
SELECT id AS _id, email, held_by, id IN (SELECT _id FROM replica_docs) AS stored
FROM h WHERE held_by IS NOT NULL"""
