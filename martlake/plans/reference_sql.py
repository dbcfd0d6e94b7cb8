"""Reference SQL for DuckDB, used by the tests to check the Spark jobs.

Each constant states in plain SQL what one job returns, over the raw extract
tables registered as views under their own names (``raw_customers`` ...).
Dimension history is written the direct way: keep one row per key and
extract, then open a version whenever the tracked values differ from the
key's previous delivery.
"""

from __future__ import annotations

from martlake.specs import ALL_SPECS, CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, STORES, TableSpec


def _order(cols: list[str]) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in cols)


def history_cte(spec: TableSpec) -> str:
    """CTEs ``<name>_hist`` (every version) and ``<name>_cur`` (active versions)."""
    n = spec.name
    keys = ", ".join(spec.merge_key)
    raw_cols = spec.columns
    rest = [c for c in raw_cols if c not in spec.merge_key and c not in spec.tracked]
    lags = ", ".join(f"lag({c}) OVER w AS _p{i}" for i, c in enumerate(spec.tracked))
    diff = " OR ".join(f"{c} IS DISTINCT FROM _p{i}" for i, c in enumerate(spec.tracked))
    sk_parts = ", ".join(f"coalesce('v' || CAST({k} AS VARCHAR), 'n')" for k in spec.merge_key)
    cols = ", ".join(raw_cols)
    return f"""{n}_d AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, CAST(extract_date AS TIMESTAMP) AS ingested_at,
           row_number() OVER (PARTITION BY {keys}, extract_date
                              ORDER BY {_order(list(spec.tracked) + rest)}) AS _rn
    FROM {spec.raw_table}) WHERE _rn = 1),
{n}_f AS (
  SELECT *, lag(extract_date) OVER w AS _pd, {lags}
  FROM {n}_d WINDOW w AS (PARTITION BY {keys} ORDER BY extract_date)),
{n}_hist AS (
  SELECT {cols}, ingested_at,
         md5(concat_ws('|', {sk_parts}, CAST(epoch_us(CAST(extract_date AS TIMESTAMP)) AS VARCHAR))) AS {spec.surrogate_key},
         CAST(extract_date AS TIMESTAMP) AS effective_from,
         lead(CAST(extract_date AS TIMESTAMP)) OVER (PARTITION BY {keys} ORDER BY extract_date) AS effective_to,
         CASE WHEN lead(extract_date) OVER (PARTITION BY {keys} ORDER BY extract_date) IS NULL THEN 1 ELSE 0 END AS is_active
  FROM {n}_f WHERE _pd IS NULL OR {diff}),
{n}_cur AS (SELECT * FROM {n}_hist WHERE is_active = 1)"""


ALL_HISTORY = "WITH " + ",\n".join(history_cte(s) for s in ALL_SPECS)

SALES_LINES_CTE = """,
sales_lines AS (
  SELECT li.order_id, li.line_item_id, li.product_id, o.customer_id, o.store_id, o.order_datetime, o.order_status,
         li.quantity, li.unit_price, p.unit_price AS list_price,
         CAST(li.quantity * li.unit_price AS DECIMAL(38,2)) AS line_amount,
         c.customer_id IS NOT NULL AS customer_found,
         p.product_id IS NOT NULL AS product_found,
         s.store_id IS NOT NULL AS store_found
  FROM order_items_cur li
  JOIN orders_cur o ON li.order_id = o.order_id
  LEFT JOIN customers_cur c ON o.customer_id = c.customer_id
  LEFT JOIN products_cur p ON li.product_id = p.product_id
  LEFT JOIN stores_cur s ON o.store_id = s.store_id)
"""

WITH_LINES = ALL_HISTORY + SALES_LINES_CTE


def _dim_sql(spec: TableSpec) -> str:
    return "WITH " + history_cte(spec) + f"\nSELECT * FROM {spec.name}_hist"


DIM_CUSTOMERS_SQL = _dim_sql(CUSTOMERS)
DIM_PRODUCTS_SQL = _dim_sql(PRODUCTS)
DIM_STORES_SQL = _dim_sql(STORES)
DIM_ORDERS_SQL = _dim_sql(ORDERS)
DIM_ORDER_ITEMS_SQL = _dim_sql(ORDER_ITEMS)

CUSTOMERS_AS_OF_SQL = "WITH " + history_cte(CUSTOMERS) + """
SELECT * FROM customers_hist
WHERE effective_from <= TIMESTAMP '2024-02-15 00:00:00'
  AND (effective_to IS NULL OR TIMESTAMP '2024-02-15 00:00:00' < effective_to)"""

SALES_LINES_SQL = WITH_LINES + "SELECT * FROM sales_lines"

FACT_SALES_SQL = WITH_LINES + """
SELECT store_id, product_id, CAST(sum(line_amount) AS DECIMAL(38,2)) AS total_sales_amount,
       CAST(sum(quantity) AS BIGINT) AS total_quantity_sold, count(order_id) AS num_orders
FROM sales_lines GROUP BY store_id, product_id"""

FACT_CUSTOMER_SALES_SQL = WITH_LINES + """
SELECT order_id, line_item_id AS order_item_id, order_datetime AS order_date,
       CASE WHEN customer_found THEN customer_id END AS customer_id,
       CASE WHEN product_found THEN product_id END AS product_id,
       CASE WHEN store_found THEN store_id END AS store_id,
       quantity, unit_price, line_amount AS total_amount
FROM sales_lines"""

FACT_DAILY_SALES_SUMMARY_SQL = WITH_LINES + """
SELECT order_datetime AS order_date, store_id, product_id, CAST(sum(quantity) AS BIGINT) AS total_qty,
       CAST(sum(line_amount) AS DECIMAL(38,2)) AS total_revenue, count(order_id) AS total_orders
FROM sales_lines GROUP BY order_datetime, store_id, product_id"""

DAILY_SALES_BY_DATE_SQL = WITH_LINES + """
SELECT CAST(order_datetime AS DATE) AS sale_date, store_id, product_id, CAST(sum(quantity) AS BIGINT) AS total_qty,
       CAST(sum(line_amount) AS DECIMAL(38,2)) AS total_revenue, count(order_id) AS total_orders,
       count(DISTINCT order_id) AS distinct_orders
FROM sales_lines GROUP BY 1, 2, 3"""

FACT_SALES_ALL_VERSIONS_SQL = ALL_HISTORY + """
SELECT o.store_id, li.product_id,
       CAST(sum(CAST(li.quantity * li.unit_price AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS total_sales_amount,
       CAST(sum(li.quantity) AS BIGINT) AS total_quantity_sold, count(li.order_id) AS num_orders
FROM order_items_hist li
JOIN orders_hist o ON li.order_id = o.order_id
LEFT JOIN customers_hist c ON o.customer_id = c.customer_id
LEFT JOIN products_hist p ON li.product_id = p.product_id
LEFT JOIN stores_hist s ON o.store_id = s.store_id
GROUP BY o.store_id, li.product_id"""

DQ_FORMAT_CHECKS_SQL = r"""
WITH c AS (SELECT extract_date, 'customers' AS table_name, 'email_format' AS check_name,
                  count(*) FILTER (WHERE email_address IS NOT NULL AND NOT regexp_matches(
                      regexp_replace(email_address, '^\s+|\s+$', '', 'g'), '^[^@\s]+@[^@\s]+\.[^@\s]+$')) AS v
           FROM raw_customers GROUP BY extract_date),
s1 AS (SELECT extract_date, 'stores', 'url_format',
              count(*) FILTER (WHERE web_address IS NOT NULL AND NOT regexp_matches(web_address, '^https?://\S+$'))
       FROM raw_stores GROUP BY extract_date),
s2 AS (SELECT extract_date, 'stores', 'latitude_range', count(*) FILTER (WHERE latitude < -90 OR latitude > 90)
       FROM raw_stores GROUP BY extract_date),
s3 AS (SELECT extract_date, 'stores', 'longitude_range', count(*) FILTER (WHERE longitude < -180 OR longitude > 180)
       FROM raw_stores GROUP BY extract_date),
p AS (SELECT extract_date, 'products', 'price_negative', count(*) FILTER (WHERE unit_price < 0)
      FROM raw_products GROUP BY extract_date),
i1 AS (SELECT extract_date, 'order_items', 'price_negative', count(*) FILTER (WHERE unit_price < 0)
       FROM raw_order_items GROUP BY extract_date),
i2 AS (SELECT extract_date, 'order_items', 'quantity_positive', count(*) FILTER (WHERE quantity <= 0)
       FROM raw_order_items GROUP BY extract_date),
u AS (SELECT * FROM c UNION ALL SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3
      UNION ALL SELECT * FROM p UNION ALL SELECT * FROM i1 UNION ALL SELECT * FROM i2)
SELECT extract_date, table_name, check_name, CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM u"""

DUPLICATE_KEY_GROUPS_SQL = """
SELECT extract_date, order_id, line_item_id, product_id, count(*) AS row_count,
       count(DISTINCT (unit_price, quantity)) AS distinct_payloads
FROM raw_order_items GROUP BY ALL HAVING count(*) > 1"""

ORDER_ITEMS_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN order_id IS NULL THEN 'null_order_id'
                 WHEN product_id IS NULL THEN 'null_product_id'
                 WHEN line_item_id IS NULL THEN 'null_line_item_id'
                 WHEN unit_price IS NULL THEN 'null_unit_price'
                 WHEN unit_price < 0 THEN 'negative_unit_price'
                 WHEN quantity IS NULL THEN 'null_quantity'
                 WHEN quantity <= 0 THEN 'non_positive_quantity' END AS reason
  FROM raw_order_items) WHERE reason IS NOT NULL"""


def _dq_report_part(spec: TableSpec) -> str:
    keys = ", ".join(spec.duplicate_key)
    return f"""
SELECT extract_date, '{spec.name}' AS table_name, 'null_key' AS check_name,
       count(*) FILTER (WHERE {spec.null_key} IS NULL) AS v FROM {spec.raw_table} GROUP BY extract_date
UNION ALL
SELECT extract_date, '{spec.name}', 'duplicate_key', count(*) FILTER (WHERE n > 1)
FROM (SELECT extract_date, {keys}, count(*) AS n FROM {spec.raw_table} GROUP BY ALL) GROUP BY extract_date
UNION ALL
SELECT DISTINCT extract_date, '{spec.name}', 'row_count_match', 0 FROM {spec.raw_table}"""


DQ_REPORT_SQL = (
    "SELECT extract_date, table_name, check_name, CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM ("
    + "\nUNION ALL".join(_dq_report_part(s) for s in ALL_SPECS)
    + ")"
)

DQ_LATE_ORDERS_SQL = """
WITH dates AS (SELECT DISTINCT extract_date AS e FROM raw_orders),
o AS (SELECT order_id, min(extract_date) AS first, min(order_datetime) AS placed
      FROM raw_orders WHERE order_id IS NOT NULL AND order_datetime IS NOT NULL GROUP BY order_id),
d AS (SELECT o.*, (SELECT min(e) FROM dates WHERE o.placed < CAST(e AS TIMESTAMP)) AS due FROM o)
SELECT first AS extract_date, count(*) AS orders_received,
       count(*) FILTER (WHERE due IS NOT NULL AND first > due) AS late_orders,
       CAST(max(CASE WHEN due IS NOT NULL AND first > due THEN first - CAST(placed AS DATE) END) AS INTEGER)
         AS max_days_late
FROM d GROUP BY first"""

DQ_REFERENTIAL_INTEGRITY_SQL = ALL_HISTORY + """,
x AS (
  SELECT 'line_order' AS check_name, li.order_id AS k FROM order_items_cur li
   WHERE li.order_id IS NULL OR li.order_id NOT IN (SELECT order_id FROM orders_cur WHERE order_id IS NOT NULL)
  UNION ALL
  SELECT 'line_product', li.product_id FROM order_items_cur li
   WHERE li.product_id IS NULL OR li.product_id NOT IN (SELECT product_id FROM products_cur WHERE product_id IS NOT NULL)
  UNION ALL
  SELECT 'order_customer', o.customer_id FROM orders_cur o
   WHERE o.customer_id IS NULL OR o.customer_id NOT IN (SELECT customer_id FROM customers_cur WHERE customer_id IS NOT NULL)
  UNION ALL
  SELECT 'order_store', o.store_id FROM orders_cur o
   WHERE o.store_id IS NULL OR o.store_id NOT IN (SELECT store_id FROM stores_cur WHERE store_id IS NOT NULL)
  UNION ALL
  SELECT 'order_lines', o.order_id FROM orders_cur o
   WHERE o.order_id IS NULL OR o.order_id NOT IN (SELECT order_id FROM order_items_cur WHERE order_id IS NOT NULL)),
names AS (SELECT * FROM (VALUES ('line_order'), ('line_product'), ('order_customer'), ('order_store'),
                                ('order_lines')) t(check_name))
SELECT n.check_name, count(x.check_name) AS orphan_rows, count(DISTINCT x.k) AS orphan_keys,
       count(x.check_name) = 0 AS passed
FROM names n LEFT JOIN x ON n.check_name = x.check_name GROUP BY n.check_name"""


def _audit_part(spec: TableSpec) -> str:
    return f"""
SELECT l.extract_date, '{spec.name}' AS table_name,
       count(h.effective_from) AS total_rows,
       count(h.effective_from) FILTER (WHERE h.effective_to IS NULL OR h.effective_to > CAST(l.extract_date AS TIMESTAMP))
         AS active_rows
FROM (SELECT DISTINCT extract_date FROM {spec.raw_table}) l
LEFT JOIN {spec.name}_hist h ON h.effective_from <= CAST(l.extract_date AS TIMESTAMP)
GROUP BY l.extract_date"""


DQ_DIMENSION_AUDIT_SQL = ALL_HISTORY + "\n" + "\nUNION ALL".join(_audit_part(s) for s in ALL_SPECS)


def _change_part(spec: TableSpec) -> str:
    keys = ", ".join(spec.merge_key)
    n = spec.name
    return f"""
SELECT '{n}' AS table_name, l.extract_date, t.change_type,
       CAST(CASE t.change_type
         WHEN 'new' THEN (SELECT count(*) FROM {n}_f f WHERE f.extract_date = l.extract_date AND f._pd IS NULL)
         WHEN 'changed' THEN (SELECT count(*) FROM {n}_f f WHERE f.extract_date = l.extract_date
                                AND f._pd IS NOT NULL AND ({' OR '.join(f'f.{c} IS DISTINCT FROM f._p{i}' for i, c in enumerate(spec.tracked))}))
         WHEN 'unchanged' THEN (SELECT count(*) FROM {n}_f f WHERE f.extract_date = l.extract_date
                                AND f._pd IS NOT NULL AND NOT ({' OR '.join(f'f.{c} IS DISTINCT FROM f._p{i}' for i, c in enumerate(spec.tracked))}))
         ELSE (SELECT count(*) FROM (SELECT DISTINCT {keys} FROM {n}_d WHERE extract_date < l.extract_date) k
               WHERE NOT EXISTS (SELECT 1 FROM {n}_d x WHERE x.extract_date = l.extract_date
                                 AND {' AND '.join(f'x.{k} IS NOT DISTINCT FROM k.{k}' for k in spec.merge_key)}))
       END AS BIGINT) AS key_count
FROM (SELECT DISTINCT extract_date FROM {spec.raw_table}) l,
     (VALUES ('new'), ('changed'), ('unchanged'), ('absent')) t(change_type)"""


DIM_CHANGE_SUMMARY_SQL = ALL_HISTORY + "\n" + "\nUNION ALL".join(_change_part(s) for s in ALL_SPECS)


def _lines_sql(body: str) -> str:
    return WITH_LINES + body


def _ingest_sql(spec: TableSpec) -> str:
    return f"SELECT *, CAST(extract_date AS TIMESTAMP) AS ingested_at FROM {spec.raw_table}"


INGEST_CUSTOMERS_SQL = _ingest_sql(CUSTOMERS)
INGEST_PRODUCTS_SQL = _ingest_sql(PRODUCTS)
INGEST_STORES_SQL = _ingest_sql(STORES)
INGEST_ORDERS_SQL = _ingest_sql(ORDERS)
INGEST_ORDER_ITEMS_SQL = _ingest_sql(ORDER_ITEMS)

INGEST_ALL_SQL = """
WITH dates AS (SELECT extract_date FROM raw_customers UNION SELECT extract_date FROM raw_orders
               UNION SELECT extract_date FROM raw_products UNION SELECT extract_date FROM raw_order_items
               UNION SELECT extract_date FROM raw_stores),
c AS (SELECT extract_date, 'customers' AS table_name, count(*) AS n FROM raw_customers GROUP BY 1
      UNION ALL SELECT extract_date, 'orders', count(*) FROM raw_orders GROUP BY 1
      UNION ALL SELECT extract_date, 'products', count(*) FROM raw_products GROUP BY 1
      UNION ALL SELECT extract_date, 'order_items', count(*) FROM raw_order_items GROUP BY 1
      UNION ALL SELECT extract_date, 'stores', count(*) FROM raw_stores GROUP BY 1),
t AS (SELECT * FROM (VALUES ('customers'), ('orders'), ('products'), ('order_items'), ('stores')) v(table_name))
SELECT d.extract_date, t.table_name, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count
FROM dates d CROSS JOIN t LEFT JOIN c ON c.extract_date = d.extract_date AND c.table_name = t.table_name"""

DQ_RECONCILE_COUNTS_SQL = """
SELECT extract_date, table_name, row_count AS raw_rows, row_count AS staged_rows, true AS matches
FROM (""" + INGEST_ALL_SQL + ")"

SALES_BY_CUSTOMER_SQL = _lines_sql("""
SELECT customer_id, count(DISTINCT order_id) AS orders, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(line_amount) AS DECIMAL(38,2)) AS revenue, min(order_datetime) AS first_order_at,
       max(order_datetime) AS last_order_at
FROM sales_lines WHERE customer_id IS NOT NULL GROUP BY customer_id""")

CUSTOMER_RFM_SQL = _lines_sql(""",
b AS (SELECT customer_id, CAST(DATE '2024-03-01' - CAST(max(order_datetime) AS DATE) AS INTEGER) AS recency_days,
             count(DISTINCT order_id) AS frequency,
             CAST(coalesce(sum(line_amount), 0) AS DECIMAL(38,2)) AS monetary
      FROM sales_lines WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING max(order_datetime) IS NOT NULL),
s AS (SELECT *, CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
             CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
             CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score FROM b)
SELECT *, r_score * 100 + f_score * 10 + m_score AS rfm FROM s""")

TOP_CUSTOMERS_SQL = _lines_sql(""",
b AS (SELECT customer_id, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
             CAST(sum(line_amount) AS DECIMAL(38,2)) AS revenue
      FROM sales_lines WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank, customer_id, orders, units,
         revenue, CAST(revenue AS DOUBLE) / (SELECT CAST(sum(revenue) AS DOUBLE) FROM b) AS revenue_share
  FROM b WHERE revenue IS NOT NULL) WHERE rank <= 100""")

MONTHLY_STORE_REVENUE_SQL = _lines_sql(""",
m AS (SELECT CAST(date_trunc('month', order_datetime) AS DATE) AS month, store_id,
             CAST(sum(line_amount) AS DECIMAL(38,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
             count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
      FROM sales_lines WHERE order_datetime IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN coalesce(sum(revenue) OVER (PARTITION BY month), 0) = 0 THEN NULL
               ELSE CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY month) AS DOUBLE) END AS revenue_share
FROM m""")

REVENUE_ROLLUP_STORE_CATEGORY_SQL = _lines_sql(""",
c AS (SELECT l.*, lower(regexp_replace(p.category, '^\\s+|\\s+$', '', 'g')) AS category
      FROM sales_lines l LEFT JOIN products_cur p ON l.product_id = p.product_id)
SELECT CAST(CASE grouping(store_id, category) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       store_id, category, CAST(sum(line_amount) AS DECIMAL(38,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       count(*) AS lines
FROM c GROUP BY ROLLUP (store_id, category)""")

TOP_PRODUCTS_PER_STORE_SQL = _lines_sql(""",
p AS (SELECT store_id, product_id, CAST(sum(line_amount) AS DECIMAL(38,2)) AS revenue,
             CAST(sum(quantity) AS BIGINT) AS units
      FROM sales_lines WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND line_amount IS NOT NULL GROUP BY ALL)
SELECT store_id, rank, product_id, revenue, units FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY store_id ORDER BY revenue DESC, product_id) AS INTEGER) AS rank
  FROM p) WHERE rank <= 5""")

STORE_DAILY_RUNNING_REVENUE_SQL = _lines_sql(""",
d AS (SELECT store_id, CAST(order_datetime AS DATE) AS sale_date, CAST(sum(line_amount) AS DECIMAL(38,2)) AS day_revenue,
             count(DISTINCT order_id) AS day_orders
      FROM sales_lines WHERE store_id IS NOT NULL AND order_datetime IS NOT NULL GROUP BY ALL)
SELECT *, CAST(sum(coalesce(day_revenue, 0)) OVER (PARTITION BY store_id ORDER BY sale_date) AS DECIMAL(38,2))
          AS running_revenue FROM d""")

STORE_REVENUE_MOVING_AVERAGE_SQL = _lines_sql(""",
d AS (SELECT store_id, CAST(order_datetime AS DATE) AS sale_date, CAST(sum(line_amount) AS DECIMAL(38,2)) AS day_revenue
      FROM sales_lines WHERE store_id IS NOT NULL AND order_datetime IS NOT NULL GROUP BY ALL),
span AS (SELECT store_id, min(sale_date) AS lo, max(sale_date) AS hi FROM d GROUP BY store_id),
spine AS (SELECT store_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS sale_date FROM span),
f AS (SELECT s.store_id, s.sale_date,
             CAST(coalesce(d.day_revenue, 0) AS DECIMAL(38,2)) AS day_revenue
      FROM spine s LEFT JOIN d ON s.store_id = d.store_id AND s.sale_date = d.sale_date)
SELECT *, CAST(sum(day_revenue) OVER w AS DECIMAL(38,2)) AS revenue_7d, CAST(sum(day_revenue) OVER w AS DOUBLE) / 7 AS avg_7d
FROM f WINDOW w AS (PARTITION BY store_id ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)""")

BASKET_SIZE_BY_STORE_SQL = _lines_sql(""",
o AS (SELECT store_id, order_id, CAST(date_trunc('month', min(order_datetime)) AS DATE) AS month, count(*) AS lines,
             coalesce(sum(quantity), 0) AS units, coalesce(sum(line_amount), 0) AS value
      FROM sales_lines WHERE order_id IS NOT NULL AND store_id IS NOT NULL AND order_datetime IS NOT NULL GROUP BY ALL)
SELECT store_id, month, count(*) AS orders, avg(lines) AS avg_lines, avg(units) AS avg_units,
       CAST(avg(value) AS DOUBLE) AS avg_value, max(lines) AS max_lines FROM o GROUP BY ALL""")

HOURLY_ORDER_PROFILE_SQL = _lines_sql("""
SELECT store_id, CAST(isodow(order_datetime) AS INTEGER) AS weekday, CAST(hour(order_datetime) AS INTEGER) AS hour,
       count(DISTINCT order_id) AS orders, CAST(sum(line_amount) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units
FROM sales_lines WHERE order_datetime IS NOT NULL GROUP BY ALL""")


def _status_col(status: str | None, name: str) -> str:
    cond = (f"upper(regexp_replace(order_status, '^\\s+|\\s+$', '', 'g')) = '{status}'" if status else
            "coalesce(upper(regexp_replace(order_status, '^\\s+|\\s+$', '', 'g')) NOT IN "
            "('COMPLETE', 'PENDING', 'SHIPPED', 'CANCELLED', 'REFUNDED', 'ON_HOLD'), true)")
    return (f"CAST(CASE WHEN count(*) FILTER (WHERE {cond}) = 0 THEN 0 "
            f"ELSE sum(line_amount) FILTER (WHERE {cond}) END AS DECIMAL(38,2)) AS {name}")


STATUS_REVENUE_PIVOT_SQL = _lines_sql(
    "\nSELECT store_id, "
    + ", ".join(_status_col(s, s.lower()) for s in ("COMPLETE", "PENDING", "SHIPPED", "CANCELLED", "REFUNDED", "ON_HOLD"))
    + ", " + _status_col(None, "other")
    + ", CAST(sum(line_amount) AS DECIMAL(38,2)) AS total FROM sales_lines GROUP BY store_id"
)

REPEAT_PURCHASE_RATE_SQL = _lines_sql(""",
c AS (SELECT store_id, customer_id, count(DISTINCT order_id) AS n FROM sales_lines
      WHERE store_id IS NOT NULL AND customer_id IS NOT NULL AND order_id IS NOT NULL GROUP BY ALL)
SELECT store_id, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       (count(*) FILTER (WHERE n >= 2)) / count(*) AS repeat_rate FROM c GROUP BY store_id""")

NEW_VS_RETURNING_CUSTOMERS_SQL = _lines_sql(""",
l AS (SELECT *, CAST(date_trunc('month', order_datetime) AS DATE) AS month FROM sales_lines
      WHERE customer_id IS NOT NULL AND order_datetime IS NOT NULL),
f AS (SELECT customer_id, min(month) AS first_month FROM l GROUP BY customer_id),
t AS (SELECT l.*, l.month = f.first_month AS is_new FROM l JOIN f USING (customer_id))
SELECT month, count(DISTINCT customer_id) FILTER (WHERE is_new) AS new_customers,
       count(DISTINCT customer_id) FILTER (WHERE NOT is_new) AS returning_customers,
       CAST(coalesce(sum(line_amount) FILTER (WHERE is_new), 0) AS DECIMAL(38,2)) AS new_revenue,
       CAST(coalesce(sum(line_amount) FILTER (WHERE NOT is_new), 0) AS DECIMAL(38,2)) AS returning_revenue
FROM t GROUP BY month""")

CUSTOMER_PURCHASE_INTERVALS_SQL = _lines_sql(""",
o AS (SELECT customer_id, order_id, min(order_datetime) AS placed FROM sales_lines
      WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND order_datetime IS NOT NULL GROUP BY ALL),
g AS (SELECT *, (epoch(placed) - epoch(lag(placed) OVER (PARTITION BY customer_id ORDER BY placed, order_id))) / 86400.0
                AS gap,
             row_number() OVER (PARTITION BY customer_id ORDER BY placed DESC, order_id DESC) AS rn FROM o)
SELECT customer_id, count(*) AS orders, avg(gap) AS mean_gap_days, max(gap) AS max_gap_days,
       max(gap) FILTER (WHERE rn = 1) AS last_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2""")

STORE_MONTH_OVER_MONTH_GROWTH_SQL = _lines_sql(""",
m AS (SELECT CAST(date_trunc('month', order_datetime) AS DATE) AS month, store_id,
             CAST(sum(line_amount) AS DECIMAL(38,2)) AS revenue
      FROM sales_lines WHERE order_datetime IS NOT NULL AND store_id IS NOT NULL GROUP BY ALL),
span AS (SELECT store_id, min(month) AS lo, max(month) AS hi FROM m GROUP BY store_id),
spine AS (SELECT store_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM span),
f AS (SELECT s.store_id, s.month, CAST(CASE WHEN m.store_id IS NULL THEN 0 ELSE m.revenue END AS DECIMAL(38,2)) AS revenue
      FROM spine s LEFT JOIN m ON s.store_id = m.store_id AND s.month = m.month),
p AS (SELECT *, lag(revenue) OVER (PARTITION BY store_id ORDER BY month) AS prev_revenue FROM f)
SELECT store_id, month, revenue, prev_revenue,
       CASE WHEN prev_revenue IS NULL OR prev_revenue = 0 THEN NULL
            ELSE CAST(revenue - prev_revenue AS DOUBLE) / CAST(prev_revenue AS DOUBLE) END AS growth FROM p""")

CATEGORY_MONTHLY_SALES_SQL = _lines_sql("""
SELECT CAST(date_trunc('month', l.order_datetime) AS DATE) AS month,
       lower(regexp_replace(p.category, '^\\s+|\\s+$', '', 'g')) AS category,
       CAST(sum(l.line_amount) AS DECIMAL(38,2)) AS revenue, CAST(sum(l.quantity) AS BIGINT) AS units,
       count(DISTINCT l.product_id) AS products, count(DISTINCT l.order_id) AS orders
FROM sales_lines l LEFT JOIN products_cur p ON l.product_id = p.product_id
WHERE l.order_datetime IS NOT NULL GROUP BY ALL""")

PRODUCT_PRICE_CHANGES_SQL = "WITH " + history_cte(PRODUCTS) + """,
p AS (SELECT product_id, effective_from AS changed_at,
             lag(unit_price) OVER w AS old_price, unit_price AS new_price, lag(effective_from) OVER w AS prev
      FROM products_hist WINDOW w AS (PARTITION BY product_id ORDER BY effective_from))
SELECT product_id, changed_at, old_price, new_price,
       CASE WHEN old_price IS NULL OR new_price IS NULL OR old_price = 0 THEN NULL
            ELSE CAST(new_price - old_price AS DOUBLE) / CAST(old_price AS DOUBLE) END AS pct_change
FROM p WHERE prev IS NOT NULL AND old_price IS DISTINCT FROM new_price"""

PRODUCT_REVENUE_RANK_SQL = _lines_sql(""",
p AS (SELECT product_id, CAST(sum(line_amount) AS DECIMAL(38,2)) AS revenue FROM sales_lines
      WHERE product_id IS NOT NULL AND line_amount IS NOT NULL GROUP BY product_id)
SELECT product_id, revenue, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank,
       CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS revenue_share,
       CAST(sum(revenue) OVER (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING) AS DOUBLE)
         / CAST(sum(revenue) OVER () AS DOUBLE) AS cumulative_share
FROM p""")

ORDER_VALUE_PERCENTILES_SQL = _lines_sql(""",
v AS (SELECT store_id, order_id, sum(line_amount) AS value FROM sales_lines
      WHERE order_id IS NOT NULL AND line_amount IS NOT NULL AND store_id IS NOT NULL GROUP BY ALL)
SELECT store_id, count(*) AS orders, avg(CAST(value AS DOUBLE)) AS mean_value,
       quantile_cont(CAST(value AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(value AS DOUBLE), 0.9) AS p90,
       quantile_cont(CAST(value AS DOUBLE), 0.99) AS p99
FROM v GROUP BY store_id""")

CUSTOMER_COHORT_RETENTION_SQL = _lines_sql(""",
a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_datetime) AS DATE) AS month FROM sales_lines
      WHERE customer_id IS NOT NULL AND order_datetime IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT *, active_customers / cohort_size AS retention FROM (
  SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS month_offset, s.cohort_size,
         count(*) AS active_customers
  FROM a JOIN c USING (customer_id) JOIN s USING (cohort_month) GROUP BY ALL)""")

_LINES_AT_LIST_PRICE = """,
v AS (SELECT product_id, unit_price AS list_price_at_order,
             CASE WHEN row_number() OVER (PARTITION BY product_id ORDER BY effective_from) = 1 THEN NULL
                  ELSE effective_from END AS lo, effective_to AS hi
      FROM products_hist WHERE product_id IS NOT NULL),
priced AS (SELECT l.*, v.list_price_at_order,
                  CAST((v.list_price_at_order - l.unit_price) * l.quantity AS DECIMAL(38,2)) AS discount_amount
           FROM sales_lines l LEFT JOIN v ON l.product_id = v.product_id AND l.order_datetime IS NOT NULL
             AND (v.lo IS NULL OR v.lo <= l.order_datetime) AND (v.hi IS NULL OR l.order_datetime < v.hi))
"""

LINES_AT_LIST_PRICE_AS_OF_SQL = _lines_sql(_LINES_AT_LIST_PRICE + """
SELECT order_id, line_item_id, product_id, order_datetime, quantity, unit_price, list_price_at_order, discount_amount
FROM priced""")

STORE_DISCOUNT_SUMMARY_SQL = _lines_sql(_LINES_AT_LIST_PRICE + """
SELECT store_id, count(*) AS lines, count(discount_amount) AS priced_lines,
       count(*) FILTER (WHERE unit_price < list_price_at_order) AS discounted_lines,
       count(*) FILTER (WHERE unit_price > list_price_at_order) AS surcharged_lines,
       CAST(sum(discount_amount) AS DECIMAL(38,2)) AS total_discount,
       CASE WHEN coalesce(sum(list_price_at_order * quantity) FILTER (WHERE discount_amount IS NOT NULL), 0) = 0 THEN NULL
            ELSE CAST(sum(discount_amount) AS DOUBLE)
                 / CAST(sum(list_price_at_order * quantity) FILTER (WHERE discount_amount IS NOT NULL) AS DOUBLE)
       END AS discount_rate
FROM priced GROUP BY store_id""")

ORDER_STATUS_TRANSITIONS_SQL = "WITH " + history_cte(ORDERS) + """,
t AS (SELECT lag(upper(regexp_replace(order_status, '^\\s+|\\s+$', '', 'g'))) OVER w AS from_status,
             upper(regexp_replace(order_status, '^\\s+|\\s+$', '', 'g')) AS to_status,
             lag(effective_from) OVER w AS prev
      FROM orders_hist WINDOW w AS (PARTITION BY order_id, customer_id, store_id ORDER BY effective_from))
SELECT from_status, to_status, count(*) AS transitions FROM t WHERE prev IS NOT NULL GROUP BY ALL"""

REVENUE_AS_KNOWN_BY_LOAD_SQL = ALL_HISTORY + """,
loads AS (SELECT DISTINCT extract_date AS load_date FROM raw_order_items
          UNION SELECT DISTINCT extract_date FROM raw_orders),
x AS (SELECT l.load_date, CAST(date_trunc('month', o.order_datetime) AS DATE) AS month,
             CAST(li.quantity * li.unit_price AS DECIMAL(38,2)) AS amount
      FROM loads l
      JOIN order_items_hist li ON li.effective_from <= CAST(l.load_date AS TIMESTAMP)
           AND (li.effective_to IS NULL OR li.effective_to > CAST(l.load_date AS TIMESTAMP))
      JOIN orders_hist o ON o.order_id = li.order_id AND o.effective_from <= CAST(l.load_date AS TIMESTAMP)
           AND (o.effective_to IS NULL OR o.effective_to > CAST(l.load_date AS TIMESTAMP))
      WHERE o.order_datetime IS NOT NULL),
m AS (SELECT load_date, month, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue, count(*) AS lines FROM x GROUP BY ALL)
SELECT m.load_date, m.month, m.revenue, m.lines,
       CASE WHEN m.load_date = (SELECT min(load_date) FROM loads) THEN NULL
            ELSE CAST(coalesce(m.revenue, 0) - coalesce((SELECT coalesce(p.revenue, 0) FROM m p
                 WHERE p.month = m.month AND p.load_date = (SELECT max(load_date) FROM loads WHERE load_date < m.load_date)), 0)
                 AS DECIMAL(38,2)) END AS restated
FROM m"""

FACT_WITH_SURROGATE_KEYS_SQL = ALL_HISTORY + """
SELECT li.order_id, li.line_item_id AS order_item_id, o.order_datetime AS order_date,
       c.customer_id, p.product_id, s.store_id, li.quantity, li.unit_price,
       CAST(li.quantity * li.unit_price AS DECIMAL(38,2)) AS total_amount,
       li.dim_order_item_sk, o.dim_order_sk, c.dim_customer_sk, p.dim_product_sk, s.dim_store_sk
FROM order_items_cur li JOIN orders_cur o ON li.order_id = o.order_id
LEFT JOIN customers_cur c ON o.customer_id = c.customer_id
LEFT JOIN products_cur p ON li.product_id = p.product_id
LEFT JOIN stores_cur s ON o.store_id = s.store_id"""

HEAVY_HITTER_PRODUCTS_SQL = "WITH " + history_cte(ORDER_ITEMS) + """,
c AS (SELECT product_id, count(*) AS approx_lines FROM order_items_cur WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT * FROM c WHERE approx_lines >= 0.01 * (SELECT sum(approx_lines) FROM c)"""

PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL = _lines_sql(""",
b AS (SELECT DISTINCT order_id, product_id FROM sales_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
p AS (SELECT product_id, count(*) AS orders FROM b GROUP BY product_id),
pairs AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
          FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL
          HAVING count(*) >= 5)
SELECT product_a, product_b, orders_together, pa.orders AS orders_a, pb.orders AS orders_b,
       orders_together * (SELECT n FROM n) / (pa.orders * pb.orders) AS lift
FROM pairs JOIN p pa ON pa.product_id = product_a JOIN p pb ON pb.product_id = product_b""")

APPROX_DISTINCT_CUSTOMERS_EXACT_SQL = "WITH " + history_cte(ORDERS) + """
SELECT store_id, count(*) AS exact_orders, count(DISTINCT customer_id) AS approx_customers FROM orders_cur GROUP BY store_id"""

STREAMING_ORDER_DEDUP_SQL = """
SELECT order_id, order_datetime, customer_id, order_status, store_id, extract_date FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY extract_date, order_datetime ASC NULLS LAST,
                               order_status ASC NULLS LAST, customer_id ASC NULLS LAST, store_id ASC NULLS LAST) AS rn
  FROM raw_orders WHERE order_id IS NOT NULL) WHERE rn = 1"""

STREAMING_LINE_UPSERT_TOTALS_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, line_item_id, product_id
                                 ORDER BY extract_date DESC, unit_price ASC NULLS LAST, quantity ASC NULLS LAST) AS rn
    FROM raw_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL) WHERE rn = 1)
SELECT product_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(CAST(quantity * unit_price AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS revenue
FROM cur GROUP BY product_id"""

STORE_NEAREST_NEIGHBOUR_SQL = "WITH " + history_cte(STORES) + """,
s AS (SELECT store_id, radians(latitude) AS la, radians(longitude) AS lo FROM stores_cur
      WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
d AS (SELECT a.store_id, b.store_id AS nearest_store_id,
             2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((b.la - a.la) / 2), 2)
                 + cos(a.la) * cos(b.la) * pow(sin((b.lo - a.lo) / 2), 2)))) AS distance_km
      FROM s a JOIN s b ON a.store_id <> b.store_id)
SELECT store_id, nearest_store_id, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY distance_km, nearest_store_id) AS rn FROM d) WHERE rn = 1"""


PRODUCTS_LATEST_UPSERT_SQL = """
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, extract_date
                                 ORDER BY product_name ASC NULLS LAST, unit_price ASC NULLS LAST,
                                          category ASC NULLS LAST) AS rn
    FROM raw_products WHERE product_id IS NOT NULL) WHERE rn = 1),
l AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY extract_date DESC) AS newest,
             min(extract_date) OVER (PARTITION BY product_id) AS first_extract_date,
             max(extract_date) OVER (PARTITION BY product_id) AS last_extract_date FROM d)
SELECT product_id, product_name, unit_price, category, first_extract_date, last_extract_date FROM l WHERE newest = 1"""


def _integrity_part(spec: TableSpec) -> str:
    n = spec.name
    keys = ", ".join(spec.merge_key)
    same = " AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in spec.merge_key)
    sk = spec.surrogate_key
    return f"""
SELECT '{n}' AS table_name, 'multiple_active' AS check_name,
       (SELECT count(*) FROM (SELECT {keys} FROM {n}_hist WHERE is_active = 1 GROUP BY ALL HAVING count(*) > 1)) AS v
UNION ALL
SELECT '{n}', 'overlapping_validity',
       (SELECT count(*) FROM (SELECT b.{sk} FROM {n}_hist a JOIN {n}_hist b ON {same}
          AND (a.effective_from < b.effective_from OR (a.effective_from = b.effective_from AND a.{sk} < b.{sk}))
          AND b.effective_from < coalesce(a.effective_to, TIMESTAMP '9999-12-31')))
UNION ALL
SELECT '{n}', 'bad_interval', (SELECT count(*) FROM {n}_hist WHERE effective_to <= effective_from)
UNION ALL
SELECT '{n}', 'active_flag_mismatch', (SELECT count(*) FROM {n}_hist WHERE (is_active = 1) <> (effective_to IS NULL))
UNION ALL
SELECT '{n}', 'duplicate_surrogate_key',
       (SELECT count(*) FROM (SELECT {sk} FROM {n}_hist GROUP BY ALL HAVING count(*) > 1))"""


DIM_INTEGRITY_CHECK_SQL = (
    ALL_HISTORY + "\nSELECT table_name, check_name, CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM ("
    + "\nUNION ALL".join(_integrity_part(s) for s in ALL_SPECS) + ")"
)

DQ_GATE_SQL = """
WITH r AS (""" + DQ_REPORT_SQL + """),
n AS (SELECT extract_date, 'customers' AS table_name, count(*) AS rows FROM raw_customers GROUP BY 1
      UNION ALL SELECT extract_date, 'products', count(*) FROM raw_products GROUP BY 1
      UNION ALL SELECT extract_date, 'stores', count(*) FROM raw_stores GROUP BY 1
      UNION ALL SELECT extract_date, 'orders', count(*) FROM raw_orders GROUP BY 1
      UNION ALL SELECT extract_date, 'order_items', count(*) FROM raw_order_items GROUP BY 1)
SELECT r.extract_date, r.table_name,
       count(*) FILTER (WHERE CASE WHEN check_name = 'row_count_match' THEN violations > 0
                                   ELSE violations > greatest(1.0, 0.05 * coalesce(n.rows, 0)) END) AS failed_checks,
       count(*) FILTER (WHERE CASE WHEN check_name = 'row_count_match' THEN violations > 0
                                   ELSE violations > greatest(1.0, 0.05 * coalesce(n.rows, 0)) END) = 0 AS passed
FROM r LEFT JOIN n ON r.extract_date = n.extract_date AND r.table_name = n.table_name
GROUP BY r.extract_date, r.table_name"""


def _profile_part(spec: TableSpec) -> str:
    parts = []
    for c in spec.columns:
        if c == "extract_date":
            continue
        parts.append(f"""
SELECT '{spec.raw_table}' AS table_name, '{c}' AS column_name, extract_date, count(*) AS row_count,
       count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(DISTINCT {c}) AS distinct_count,
       CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / count(*) AS null_fraction
FROM {spec.raw_table} GROUP BY extract_date""")
    return "\nUNION ALL".join(parts)


DQ_COLUMN_PROFILE_SQL = "\nUNION ALL".join(_profile_part(s) for s in ALL_SPECS)


def _schema_rows() -> str:
    from pyspark.sql.types import TimestampType

    rows = []
    for spec in ALL_SPECS:
        fields = list(spec.schema.fields) + [type("F", (), {"name": "ingested_at", "dataType": TimestampType()})]
        for pos, f in enumerate(fields, start=1):
            rows.append(f"('{spec.name}', {pos}, '{f.name}', '{f.dataType.simpleString()}', true)")
    return ",\n  ".join(rows)


DQ_SCHEMA_REPORT_SQL = (
    "SELECT table_name, CAST(position AS INTEGER) AS position, column_name, data_type, nullable FROM (VALUES\n  "
    + _schema_rows() + ") t(table_name, position, column_name, data_type, nullable)"
)


def _count_sql(name: str, source: str) -> str:
    return f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {source}"


WAREHOUSE_REFRESH_SQL = WITH_LINES + "\n" + "\nUNION ALL ".join(
    [_count_sql(s.staged_table, s.raw_table) for s in ALL_SPECS]
    + [_count_sql(s.dim_table, f"{s.name}_hist") for s in ALL_SPECS]
    + [
        _count_sql("fact_sales", "(SELECT DISTINCT store_id, product_id FROM sales_lines)"),
        _count_sql("fact_customer_sales", "sales_lines"),
        _count_sql("fact_daily_sales_summary", "(SELECT DISTINCT order_datetime, store_id, product_id FROM sales_lines)"),
        _count_sql("daily_sales_by_date",
                   "(SELECT DISTINCT CAST(order_datetime AS DATE), store_id, product_id FROM sales_lines)"),
    ]
)


def _null_key_part(spec: TableSpec) -> str:
    return (f"SELECT extract_date, '{spec.name}' AS table_name, '{spec.null_key}' AS column_name, "
            f"count(*) FILTER (WHERE {spec.null_key} IS NULL) AS null_rows FROM {spec.raw_table} GROUP BY extract_date")


DQ_NULL_KEYS_SQL = "\nUNION ALL ".join(_null_key_part(s) for s in ALL_SPECS)


def _dup_key_part(spec: TableSpec) -> str:
    keys = ", ".join(spec.duplicate_key)
    return (f"SELECT extract_date, '{spec.name}' AS table_name, count(*) FILTER (WHERE n > 1) AS duplicate_groups "
            f"FROM (SELECT extract_date, {keys}, count(*) AS n FROM {spec.raw_table} GROUP BY ALL) GROUP BY extract_date")


DQ_DUPLICATE_KEYS_SQL = "\nUNION ALL ".join(_dup_key_part(s) for s in ALL_SPECS)

MERGE_CHANGED_ROWS_SQL = ALL_HISTORY + "\n" + "\nUNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, CAST(effective_to AS DATE) AS extract_date, {s.surrogate_key} AS surrogate_key, "
    f"effective_from, effective_to FROM {s.name}_hist WHERE effective_to IS NOT NULL"
    for s in ALL_SPECS
)

MERGE_NEW_ROWS_SQL = ALL_HISTORY + "\n" + "\nUNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, extract_date, {s.surrogate_key} AS surrogate_key, effective_from "
    f"FROM {s.name}_f WHERE _pd IS NULL".replace(f"{s.surrogate_key} AS surrogate_key, effective_from FROM {s.name}_f",
        f"md5(concat_ws('|', " + ", ".join(f"coalesce('v' || CAST({k} AS VARCHAR), 'n')" for k in s.merge_key)
        + ", CAST(epoch_us(CAST(extract_date AS TIMESTAMP)) AS VARCHAR))) AS surrogate_key, "
        f"CAST(extract_date AS TIMESTAMP) AS effective_from FROM {s.name}_f")
    for s in ALL_SPECS
)

FACT_DAILY_SALES_SUMMARY_ALL_VERSIONS_SQL = ALL_HISTORY + """
SELECT o2.order_datetime AS order_date, o.store_id, li.product_id,
       CAST(sum(li.quantity) AS BIGINT) AS total_qty,
       CAST(sum(CAST(li.quantity * li.unit_price AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS total_revenue,
       count(li.order_id) AS total_orders
FROM order_items_hist li
JOIN orders_hist o ON li.order_id = o.order_id
LEFT JOIN customers_hist c ON o.customer_id = c.customer_id
LEFT JOIN products_hist p ON li.product_id = p.product_id
LEFT JOIN stores_hist s ON o.store_id = s.store_id
LEFT JOIN orders_hist o2 ON li.order_id = o2.order_id
GROUP BY o2.order_datetime, o.store_id, li.product_id"""

SALES_PREVIEW_SQL = WITH_LINES + """
SELECT store_id, product_id, CAST(sum(line_amount) AS DECIMAL(38,2)) AS total_sales_amount,
       CAST(sum(quantity) AS BIGINT) AS total_quantity_sold, count(order_id) AS num_orders
FROM sales_lines GROUP BY store_id, product_id
ORDER BY total_sales_amount DESC NULLS LAST, store_id ASC NULLS LAST, product_id ASC NULLS LAST LIMIT 10"""


# The as-written customer merge walks each key's deliveries in load order: a
# version is closed when a tracked value differs with both sides non-NULL,
# nothing is opened in its place, and the key's next delivery opens one.
DIM_CUSTOMERS_AS_WRITTEN_SQL = """
WITH RECURSIVE
d AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, CAST(extract_date AS TIMESTAMP) AS ingested_at,
           row_number() OVER (PARTITION BY customer_id, extract_date
                              ORDER BY email_address ASC NULLS LAST, full_name ASC NULLS LAST,
                                       address ASC NULLS LAST) AS _rn
    FROM raw_customers) WHERE _rn = 1),
dd AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extract_date) AS idx FROM d),
s AS (
  SELECT customer_id, idx, true AS has_active,
         full_name AS a_name, email_address AS a_email, address AS a_address, extract_date AS a_date,
         ingested_at AS a_ing, CAST(extract_date AS TIMESTAMP) AS a_from,
         CAST(NULL AS VARCHAR) AS c_name, CAST(NULL AS VARCHAR) AS c_email, address AS c_address,
         CAST(NULL AS DATE) AS c_date, CAST(NULL AS TIMESTAMP) AS c_ing, CAST(NULL AS TIMESTAMP) AS c_from,
         CAST(NULL AS TIMESTAMP) AS closed_at
  FROM dd WHERE idx = 1
  UNION ALL
  SELECT n.customer_id, n.idx,
         NOT x.chg,
         CASE WHEN x.chg THEN NULL WHEN s.has_active THEN s.a_name ELSE n.full_name END,
         CASE WHEN x.chg THEN NULL WHEN s.has_active THEN s.a_email ELSE n.email_address END,
         CASE WHEN x.chg THEN NULL WHEN s.has_active THEN s.a_address ELSE n.address END,
         CASE WHEN x.chg THEN NULL WHEN s.has_active THEN s.a_date ELSE n.extract_date END,
         CASE WHEN x.chg THEN NULL WHEN s.has_active THEN s.a_ing ELSE n.ingested_at END,
         CASE WHEN x.chg THEN NULL WHEN s.has_active THEN s.a_from ELSE CAST(n.extract_date AS TIMESTAMP) END,
         CASE WHEN x.chg THEN s.a_name END, CASE WHEN x.chg THEN s.a_email END,
         CASE WHEN x.chg THEN s.a_address END, CASE WHEN x.chg THEN s.a_date END,
         CASE WHEN x.chg THEN s.a_ing END, CASE WHEN x.chg THEN s.a_from END,
         CASE WHEN x.chg THEN CAST(n.extract_date AS TIMESTAMP) END
  FROM s
  JOIN dd n ON n.customer_id IS NOT DISTINCT FROM s.customer_id AND n.idx = s.idx + 1
  CROSS JOIN LATERAL (SELECT s.has_active AND (coalesce(s.a_email <> n.email_address, false)
                                               OR coalesce(s.a_name <> n.full_name, false)) AS chg) x),
v AS (
  SELECT customer_id, c_name AS full_name, c_email AS email_address, c_address AS address, c_date AS extract_date,
         c_ing AS ingested_at, c_from AS effective_from, closed_at AS effective_to, 0 AS is_active
  FROM s WHERE closed_at IS NOT NULL
  UNION ALL
  SELECT customer_id, a_name, a_email, a_address, a_date, a_ing, a_from, CAST(NULL AS TIMESTAMP), 1
  FROM (SELECT *, max(idx) OVER (PARTITION BY customer_id) AS last FROM s) WHERE idx = last AND has_active)
SELECT customer_id, full_name, email_address, address, extract_date, ingested_at,
       md5(concat_ws('|', coalesce('v' || CAST(customer_id AS VARCHAR), 'n'),
                     CAST(epoch_us(effective_from) AS VARCHAR))) AS dim_customer_sk,
       effective_from, effective_to, CAST(is_active AS INTEGER) AS is_active
FROM v"""

# Job name -> reference SQL.
REFERENCE_SQL = {
    "dim_customers": DIM_CUSTOMERS_SQL,
    "dim_products": DIM_PRODUCTS_SQL,
    "dim_stores": DIM_STORES_SQL,
    "dim_orders": DIM_ORDERS_SQL,
    "dim_order_items": DIM_ORDER_ITEMS_SQL,
    "customers_as_of": CUSTOMERS_AS_OF_SQL,
    "sales_lines": SALES_LINES_SQL,
    "fact_sales": FACT_SALES_SQL,
    "fact_customer_sales": FACT_CUSTOMER_SALES_SQL,
    "fact_daily_sales_summary": FACT_DAILY_SALES_SUMMARY_SQL,
    "daily_sales_by_date": DAILY_SALES_BY_DATE_SQL,
    "fact_sales_all_versions": FACT_SALES_ALL_VERSIONS_SQL,
    "dq_format_checks": DQ_FORMAT_CHECKS_SQL,
    "duplicate_key_groups": DUPLICATE_KEY_GROUPS_SQL,
    "order_items_quarantine": ORDER_ITEMS_QUARANTINE_SQL,
    "dq_report": DQ_REPORT_SQL,
    "dq_late_orders": DQ_LATE_ORDERS_SQL,
    "dq_referential_integrity": DQ_REFERENTIAL_INTEGRITY_SQL,
    "dq_dimension_audit": DQ_DIMENSION_AUDIT_SQL,
    "dim_change_summary": DIM_CHANGE_SUMMARY_SQL,
    "ingest_customers": INGEST_CUSTOMERS_SQL,
    "ingest_products": INGEST_PRODUCTS_SQL,
    "ingest_stores": INGEST_STORES_SQL,
    "ingest_orders": INGEST_ORDERS_SQL,
    "ingest_order_items": INGEST_ORDER_ITEMS_SQL,
    "ingest_all": INGEST_ALL_SQL,
    "dq_reconcile_counts": DQ_RECONCILE_COUNTS_SQL,
    "sales_by_customer": SALES_BY_CUSTOMER_SQL,
    "customer_rfm": CUSTOMER_RFM_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "monthly_store_revenue": MONTHLY_STORE_REVENUE_SQL,
    "revenue_rollup_store_category": REVENUE_ROLLUP_STORE_CATEGORY_SQL,
    "top_products_per_store": TOP_PRODUCTS_PER_STORE_SQL,
    "store_daily_running_revenue": STORE_DAILY_RUNNING_REVENUE_SQL,
    "store_revenue_moving_average": STORE_REVENUE_MOVING_AVERAGE_SQL,
    "basket_size_by_store": BASKET_SIZE_BY_STORE_SQL,
    "hourly_order_profile": HOURLY_ORDER_PROFILE_SQL,
    "status_revenue_pivot": STATUS_REVENUE_PIVOT_SQL,
    "repeat_purchase_rate": REPEAT_PURCHASE_RATE_SQL,
    "new_vs_returning_customers": NEW_VS_RETURNING_CUSTOMERS_SQL,
    "customer_purchase_intervals": CUSTOMER_PURCHASE_INTERVALS_SQL,
    "store_month_over_month_growth": STORE_MONTH_OVER_MONTH_GROWTH_SQL,
    "category_monthly_sales": CATEGORY_MONTHLY_SALES_SQL,
    "product_price_changes": PRODUCT_PRICE_CHANGES_SQL,
    "product_revenue_rank": PRODUCT_REVENUE_RANK_SQL,
    "order_value_percentiles": ORDER_VALUE_PERCENTILES_SQL,
    "customer_cohort_retention": CUSTOMER_COHORT_RETENTION_SQL,
    "lines_at_list_price_as_of": LINES_AT_LIST_PRICE_AS_OF_SQL,
    "store_discount_summary": STORE_DISCOUNT_SUMMARY_SQL,
    "order_status_transitions": ORDER_STATUS_TRANSITIONS_SQL,
    "revenue_as_known_by_load": REVENUE_AS_KNOWN_BY_LOAD_SQL,
    "fact_with_surrogate_keys": FACT_WITH_SURROGATE_KEYS_SQL,
    "incremental_daily_sales": DAILY_SALES_BY_DATE_SQL,
    "export_dimension_legacy_parquet": DIM_ORDER_ITEMS_SQL,
    "store_nearest_neighbour": STORE_NEAREST_NEIGHBOUR_SQL,
    "products_latest_upsert": PRODUCTS_LATEST_UPSERT_SQL,
    "dim_integrity_check": DIM_INTEGRITY_CHECK_SQL,
    "dq_gate": DQ_GATE_SQL,
    "dq_column_profile": DQ_COLUMN_PROFILE_SQL,
    "dq_schema_report": DQ_SCHEMA_REPORT_SQL,
    "warehouse_refresh": WAREHOUSE_REFRESH_SQL,
    "warehouse_resume": WAREHOUSE_REFRESH_SQL,
    "dq_null_keys": DQ_NULL_KEYS_SQL,
    "dq_duplicate_keys": DQ_DUPLICATE_KEYS_SQL,
    "merge_changed_rows": MERGE_CHANGED_ROWS_SQL,
    "merge_new_rows": MERGE_NEW_ROWS_SQL,
    "fact_daily_sales_summary_all_versions": FACT_DAILY_SALES_SUMMARY_ALL_VERSIONS_SQL,
    "sales_preview": SALES_PREVIEW_SQL,
    "ingest_customers_json": INGEST_CUSTOMERS_SQL,
    "ingest_order_items_csv": INGEST_ORDER_ITEMS_SQL,
    "dim_customers_as_written": DIM_CUSTOMERS_AS_WRITTEN_SQL,
}
