"""Store-wide data-quality reports: one job per rule, validators and a scorecard."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark import schema as S
from tallyspark.operators import quality as Q
from tallyspark.operators.relational import dealt_out
from tallyspark.operators.sequence import max_of_earlier
from tallyspark.sources.store import Store


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_required_fields(store: Store) -> DataFrame:
    """(table, id, column) where some stored row with the id lacks a required value."""
    return _union(
        [
            Q.check_not_null(store.table(t), t, S.PRIMARY_KEYS[t], S.REQUIRED_COLUMNS[t])
            for t in S.STORED_TABLES
        ]
    )


def check_domains(store: Store) -> DataFrame:
    """Client kinds and payment methods outside their two byte-exact values."""
    return _union(
        [
            Q.check_domain(store.clients, S.CLIENTS, "client_id", "legal_or_physical", S.CLIENT_KINDS),
            Q.check_domain(store.sales, S.SALES, "sale_id", "payment_method", S.PAYMENT_METHODS),
        ]
    )


def check_phone_pattern(store: Store) -> DataFrame:
    return Q.check_pattern(store.clients, "client_id", "phone", S.PHONE_PATTERN)


def check_lower_bounds(store: Store) -> DataFrame:
    """Prices and quantities not above zero; stocks and delivery costs below zero."""
    return _union(
        [
            Q.check_lower_bounds(
                store.products, S.PRODUCTS, "product_id", {"price": (0, True), "stock_quantity": (0, False)}
            ),
            Q.check_lower_bounds(
                store.sales, S.SALES, "sale_id", {"quantity": (0, True), "delivery_cost": (0, False)}
            ),
        ]
    )


def check_discount_range(store: Store) -> DataFrame:
    return Q.check_between(store.sales, "sale_id", "discount", S.DISCOUNT_MIN, S.DISCOUNT_MAX)


def check_text_lengths(store: Store) -> DataFrame:
    return _union(
        [Q.check_length(store.table(t), t, S.PRIMARY_KEYS[t], S.TEXT_LIMITS[t]) for t in S.STORED_TABLES]
    )


def check_primary_keys(store: Store) -> DataFrame:
    return _union([Q.check_primary_key(store.table(t), t, S.PRIMARY_KEYS[t]) for t in S.STORED_TABLES])


def check_foreign_keys(store: Store) -> DataFrame:
    """Sales whose non-NULL client or product id has no stored parent row."""
    return _union(
        [
            Q.check_foreign_key(store.sales, store.clients, "client_id", "sale_id"),
            Q.check_foreign_key(store.sales, store.products, "product_id", "sale_id"),
        ]
    )


def validate_clients(store: Store) -> DataFrame:
    return Q.validate(store.clients, S.CLIENTS)


def validate_products(store: Store) -> DataFrame:
    return Q.validate(store.products, S.PRODUCTS)


def validate_sales(store: Store) -> DataFrame:
    return Q.validate(store.sales, S.SALES, {"client_id": store.clients, "product_id": store.products})


def backdated_sales(store: Store, min_days: int = 8) -> DataFrame:
    """Stored sales dated ``min_days`` or more before the latest date of any earlier sale id.

    Sale ids follow insertion order, so such a row was entered late (or with a
    wrong date).  An earlier sale id counts with the latest date of its rows;
    each row of an id is judged by its own date.
    """
    dated = dealt_out(store.sales.filter(F.col("sale_date").isNotNull()).select("sale_id", "sale_date"), "sale_id")
    per_id = dated.groupBy("sale_id").agg(F.max("sale_date").alias("_latest"))
    earlier = max_of_earlier(per_id, "sale_id", "_latest", "previous_max_date")
    rows = dated.distinct()
    late = F.datediff("previous_max_date", "sale_date") >= min_days
    return rows.join(earlier.select("sale_id", "previous_max_date"), "sale_id").filter(late).select(
        "sale_id",
        "sale_date",
        "previous_max_date",
        F.datediff("previous_max_date", "sale_date").cast("int").alias("days_back"),
    )


def data_quality_scorecard(store: Store) -> DataFrame:
    """Per table and rule: stored rows breaking it, table size and the share, zeros included."""
    spark = store.sales.sparkSession
    broken = _union(
        [
            v.select(F.lit(t).alias("table_name"), F.explode("violations").alias("rule"), "copies")
            for t, v in (
                (S.CLIENTS, validate_clients(store)),
                (S.PRODUCTS, validate_products(store)),
                (S.SALES, validate_sales(store)),
            )
        ]
    ).groupBy("table_name", "rule").agg(F.sum("copies").alias("broken_rows"))
    totals = _union(
        [store.table(t).groupBy(F.lit(t).alias("table_name")).agg(F.count(F.lit(1)).alias("total_rows")) for t in S.STORED_TABLES]
    )
    rules = spark.createDataFrame(
        [(t, r) for t, names in Q.RULE_NAMES.items() for r in names], "table_name string, rule string"
    )
    return (
        rules.join(broken, ["table_name", "rule"], "left")
        .join(totals, "table_name", "left")
        .select(
            "table_name",
            "rule",
            F.coalesce("broken_rows", F.lit(0)).cast("bigint").alias("broken_rows"),
            F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
            (F.coalesce("broken_rows", F.lit(0)) / F.col("total_rows")).cast("double").alias("share"),
        )
    )


# DuckDB statements stating each check's result, for the tests.

CHECK_REQUIRED_FIELDS_SQL = """
SELECT 'store_clients' AS table_name, client_id AS row_id, col AS column_name, COUNT(*) AS bad_rows
FROM (SELECT client_id, 'company_name' AS col FROM store_clients WHERE company_name IS NULL
      UNION ALL SELECT client_id, 'legal_or_physical' FROM store_clients WHERE legal_or_physical IS NULL)
GROUP BY ALL
UNION ALL
SELECT 'store_products', product_id, col, COUNT(*)
FROM (SELECT product_id, 'product_name' AS col FROM store_products WHERE product_name IS NULL
      UNION ALL SELECT product_id, 'price' FROM store_products WHERE price IS NULL
      UNION ALL SELECT product_id, 'stock_quantity' FROM store_products WHERE stock_quantity IS NULL)
GROUP BY ALL
UNION ALL
SELECT 'store_sales', sale_id, col, COUNT(*)
FROM (SELECT sale_id, 'sale_date' AS col FROM store_sales WHERE sale_date IS NULL
      UNION ALL SELECT sale_id, 'quantity' FROM store_sales WHERE quantity IS NULL
      UNION ALL SELECT sale_id, 'payment_method' FROM store_sales WHERE payment_method IS NULL
      UNION ALL SELECT sale_id, 'delivery_needed' FROM store_sales WHERE delivery_needed IS NULL)
GROUP BY ALL
"""

CHECK_DOMAINS_SQL = """
SELECT 'store_clients' AS table_name, client_id AS row_id, 'legal_or_physical' AS column_name,
       legal_or_physical AS bad_value, COUNT(*) AS bad_rows
FROM store_clients WHERE legal_or_physical NOT IN ('Юридична', 'Фізична') GROUP BY ALL
UNION ALL
SELECT 'store_sales', sale_id, 'payment_method', payment_method, COUNT(*)
FROM store_sales WHERE payment_method NOT IN ('готівковий', 'безготівковий') GROUP BY ALL
"""

CHECK_PHONE_PATTERN_SQL = """
SELECT client_id, phone, COUNT(*) AS bad_rows FROM store_clients
WHERE phone IS NOT NULL AND NOT regexp_full_match(phone, '\\+?[0-9]{10,15}')
GROUP BY ALL
"""

CHECK_LOWER_BOUNDS_SQL = """
SELECT 'store_products' AS table_name, product_id AS row_id, 'price' AS column_name,
       CAST(price AS VARCHAR) AS bad_value, COUNT(*) AS bad_rows
FROM store_products WHERE price <= 0 GROUP BY ALL
UNION ALL SELECT 'store_products', product_id, 'stock_quantity', CAST(stock_quantity AS VARCHAR), COUNT(*)
FROM store_products WHERE stock_quantity < 0 GROUP BY ALL
UNION ALL SELECT 'store_sales', sale_id, 'quantity', CAST(quantity AS VARCHAR), COUNT(*)
FROM store_sales WHERE quantity <= 0 GROUP BY ALL
UNION ALL SELECT 'store_sales', sale_id, 'delivery_cost', CAST(delivery_cost AS VARCHAR), COUNT(*)
FROM store_sales WHERE delivery_cost < 0 GROUP BY ALL
"""

CHECK_DISCOUNT_RANGE_SQL = """
SELECT sale_id, discount, COUNT(*) AS bad_rows FROM store_sales
WHERE discount IS NOT NULL AND NOT (discount BETWEEN 3 AND 20) GROUP BY ALL
"""

_LENGTH_ROWS = [
    ("store_clients", "client_id", c, n) for c, n in S.TEXT_LIMITS[S.CLIENTS].items()
] + [("store_products", "product_id", "product_name", 100), ("store_sales", "sale_id", "payment_method", 20)]

CHECK_TEXT_LENGTHS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, {k} AS row_id, '{c}' AS column_name,
       CAST(MAX(length(rtrim({c}, ' '))) AS INTEGER) AS max_length, COUNT(*) AS bad_rows
FROM {t} WHERE length(rtrim({c}, ' ')) > {n} GROUP BY ALL"""
    for t, k, c, n in _LENGTH_ROWS
)

CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, {k} AS row_id, SUM(n) AS rows, COUNT(*) AS versions
FROM (SELECT *, COUNT(*) AS n FROM {t} GROUP BY ALL) GROUP BY {k}
HAVING SUM(n) > 1 OR {k} IS NULL"""
    for t, k in S.PRIMARY_KEYS.items()
)

CHECK_FOREIGN_KEYS_SQL = """
SELECT sale_id, 'client_id' AS column_name, client_id AS missing_id, COUNT(*) AS bad_rows
FROM store_sales s WHERE client_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM store_clients c WHERE c.client_id = s.client_id) GROUP BY ALL
UNION ALL
SELECT sale_id, 'product_id', product_id, COUNT(*)
FROM store_sales s WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM store_products p WHERE p.product_id = s.product_id) GROUP BY ALL
"""

_TRIM_LEN = "length(rtrim({c}, ' ')) > {n}"

VALIDATE_CLIENTS_SQL = f"""
WITH r AS (SELECT *, COUNT(*) AS copies FROM store_clients GROUP BY ALL),
k AS (SELECT client_id, SUM(copies) AS n FROM r GROUP BY client_id),
v AS (
  SELECT r.*, list_sort(list_filter([
      CASE WHEN legal_or_physical NOT IN ('Юридична', 'Фізична') THEN 'domain' END,
      CASE WHEN {' OR '.join(_TRIM_LEN.format(c=c, n=n) for c, n in S.TEXT_LIMITS[S.CLIENTS].items())}
           THEN 'length' END,
      CASE WHEN company_name IS NULL OR legal_or_physical IS NULL THEN 'not_null' END,
      CASE WHEN NOT regexp_full_match(phone, '\\+?[0-9]{{10,15}}') THEN 'pattern' END,
      CASE WHEN k.n > 1 THEN 'primary_key' END], lambda x: x IS NOT NULL)) AS violations
  FROM r JOIN k USING (client_id))
SELECT client_id, company_name, legal_or_physical, address, phone, contact_person, account_number,
       copies, violations
FROM v WHERE len(violations) > 0
"""

VALIDATE_PRODUCTS_SQL = """
WITH r AS (SELECT *, COUNT(*) AS copies FROM store_products GROUP BY ALL),
k AS (SELECT product_id, SUM(copies) AS n FROM r GROUP BY product_id),
v AS (
  SELECT r.*, list_sort(list_filter([
      CASE WHEN length(rtrim(product_name, ' ')) > 100 THEN 'length' END,
      CASE WHEN price <= 0 OR stock_quantity < 0 THEN 'lower_bound' END,
      CASE WHEN product_name IS NULL OR price IS NULL OR stock_quantity IS NULL THEN 'not_null' END,
      CASE WHEN k.n > 1 THEN 'primary_key' END], lambda x: x IS NOT NULL)) AS violations
  FROM r JOIN k USING (product_id))
SELECT product_id, product_name, price, stock_quantity, copies, violations
FROM v WHERE len(violations) > 0
"""

VALIDATE_SALES_SQL = """
WITH r AS (SELECT *, COUNT(*) AS copies FROM store_sales GROUP BY ALL),
k AS (SELECT sale_id, SUM(copies) AS n FROM r GROUP BY sale_id),
v AS (
  SELECT r.*, list_sort(list_filter([
      CASE WHEN payment_method NOT IN ('готівковий', 'безготівковий') THEN 'domain' END,
      CASE WHEN (r.client_id IS NOT NULL AND r.client_id NOT IN (SELECT client_id FROM store_clients
                                                                 WHERE client_id IS NOT NULL))
             OR (r.product_id IS NOT NULL AND r.product_id NOT IN (SELECT product_id FROM store_products
                                                                   WHERE product_id IS NOT NULL))
           THEN 'foreign_key' END,
      CASE WHEN length(rtrim(payment_method, ' ')) > 20 THEN 'length' END,
      CASE WHEN quantity <= 0 OR delivery_cost < 0 THEN 'lower_bound' END,
      CASE WHEN sale_date IS NULL OR quantity IS NULL OR payment_method IS NULL
                OR delivery_needed IS NULL THEN 'not_null' END,
      CASE WHEN k.n > 1 THEN 'primary_key' END,
      CASE WHEN discount IS NOT NULL AND NOT (discount BETWEEN 3 AND 20) THEN 'range' END],
      lambda x: x IS NOT NULL)) AS violations
  FROM r JOIN k USING (sale_id))
SELECT sale_id, sale_date, client_id, product_id, quantity, discount, payment_method, delivery_needed,
       delivery_cost, copies, violations
FROM v WHERE len(violations) > 0
"""

DATA_QUALITY_SCORECARD_SQL = (
    "WITH rules(table_name, rule) AS (VALUES "
    + ", ".join(f"('{t}', '{r}')" for t, names in Q.RULE_NAMES.items() for r in names)
    + f"""),
vc AS ({VALIDATE_CLIENTS_SQL}), vp AS ({VALIDATE_PRODUCTS_SQL}), vs AS ({VALIDATE_SALES_SQL}),
b AS (
  SELECT 'store_clients' AS table_name, unnest(violations) AS rule, copies FROM vc
  UNION ALL SELECT 'store_products', unnest(violations), copies FROM vp
  UNION ALL SELECT 'store_sales', unnest(violations), copies FROM vs),
bs AS (SELECT table_name, rule, SUM(copies) AS broken_rows FROM b GROUP BY ALL),
t AS (SELECT 'store_clients' AS table_name, COUNT(*) AS total_rows FROM store_clients
      UNION ALL SELECT 'store_products', COUNT(*) FROM store_products
      UNION ALL SELECT 'store_sales', COUNT(*) FROM store_sales)
SELECT rules.table_name, rules.rule, CAST(COALESCE(bs.broken_rows, 0) AS BIGINT) AS broken_rows,
       t.total_rows, CAST(COALESCE(bs.broken_rows, 0) AS DOUBLE) / t.total_rows AS share
FROM rules LEFT JOIN bs USING (table_name, rule) JOIN t USING (table_name)
"""
)

BACKDATED_SALES_SQL = """
WITH d AS (SELECT sale_id, MAX(sale_date) AS latest FROM store_sales WHERE sale_date IS NOT NULL GROUP BY sale_id),
p AS (SELECT sale_id, latest,
             MAX(latest) OVER (ORDER BY sale_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_max_date
      FROM d)
SELECT DISTINCT s.sale_id, s.sale_date, p.previous_max_date,
       CAST(datediff('day', s.sale_date, p.previous_max_date) AS INTEGER) AS days_back
FROM store_sales s JOIN p ON s.sale_id = p.sale_id
WHERE s.sale_date IS NOT NULL AND datediff('day', s.sale_date, p.previous_max_date) >= 8
"""
