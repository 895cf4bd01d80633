"""Raw insert batches: coercion to stored types, replay removal and id assignment.

Insert lines arrive in batches (``batch_id``, ``line_no``, ``received_at``).
A batch delivered twice repeats the same (batch_id, line_no) rows; a batch
re-sent later carries a new batch_id.  Insertion order is received_at, then
batch_id, then line_no.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark import schema as S
from tallyspark.functions.coerce import failed_columns, int_from_long, iso_date, money_from_double
from tallyspark.functions.text import fit_to_limit
from tallyspark.operators.relational import dealt_out
from tallyspark.operators.sequence import number_rows

INSERTION_ORDER = ["received_at", "batch_id", "line_no"]
SALE_VALUE_COLUMNS = [
    "sale_date",
    "client_id",
    "product_id",
    "quantity",
    "discount",
    "payment_method",
    "delivery_needed",
    "delivery_cost",
]


def coerce_sale_lines(lines: DataFrame) -> DataFrame:
    """Raw sale lines in the stored types, with the sorted names of columns that failed."""
    converted = {
        "sale_date": iso_date("sale_date"),
        "quantity": int_from_long("quantity"),
        "discount": money_from_double("discount", 5),
        "delivery_cost": money_from_double("delivery_cost", 10),
    }
    failures = failed_columns([(c, F.col(c), out) for c, out in converted.items()])
    return lines.select(
        "batch_id",
        "line_no",
        "received_at",
        converted["sale_date"].alias("sale_date"),
        "client_id",
        "product_id",
        converted["quantity"].alias("quantity"),
        converted["discount"].alias("discount"),
        "payment_method",
        "delivery_needed",
        converted["delivery_cost"].alias("delivery_cost"),
        failures.alias("coercion_failures"),
    )


def coerce_product_lines(lines: DataFrame) -> DataFrame:
    """Raw product lines in the stored types, flagging prices and stocks that failed."""
    converted = {"price": money_from_double("price", 10), "stock_quantity": int_from_long("stock_quantity")}
    failures = failed_columns([(c, F.col(c), out) for c, out in converted.items()])
    return lines.select(
        "batch_id",
        "line_no",
        "received_at",
        "product_name",
        converted["price"].alias("price"),
        converted["stock_quantity"].alias("stock_quantity"),
        failures.alias("coercion_failures"),
    )


def drop_replayed_lines(lines: DataFrame) -> DataFrame:
    """One row per (batch_id, line_no), all columns kept, with ``copies`` delivered."""
    values = [c for c in lines.columns if c not in ("batch_id", "line_no")]
    return dealt_out(lines, "batch_id", "line_no").groupBy("batch_id", "line_no").agg(
        F.first(F.struct(*values)).alias("_row"), F.count(F.lit(1)).alias("copies")
    ).select("batch_id", "line_no", *[F.col(f"_row.{c}").alias(c) for c in values], "copies")


def first_copies(lines: DataFrame) -> DataFrame:
    """Each (batch_id, line_no) once, without the copy count."""
    return drop_replayed_lines(lines).drop("copies")


def detect_resent_batches(lines: DataFrame) -> DataFrame:
    """Batches whose lines repeat an earlier batch's lines under a new batch id.

    Each batch gets an order-independent fingerprint: the XOR of two 64-bit
    hashes of its distinct lines (NULL-aware JSON of line_no and values) plus
    its line count.  Batches with equal fingerprints form a class; every
    batch but the earliest (received_at, then batch_id) is reported against
    the earliest.  Grouping by fingerprint never pairs batches up.
    """
    distinct_lines = first_copies(lines)
    content = F.to_json(F.struct("line_no", *SALE_VALUE_COLUMNS))
    batches = distinct_lines.groupBy("batch_id").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.bit_xor(F.xxhash64(F.lit("content-a"), content)).alias("_h1"),
        F.bit_xor(F.xxhash64(F.lit("content-b"), content)).alias("_h2"),
    )
    fingerprint = ["lines", "_h1", "_h2"]
    earliest = batches.groupBy(*fingerprint).agg(
        F.min(F.struct("received_at", "batch_id")).alias("_first")
    )
    return (
        batches.join(earliest, fingerprint)
        .filter(F.col("batch_id") != F.col("_first.batch_id"))
        .select("batch_id", F.col("_first.batch_id").alias("original_batch_id"), F.col("lines").cast("bigint"))
    )


def next_id(table: DataFrame, key: str) -> int:
    """The id after the largest stored one (1 for an empty table)."""
    top = table.agg(F.max(key)).collect()[0][0]
    return 1 if top is None else int(top) + 1


def assign_ids(lines: DataFrame, key: str, start: int) -> DataFrame:
    """Dense increasing ids from ``start`` in insertion order; repeats get their own ids."""
    order = [F.col(c).asc_nulls_last() for c in INSERTION_ORDER] + [
        F.col(c).asc_nulls_last() for c in lines.columns if c not in INSERTION_ORDER
    ]
    return number_rows(lines, order, start=start, name=key)


def assign_sale_ids(sale_inserts: DataFrame, sales: DataFrame) -> DataFrame:
    """Every sale insert line with a sale id continuing the stored sequence.

    Copies of a line agree on every reported column, so only the insertion
    order columns are numbered (and checkpointed), not whole lines.
    """
    numbered = assign_ids(sale_inserts.select(*INSERTION_ORDER), "sale_id", next_id(sales, "sale_id"))
    return numbered.select("sale_id", "batch_id", "line_no", "received_at")


def client_rows_from_lines(client_inserts: DataFrame, clients: DataFrame) -> DataFrame:
    """Client insert lines as stored rows under new ids; texts over their limit by spaces only are cut."""
    limits = S.TEXT_LIMITS[S.CLIENTS]
    fitted = client_inserts.select(
        "batch_id", "line_no", "received_at", *[fit_to_limit(c, n).alias(c) for c, n in limits.items()]
    )
    numbered = assign_ids(fitted, "client_id", next_id(clients, "client_id"))
    return numbered.select("client_id", "batch_id", "line_no", *limits.keys())


def product_rows_from_lines(product_inserts: DataFrame, products: DataFrame) -> DataFrame:
    """Product insert lines as stored rows under new ids; names over their limit by spaces only are cut."""
    limit = S.TEXT_LIMITS[S.PRODUCTS]["product_name"]
    fitted = coerce_product_lines(product_inserts).withColumn("product_name", fit_to_limit("product_name", limit))
    numbered = assign_ids(fitted, "product_id", next_id(products, "product_id"))
    return numbered.select("product_id", "batch_id", "line_no", "product_name", "price", "stock_quantity")


# DuckDB statements stating each result over the insert tables, for the tests.


def _money_sql(col: str, precision: int) -> str:
    return f"TRY_CAST(ROUND(TRY_CAST(printf('%.14e', {col}) AS DECIMAL(38,18)), 2) AS DECIMAL({precision},2))"


_DATE_SQL = (
    "CASE WHEN regexp_full_match(regexp_replace(sale_date, '^\\s+|\\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(TRY_STRPTIME(regexp_replace(sale_date, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END"
)
_INT_SQL = "CASE WHEN {c} BETWEEN -2147483648 AND 2147483647 THEN CAST({c} AS INTEGER) END"

COERCE_SALE_INSERTS_SQL = f"""
WITH x AS (
  SELECT batch_id, line_no, received_at, sale_date AS raw_date, quantity AS raw_quantity,
         discount AS raw_discount, delivery_cost AS raw_cost,
         {_DATE_SQL} AS sale_date, client_id, product_id, {_INT_SQL.format(c='quantity')} AS quantity,
         {_money_sql('discount', 5)} AS discount, payment_method, delivery_needed,
         {_money_sql('delivery_cost', 10)} AS delivery_cost
  FROM sale_inserts)
SELECT batch_id, line_no, received_at, sale_date, client_id, product_id, quantity, discount, payment_method,
       delivery_needed, delivery_cost,
       list_sort(list_filter([
         CASE WHEN raw_cost IS NOT NULL AND delivery_cost IS NULL THEN 'delivery_cost' END,
         CASE WHEN raw_discount IS NOT NULL AND discount IS NULL THEN 'discount' END,
         CASE WHEN raw_quantity IS NOT NULL AND quantity IS NULL THEN 'quantity' END,
         CASE WHEN raw_date IS NOT NULL AND sale_date IS NULL THEN 'sale_date' END], lambda v: v IS NOT NULL))
         AS coercion_failures
FROM x
"""

PRODUCT_MONEY_SQL = _money_sql("price", 10)

COERCE_PRODUCT_INSERTS_SQL = f"""
WITH x AS (
  SELECT batch_id, line_no, received_at, product_name, price AS raw_price, stock_quantity AS raw_stock,
         {PRODUCT_MONEY_SQL} AS price, {_INT_SQL.format(c='stock_quantity')} AS stock_quantity
  FROM product_inserts)
SELECT batch_id, line_no, received_at, product_name, price, stock_quantity,
       list_sort(list_filter([
         CASE WHEN raw_price IS NOT NULL AND price IS NULL THEN 'price' END,
         CASE WHEN raw_stock IS NOT NULL AND stock_quantity IS NULL THEN 'stock_quantity' END],
         lambda v: v IS NOT NULL)) AS coercion_failures
FROM x
"""

DROP_REPLAYED_INSERT_LINES_SQL = """
SELECT *, COUNT(*) AS copies FROM sale_inserts GROUP BY ALL
"""

DETECT_RESENT_BATCHES_SQL = """
WITH l AS (SELECT DISTINCT * FROM sale_inserts),
b AS (SELECT batch_id, MIN(received_at) AS r, COUNT(*) AS lines,
             string_agg(CAST(to_json(struct_pack(line_no := line_no, sale_date := sale_date, client_id := client_id,
                 product_id := product_id, quantity := quantity, discount := discount,
                 payment_method := payment_method, delivery_needed := delivery_needed,
                 delivery_cost := delivery_cost)) AS VARCHAR), '|' ORDER BY line_no) AS content
      FROM l GROUP BY batch_id),
f AS (SELECT batch_id, lines, FIRST_VALUE(batch_id) OVER (PARTITION BY content ORDER BY r, batch_id) AS first
      FROM b)
SELECT batch_id, first AS original_batch_id, lines FROM f WHERE batch_id <> first
"""

ASSIGN_SALE_IDS_SQL = """
SELECT (SELECT MAX(sale_id) FROM store_sales)
         + ROW_NUMBER() OVER (ORDER BY received_at, batch_id, line_no) AS sale_id,
       batch_id, line_no, received_at
FROM sale_inserts
"""

_FIT_SQL = "CASE WHEN length({c}) > {n} AND length(rtrim({c}, ' ')) <= {n} THEN substr({c}, 1, {n}) ELSE {c} END"

APPEND_CLIENT_INSERTS_SQL = (
    "SELECT (SELECT MAX(client_id) FROM store_clients)"
    " + ROW_NUMBER() OVER (ORDER BY received_at, batch_id, line_no) AS client_id, batch_id, line_no, "
    + ", ".join(f"{_FIT_SQL.format(c=c, n=n)} AS {c}" for c, n in S.TEXT_LIMITS[S.CLIENTS].items())
    + " FROM client_inserts"
)
