"""The SQL surface: catalog views, SQL table functions, named reports and exports.

SQL users query the reports as views (``cash_sales_view`` and friends, with
the Ukrainian column labels) and call the per-client reports as table
functions.  Arguments are always bound as values, never spliced into text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyspark import schema as S
from tallyspark.plans import reports
from tallyspark.sources.store import Store

_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def _checked_name(name: str) -> str:
    if not isinstance(name, str) or not _IDENTIFIER.fullmatch(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def _quoted(label: str) -> str:
    return "`" + label.replace("`", "``") + "`"


def _distinct(db: str, table: str) -> str:
    if table != S.SALES:
        return f"(SELECT DISTINCT * FROM {db}.{table})"
    # few sales repeat: dealt out first, they don't fill the memory of the tasks that read them
    cols = ", ".join(S.SALES_SCHEMA.fieldNames())
    return f"(SELECT DISTINCT * FROM (SELECT /*+ REPARTITION({cols}) */ * FROM {db}.{table}))"


def _money_sql(net: bool) -> str:
    gross = "p.price * s.quantity"
    return f"{gross} * (100 - s.discount) * 0.01BD" if net else gross


def report_view_statements(db: str) -> dict[str, str]:
    """CREATE OR REPLACE VIEW statements of the three report views, English and labelled."""
    db = _checked_name(db)
    s, c, p = _distinct(db, S.SALES), _distinct(db, S.CLIENTS), _distinct(db, S.PRODUCTS)

    def lines(clients: str) -> str:
        return f"""{', '.join(S.SALE_REPORT_LABELS)}
        FROM (SELECT /*+ SHUFFLE_HASH(c, p) */ s.*, c.*, p.product_name, CAST(ROUND({_money_sql(True)}, 2) AS DECIMAL(38,2)) AS total_amount
              FROM {s} s JOIN {clients} c ON s.client_id = c.id JOIN {p} p ON s.product_id = p.product_id)"""

    named = f"(SELECT client_id AS id, company_name FROM {c})"
    # Distinct client names ranked in the Unicode collation (range partitioned,
    # sorted within partitions, position as order), so rows sort by a long.
    name_order = f"""
        SELECT k.company_name, o._order
        FROM (SELECT DISTINCT company_name, collate(company_name, 'UNICODE') AS _class
              FROM {c} WHERE company_name IS NOT NULL) k
        JOIN (SELECT _class, monotonically_increasing_id() AS _order
              FROM (SELECT _class
                    FROM (SELECT /*+ REPARTITION_BY_RANGE(_class) */ DISTINCT collate(company_name, 'UNICODE') AS _class
                          FROM {c} WHERE company_name IS NOT NULL)
                    SORT BY _class)) o
        ON k._class = o._class"""
    # The order comes along with the clients, and sales are counted before the join: neither
    # view shuffles sale lines by company name or gathers a large client's lines.
    ordered = f"""(SELECT k.client_id AS id, k.company_name, n._order
                   FROM {c} k LEFT JOIN ({name_order}) n ON k.company_name = n.company_name)"""
    views = {
        "cash_sales": f"""
        SELECT {lines(ordered)}
        WHERE payment_method = '{S.CASH}'
        ORDER BY _order ASC NULLS LAST, sale_id, product_name""",
        "delivery_sales": f"SELECT {lines(named)}\n        WHERE delivery_needed",
        "client_purchase_counts": f"""
        SELECT k.client_id, k.company_name, COALESCE(n.sales, 0) AS purchase_count
        FROM (SELECT DISTINCT client_id, company_name FROM {c}) k
        LEFT JOIN (SELECT client_id, COUNT(sale_id) AS sales FROM {s} GROUP BY client_id) n ON k.client_id = n.client_id
        ORDER BY purchase_count DESC, k.client_id""",
    }
    labelled = {
        "cash_sales_view": ("cash_sales", S.SALE_REPORT_LABELS),
        "delivery_sales_view": ("delivery_sales", S.SALE_REPORT_LABELS),
        "count_client_purchases_view": ("client_purchase_counts", S.PURCHASE_COUNT_LABELS),
    }
    statements = {name: f"CREATE OR REPLACE VIEW {db}.{name} AS {sql}" for name, sql in views.items()}
    for name, (source, labels) in labelled.items():
        cols = ", ".join(f"{c} AS {_quoted(label)}" for c, label in labels.items())
        statements[name] = f"CREATE OR REPLACE VIEW {db}.{name} AS SELECT {cols} FROM {db}.{source}"
    return statements


def register_report_views(spark: SparkSession, db: str) -> DataFrame:
    """Create or replace the report views; one row per labelled view with its row count read through SQL."""
    for sql in report_view_statements(db).values():
        spark.sql(sql)
    names = ["cash_sales_view", "delivery_sales_view", "count_client_purchases_view"]
    counts = [(n, spark.sql(f"SELECT COUNT(*) FROM {db}.{n}").collect()[0][0]) for n in names]
    return spark.createDataFrame(counts, "view_name string, row_count bigint")


def table_function_statements(db: str) -> dict[str, str]:
    """CREATE OR REPLACE FUNCTION statements of the three report table functions."""
    db = _checked_name(db)
    s, c, p = _distinct(db, S.SALES), _distinct(db, S.CLIENTS), _distinct(db, S.PRODUCTS)
    return {
        "calculate_total_and_discounted_amount": f"""
CREATE OR REPLACE FUNCTION {db}.calculate_total_and_discounted_amount(wanted_client BIGINT)
RETURNS TABLE (client_name STRING, total_amount DECIMAL(38,2), discounted_amount DECIMAL(38,6))
RETURN SELECT c.company_name, CAST(SUM({_money_sql(False)}) AS DECIMAL(38,2)),
              CAST(SUM({_money_sql(True)}) AS DECIMAL(38,6))
FROM {s} s JOIN {c} c ON s.client_id = c.client_id JOIN {p} p ON s.product_id = p.product_id
WHERE c.client_id = wanted_client
GROUP BY c.company_name""",
        "get_client_purchases": f"""
CREATE OR REPLACE FUNCTION {db}.get_client_purchases(wanted_client BIGINT)
RETURNS TABLE (sale_id BIGINT, sale_date DATE, product_name STRING, quantity INT, discount DECIMAL(5,2),
               payment_method STRING, delivery_needed BOOLEAN, delivery_cost DECIMAL(10,2))
RETURN SELECT s.sale_id, s.sale_date, p.product_name, s.quantity, s.discount, s.payment_method,
              s.delivery_needed, s.delivery_cost
FROM {s} s JOIN {p} p ON s.product_id = p.product_id
WHERE s.client_id = wanted_client
ORDER BY s.sale_date ASC NULLS LAST, s.sale_id, p.product_name""",
        "calculate_payment_sum": f"""
CREATE OR REPLACE FUNCTION {db}.calculate_payment_sum()
RETURNS TABLE (client_id BIGINT, company_name STRING, cash_payment DECIMAL(38,2),
               non_cash_payment DECIMAL(38,2))
RETURN SELECT k.client_id, k.company_name,
              CAST(COALESCE(m.cash_payment, 0) AS DECIMAL(38,2)),
              CAST(COALESCE(m.non_cash_payment, 0) AS DECIMAL(38,2))
FROM (SELECT DISTINCT client_id, company_name FROM {c}) k
LEFT JOIN (SELECT s.client_id,
                  SUM(CASE WHEN s.payment_method = '{S.CASH}' THEN {_money_sql(False)} ELSE 0 END) AS cash_payment,
                  SUM(CASE WHEN s.payment_method = '{S.NON_CASH}' THEN {_money_sql(False)} ELSE 0 END)
                    AS non_cash_payment
           FROM {s} s JOIN {p} p ON s.product_id = p.product_id
           WHERE s.client_id IS NOT NULL
           GROUP BY s.client_id) m ON k.client_id = m.client_id
ORDER BY k.client_id""",
    }


def call_table_function(spark: SparkSession, db: str, name: str, client_id: int | None = None) -> DataFrame:
    """Call a registered report function with its argument bound as a value."""
    name = _checked_name(name)
    args = {} if client_id is None else {"client_id": _client_id(client_id)}
    call = f"SELECT * FROM {name}()" if client_id is None else f"SELECT * FROM {name}(:client_id)"
    # Table functions are called unqualified: resolve in ``db``, then restore the session's database.
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(_checked_name(db))
    try:
        return spark.sql(call, args=args)
    finally:
        spark.catalog.setCurrentDatabase(previous)


def register_report_functions(spark: SparkSession, db: str, client_id: int = 1) -> DataFrame:
    """Create or replace the table functions and call each; one row per function with its row count."""
    for sql in table_function_statements(db).values():
        spark.sql(sql)
    calls = [
        ("calculate_total_and_discounted_amount", client_id),
        ("get_client_purchases", client_id),
        ("calculate_payment_sum", None),
    ]
    counts = [(n, call_table_function(spark, db, n, arg).count()) for n, arg in calls]
    return spark.createDataFrame(counts, "function_name string, row_count bigint")


def _client_id(value) -> int:
    if isinstance(value, bool) or not isinstance(value, int):
        raise TypeError(f"client id must be an integer, got {value!r}")
    return value


@dataclass(frozen=True)
class NamedReport:
    run: Callable[..., DataFrame]
    takes_client: bool


REPORTS = {
    "cash_sales": NamedReport(reports.cash_sales, False),
    "delivery_sales": NamedReport(reports.delivery_sales, False),
    "client_purchase_counts": NamedReport(reports.client_purchase_counts, False),
    "client_totals": NamedReport(reports.client_totals, True),
    "client_purchases": NamedReport(reports.client_purchases, True),
    "payment_summary": NamedReport(reports.payment_summary, False),
}


def run_named_report(store: Store, name: str, client_id=None) -> DataFrame:
    """Run a report from the registry; the client id, if the report takes one, must be an integer."""
    if name not in REPORTS:
        raise KeyError(f"unknown report: {name!r}")
    report = REPORTS[name]
    if report.takes_client:
        return report.run(store, client_id=_client_id(client_id))
    if client_id is not None:
        raise TypeError(f"report {name!r} takes no client id")
    return report.run(store)


def scan_relation(spark: SparkSession, name: str, store: Store | None = None) -> DataFrame:
    """Every row of a stored table or registered view named at run time, unchanged.

    ``name`` may be qualified by a database; it is resolved through the
    catalog, never spliced into SQL.  An unqualified stored-table name is
    read from ``store`` when one is given.
    """
    parts = name.split(".")
    for part in parts:
        _checked_name(part)
    if store is not None and len(parts) == 1 and name in S.STORED_TABLES:
        return store.table(name)
    if spark.catalog.tableExists(name):
        return spark.table(name)
    raise KeyError(f"no such relation: {name!r}")


EXPORT_RELATIONS = (*S.STORED_TABLES, "cash_sales", "delivery_sales", "client_purchase_counts")


def export_database(spark: SparkSession, db: str, out_root: str, relations=EXPORT_RELATIONS) -> DataFrame:
    """Write every non-temporary relation of ``db`` to its own folder; return a column manifest.

    Relations are listed from the catalog (temporary views skipped).  The
    manifest has one row per relation and column: position, name, Spark SQL
    type and the relation's row count.
    """
    listed = [t for t in spark.catalog.listTables(_checked_name(db)) if not t.isTemporary]
    wanted = [t.name for t in listed if relations is None or t.name in relations]
    manifest = []
    for name in sorted(wanted):
        df = spark.table(f"{db}.{name}")
        df.write.parquet(f"{out_root}/{name}")
        written = spark.read.parquet(f"{out_root}/{name}")
        rows = written.count()
        for i, field in enumerate(df.schema.fields, start=1):
            manifest.append((name, i, field.name, field.dataType.simpleString(), rows))
    return spark.createDataFrame(
        manifest, "table_name string, ordinal int, column_name string, data_type string, row_count bigint"
    )


# DuckDB statement stating what scanning the stored sales returns, for the tests.
SCAN_RELATION_SQL = "SELECT * FROM store_sales"


def _count_sql(name: str, sql: str, label: str) -> str:
    return f"SELECT '{name}' AS {label}, COUNT(*) AS row_count FROM ({sql})"


def _oracle_statements() -> dict[str, str]:
    views = {
        "cash_sales_view": reports.CASH_SALES_SQL,
        "delivery_sales_view": reports.DELIVERY_SALES_SQL,
        "count_client_purchases_view": reports.CLIENT_PURCHASE_COUNTS_SQL,
    }
    functions = {
        "calculate_total_and_discounted_amount": reports.CLIENT_TOTALS_SQL,
        "get_client_purchases": reports.CLIENT_PURCHASES_SQL,
        "calculate_payment_sum": reports.PAYMENT_SUMMARY_SQL,
    }
    relations = {
        S.CLIENTS: ("SELECT * FROM store_clients", S.CLIENTS_SCHEMA.fields),
        S.PRODUCTS: ("SELECT * FROM store_products", S.PRODUCTS_SCHEMA.fields),
        S.SALES: ("SELECT * FROM store_sales", S.SALES_SCHEMA.fields),
    }
    report_types = {
        "cash_sales": reports.CASH_SALES_SQL,
        "delivery_sales": reports.DELIVERY_SALES_SQL,
        "client_purchase_counts": reports.CLIENT_PURCHASE_COUNTS_SQL,
    }
    sale_line_types = [
        ("sale_id", "bigint"), ("sale_date", "date"), ("company_name", "string"), ("product_name", "string"),
        ("quantity", "int"), ("discount", "decimal(5,2)"), ("payment_method", "string"),
        ("delivery_needed", "boolean"), ("delivery_cost", "decimal(10,2)"), ("total_amount", "decimal(38,2)"),
    ]
    count_types = [("client_id", "bigint"), ("company_name", "string"), ("purchase_count", "bigint")]
    manifest = []
    for name, (sql, fields) in relations.items():
        for i, f in enumerate(fields, start=1):
            manifest.append(
                f"SELECT '{name}' AS table_name, {i} AS ordinal, '{f.name}' AS column_name, "
                f"'{f.dataType.simpleString()}' AS data_type, (SELECT COUNT(*) FROM ({sql})) AS row_count"
            )
    for name, sql in report_types.items():
        for i, (col, typ) in enumerate(count_types if name == "client_purchase_counts" else sale_line_types, start=1):
            manifest.append(
                f"SELECT '{name}', {i}, '{col}', '{typ}', (SELECT COUNT(*) FROM ({sql}))"
            )
    return {
        "register_report_views": " UNION ALL ".join(_count_sql(n, q, "view_name") for n, q in views.items()),
        "register_report_functions": " UNION ALL ".join(
            _count_sql(n, q, "function_name") for n, q in functions.items()
        ),
        "export_store_snapshot": " UNION ALL ".join(manifest),
    }


# DuckDB statements stating the registration counts and the export manifest, for the tests.
REGISTER_REPORT_VIEWS_SQL = _oracle_statements()["register_report_views"]
REGISTER_REPORT_FUNCTIONS_SQL = _oracle_statements()["register_report_functions"]
EXPORT_STORE_SNAPSHOT_SQL = _oracle_statements()["export_store_snapshot"]
