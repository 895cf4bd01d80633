"""Every building block runs on tables with odd rows; filters, joins, sums and expressions return the right values."""

import pytest

from tallyspark import schema as S
from tallyspark.operators import relational as R
from tallyspark.functions import money
from tallyspark.plans import building_blocks as B

from .oracle import differences, duck

ONLY_RUN = [
    "sort_by_text", "sort_ascending", "sort_descending", "limit_rows", "check_not_null", "check_domain",
    "check_pattern", "check_lower_bound", "check_between", "check_length", "coerce_types", "check_primary_key",
    "check_foreign_key", "validate_table", "assign_ids", "scan_table", "run_report",
]

LABELS = ", ".join(f'{column} AS "{label}"' for column, label in S.SALE_REPORT_LABELS.items())
PRICED = "s JOIN (SELECT product_id, price FROM p) USING (product_id)"
GROSS, NET = "price * quantity", "price * quantity * (100 - discount) / 100"

VALUES = {
    "filter_payment_method": f"SELECT * FROM s WHERE payment_method = '{S.CASH}'",
    "filter_delivery": "SELECT * FROM s WHERE delivery_needed",
    "filter_client": "SELECT * FROM s WHERE client_id = 1",
    "project_labels": f"""SELECT {LABELS} FROM (
        SELECT *, CAST(round(CAST(price * quantity AS DECIMAL(30,2)) * (100 - discount) * 0.01, 2) AS DECIMAL(38,2)) AS total_amount
        FROM s JOIN c USING (client_id) JOIN p USING (product_id) WHERE payment_method = '{S.CASH}')""",
    "join_sales_products": "SELECT product_id, s.* EXCLUDE (product_id), p.* EXCLUDE (product_id) FROM s JOIN p USING (product_id)",
    "left_join_chain": """SELECT product_id, client_id, company_name, s.* EXCLUDE (client_id, product_id), price
        FROM (SELECT client_id, company_name FROM c) LEFT JOIN s USING (client_id)
        LEFT JOIN (SELECT product_id, price FROM p) USING (product_id)""",
    "grouped_sum": f"SELECT client_id, sum({GROSS}), sum(CAST(price * quantity AS DECIMAL(30,2)) * (100 - discount) * 0.01) FROM {PRICED} WHERE client_id IS NOT NULL GROUP BY 1",
    "gross_amount": f"SELECT sale_id, {GROSS} FROM {PRICED}",
    "amount_when": f"SELECT sale_id, CASE WHEN payment_method = '{S.CASH}' THEN {GROSS} ELSE 0 END FROM {PRICED}",
    "zero_if_null": f"SELECT sale_id, coalesce(discount, 0) FROM {PRICED}",
}


@pytest.mark.parametrize("name", ONLY_RUN)
def test_block_runs_on_odd_rows(spark, data_dir, name):
    df = getattr(B, name)(spark, f"{data_dir}/odd")
    assert df.columns
    df.limit(3).collect()


@pytest.mark.parametrize("name", sorted(VALUES))
def test_block_returns_the_right_rows(spark, data_dir, name):
    con = duck(f"{data_dir}/odd")
    for short, table in (("s", S.SALES), ("c", S.CLIENTS), ("p", S.PRODUCTS)):
        con.execute(f"CREATE VIEW {short} AS SELECT DISTINCT * FROM {table}")
    only_spark, only_sql = differences(getattr(B, name)(spark, f"{data_dir}/odd"), con, VALUES[name])
    assert not only_spark and not only_sql, (only_spark, only_sql)


def test_expression_blocks_return_sale_id_and_value(spark, data_dir):
    for name in ("net_amount", "round_money"):
        assert getattr(B, name)(spark, f"{data_dir}/odd").columns[0] == "sale_id"


def test_grouped_count_counts_idle_clients_as_zero(spark, data_dir):
    df = B.grouped_count(spark, f"{data_dir}/odd")
    assert df.filter("purchase_count = 0").count() > 0


def test_left_joins_keep_clients_without_sales_and_sales_without_products(edge):
    found = R.left_join_chain(edge.clients.select("client_id"), edge.sales.select("client_id", "sale_id", "product_id"), edge.products.select("product_id", "price"))
    rows = {(r.client_id, r.sale_id, r.price is None) for r in found.collect()}
    assert (5, None, True) in rows and (1, 13, True) in rows and (1, 1, False) in rows
    assert len(rows) == found.count() == 15


def test_sums_of_several_amounts(edge):
    priced = R.join_sales_products(edge.sales, edge.products)
    sums = R.grouped_sum(priced, ["client_id"], {"gross": money.gross_amount(), "discount": money.zero_if_null("discount"), "cost": priced.delivery_cost})
    found = {r.client_id: (str(r.gross), str(r.discount), r.cost) for r in sums.collect()}
    assert found[6] == ("100.50", "0.00", None)  # all costs missing: no sum
    assert found[1][:2] == ("751.00", "13.00")
