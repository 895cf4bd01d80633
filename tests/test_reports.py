"""Golden results of the six reports on the seed rows, edge rows and their invariants."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from tallyspark.plans import reports
from tallyspark.sources.store import Store


def by_key(rows, key):
    return {r[key]: r for r in rows}


def test_cash_sales_seed_order_and_totals(seed):
    rows = reports.cash_sales(seed).collect()
    assert [r.sale_id for r in rows] == [3, 7, 1, 5, 9]
    totals = {r.sale_id: r.total_amount for r in rows}
    assert totals == {1: D("190.95"), 3: D("383.01"), 5: D("194.00"), 7: D("237.88"), 9: D("285.00")}
    assert [f.name for f in reports.cash_sales(seed).schema.fields] == reports.SALE_REPORT_COLUMNS


def test_cash_sales_edge_order_uses_linguistic_collation(edge):
    rows = reports.cash_sales(edge).collect()
    # Ґ sorts between Г and Д, so the client "Ґрунт" comes first; binary order would put it last.
    assert [r.sale_id for r in rows] == [11, 3, 7, 1, 5, 9, 15]
    assert rows[0].total_amount is None


def test_delivery_sales_gains_only_the_flagged_sale(seed, edge):
    assert {r.sale_id for r in reports.delivery_sales(seed).collect()} == {1, 3, 4, 6, 8, 10}
    assert {r.sale_id for r in reports.delivery_sales(edge).collect()} == {1, 3, 4, 6, 8, 10, 11}


def test_rounding_is_half_away_from_zero(spark, seed):
    # 97.485 = 100.50 x 1 x (1 - 3/100): half-even would give 97.48.
    tie = Store(seed.clients, seed.products, seed.sales.filter("sale_id = 1").withColumn("discount", F.lit(D("3.00")).cast("decimal(5,2)")).withColumn("quantity", F.lit(1)))
    assert reports.cash_sales(tie).collect()[0].total_amount == D("97.49")


def test_purchase_counts(edge):
    rows = reports.client_purchase_counts(edge).collect()
    assert [(r.client_id, r.purchase_count) for r in rows] == [(1, 5), (2, 4), (3, 2), (4, 2), (6, 1), (5, 0)]


def test_client_totals_and_purchases(seed, edge):
    assert [(r.total_amount, r.discounted_amount) for r in reports.client_totals(seed, 2).collect()] == [
        (D("891.35"), D("802.215000"))
    ]
    assert [(r.total_amount, r.discounted_amount) for r in reports.client_totals(edge, 1).collect()] == [
        (D("751.00"), D("669.950000"))
    ]
    assert [(r.total_amount, r.discounted_amount) for r in reports.client_totals(edge, 6).collect()] == [
        (D("100.50"), None)
    ]
    assert reports.client_totals(edge, 5).count() == 0
    assert reports.client_totals(edge, 999).count() == 0
    assert [r.sale_id for r in reports.client_purchases(edge, 1).collect()] == [1, 14, 5, 9]
    assert [r.sale_id for r in reports.client_purchases(edge, 2).collect()] == [2, 6, 10, 15]


def test_payment_summary(edge):
    rows = by_key(reports.payment_summary(edge).collect(), "client_id")
    assert (rows[1].cash_payment, rows[1].non_cash_payment) == (D("701.00"), D("50.00"))
    assert (rows[2].cash_payment, rows[2].non_cash_payment) == (D("100.50"), D("891.35"))
    assert (rows[5].cash_payment, rows[5].non_cash_payment) == (D("0.00"), D("0.00"))
    assert (rows[6].cash_payment, rows[6].non_cash_payment) == (D("100.50"), D("0.00"))
    assert [r.client_id for r in reports.payment_summary(edge).collect()] == [1, 2, 3, 4, 5, 6]


def test_payment_split_adds_up_to_client_totals(edge):
    totals = {r.client_id: r.total_amount for r in reports.all_client_totals(edge).collect()}
    for r in reports.payment_summary(edge).collect():
        if r.client_id in totals:
            assert r.cash_payment + r.non_cash_payment == totals[r.client_id]


def test_first_cash_sale_is_the_first_report_row(edge):
    assert [r.sale_id for r in reports.first_cash_sale(edge).collect()] == [11]


def test_histories_are_numbered_per_client_in_date_order(edge):
    rows = reports.all_client_purchase_histories(edge).collect()
    one = sorted((r.seq, r.sale_id) for r in rows if r.client_id == 1)
    assert one == [(1, 1), (2, 14), (3, 5), (4, 9)]
    assert all(r.client_id is not None for r in rows)


def test_results_do_not_depend_on_partitioning(spark, edge):
    before = sorted(reports.payment_summary(edge).collect())
    shuffled = Store(edge.clients.repartition(7), edge.products.repartition(3), edge.sales.repartition(5))
    assert sorted(reports.payment_summary(shuffled).collect()) == before
