"""SQL surface (views, table functions, named reports, export) and the loaders' write behaviour."""

import datetime as dt
import os

import pytest

from tallyspark import schema as S
from tallyspark.plans import catalog, reports


def test_named_reports_check_name_and_argument(seed):
    rows = catalog.run_named_report(seed, "client_purchases", client_id=1).collect()
    assert [r.sale_id for r in rows] == [1, 5, 9]
    with pytest.raises(KeyError):
        catalog.run_named_report(seed, "no_such_report")
    with pytest.raises(TypeError):
        catalog.run_named_report(seed, "client_purchases", client_id="1; DROP")
    with pytest.raises(TypeError):
        catalog.run_named_report(seed, "client_purchases")


def test_scan_resolves_names_without_splicing(spark, seed):
    assert catalog.scan_relation(spark, S.SALES, seed).count() == 10
    with pytest.raises(ValueError):
        catalog.scan_relation(spark, "store_sales; DROP", seed)


def line(batch, line_no, **kw):
    base = dict(
        received_at=dt.datetime(2024, 12, 1, 9), sale_date="2024-12-01", client_id=1, product_id=1, quantity=1,
        discount=None, payment_method=S.CASH, delivery_needed=False, delivery_cost=None,
    )
    base.update(kw)
    return (batch, line_no, base["received_at"], base["sale_date"], base["client_id"], base["product_id"],
            base["quantity"], base["discount"], base["payment_method"], base["delivery_needed"], base["delivery_cost"])


def client_line(batch, line_no, kind=S.LEGAL_ENTITY):
    return (batch, line_no, dt.datetime(2024, 12, 1, 8), "Нова фірма", kind, None, "0501234567", None, None)
