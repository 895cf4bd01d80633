"""Feeds applied in parts, again, and as streams."""

import datetime as dt

from pyspark.sql import functions as F

from tallyspark import jobs
from tallyspark import schema as S
from tallyspark.plans import feeds
from tallyspark.sources.store import read_store, read_table

from .conftest import SEED_CLIENTS, SEED_PRODUCTS, SEED_SALES, make_store


def rows_of(frame):
    return sorted(map(repr, frame.collect()))


def test_feeds_taken_in_parts_and_again(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    store = read_store(spark, folder)
    lines, requests = read_table(spark, folder, S.SALE_INSERTS), read_table(spark, folder, S.REMOVAL_REQUESTS)
    at_once = rows_of(feeds.apply_store_feeds(spark, store, lines, requests, f"{scratch}/once"))
    middle = lines.agg(F.expr("percentile_approx(received_at, 0.5)")).first()[0]
    early = F.col("received_at") <= middle, F.col("requested_at") <= middle
    feeds.apply_store_feeds(spark, store, lines.filter(early[0]), requests.filter(early[1]), f"{scratch}/parts")
    # the second part brings the first one along again
    removed = rows_of(feeds.apply_store_feeds(spark, store, lines, requests.filter(~early[1]), f"{scratch}/parts").filter("status = 'removed'"))
    assert removed == [r for r in at_once if "'removed'" in r]
    sales = [rows_of(feeds.current_store(spark, f"{scratch}/{way}").sales.drop("sale_id")) for way in ("once", "parts")]
    assert sales[0] == sales[1]
    ids = feeds.current_store(spark, f"{scratch}/parts").sales.join(store.sales, "sale_id", "left_anti")
    assert ids.count() == ids.select("sale_id").distinct().count()


def test_without_removals_lines_fare_as_in_the_plain_load(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    nothing = read_table(spark, folder, S.REMOVAL_REQUESTS).limit(0)
    found = feeds.apply_store_feeds(spark, read_store(spark, folder), read_table(spark, folder, S.SALE_INSERTS), nothing, scratch + "/v")
    plain = jobs.load_sales_with_quarantine(spark, folder).replace("loaded", "stored", "status")
    assert rows_of(found.drop("removed_at")) == rows_of(plain)


def test_a_removal_takes_the_sales_stored_by_then(spark, scratch):
    at = lambda hour: dt.datetime(2024, 12, 1, hour)
    line = lambda n, hour, client: (n, 1, at(hour), "2024-12-01", client, 1, 1, None, S.CASH, True, None)
    lines = spark.createDataFrame([line(1, 8, 1), line(2, 9, 1), line(3, 10, 1), line(4, 10, 2)], S.SALE_INSERTS_SCHEMA)
    requests = [(1, at(9), 1, None), (2, at(7), 99, None), (3, at(11), 1, None)]
    store = make_store(spark, SEED_CLIENTS, SEED_PRODUCTS, SEED_SALES)
    found = feeds.apply_store_feeds(spark, store, lines, spark.createDataFrame(requests, S.REMOVAL_REQUESTS_SCHEMA), scratch + "/v")
    assert {r.batch_id: (r.status, r.violations, r.removed_at) for r in found.collect()} == {
        1: ("removed", [], at(9)), 2: ("quarantined", ["foreign_key"], None), 3: ("quarantined", ["foreign_key"], None), 4: ("stored", [], None),
    }
    left = feeds.current_store(spark, scratch + "/v")
    assert left.clients.filter("client_id = 1").count() == left.sales.filter("client_id = 1").count() == 0
    assert left.sales.count() == sum(s[2] != 1 for s in SEED_SALES) + 1
