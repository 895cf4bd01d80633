import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from tallyspark import schema as S
from tallyspark.sources.store import Store

D = Decimal
CASH, NON_CASH = S.CASH, S.NON_CASH


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tallyspark-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


SEED_CLIENTS = [
    (1, "Фірма 1", S.LEGAL_ENTITY, "Вулиця 1, Київ", "+380501234567", "Контакт 1", "UA1234567890"),
    (2, "Фірма 2", S.LEGAL_ENTITY, "Вулиця 2, Львів", "+380671234567", "Контакт 2", "UA9876543210"),
    (3, "Фізична особа 1", S.NATURAL_PERSON, "Вулиця 3, Одеса", "+380501234678", "Контакт 3", "UA1122334455"),
    (4, "Фізична особа 2", S.NATURAL_PERSON, "Вулиця 4, Харків", "+380631234567", "Контакт 4", "UA2233445566"),
]
SEED_PRODUCTS = [
    (1, "Товар 1", D("100.50"), 50),
    (2, "Товар 2", D("200.75"), 40),
    (3, "Товар 3", D("150.20"), 30),
    (4, "Товар 4", D("75.90"), 60),
    (5, "Товар 5", D("50.00"), 100),
    (6, "Товар 6", D("120.30"), 80),
    (7, "Товар 7", D("250.40"), 20),
    (8, "Товар 8", D("99.99"), 90),
    (9, "Товар 9", D("300.00"), 15),
    (10, "Товар 10", D("150.00"), 25),
]


def _sale(i, day, client, product, qty, disc, method, delivery, cost):
    return (
        i,
        dt.date(2024, 11, day),
        client,
        product,
        qty,
        None if disc is None else D(disc),
        method,
        delivery,
        None if cost is None else D(cost),
    )


SEED_SALES = [
    _sale(1, 1, 1, 1, 2, "5.00", CASH, True, "15.00"),
    _sale(2, 2, 2, 2, 1, "10.00", NON_CASH, False, "0.00"),
    _sale(3, 3, 3, 3, 3, "15.00", CASH, True, "10.00"),
    _sale(4, 4, 4, 4, 1, "20.00", NON_CASH, True, "20.00"),
    _sale(5, 5, 1, 5, 4, "3.00", CASH, False, "0.00"),
    _sale(6, 6, 2, 6, 2, "10.00", NON_CASH, True, "12.00"),
    _sale(7, 7, 3, 7, 1, "5.00", CASH, False, "0.00"),
    _sale(8, 8, 4, 8, 2, "7.00", NON_CASH, True, "25.00"),
    _sale(9, 9, 1, 9, 1, "5.00", CASH, False, "0.00"),
    _sale(10, 10, 2, 10, 3, "10.00", NON_CASH, True, "5.00"),
]

# Edge rows: a repeated name with no sales, a client whose only sale has no
# discount, a sale without client, one without product, a second payment
# method on a tied date and a rounding tie (97.485 -> 97.49).
EXTRA_CLIENTS = [
    (5, "Фірма 1", S.LEGAL_ENTITY, None, None, None, None),
    (6, "Ґрунт", S.LEGAL_ENTITY, None, "0501234567", None, None),
]
EXTRA_SALES = [
    _sale(11, 11, 6, 1, 1, None, CASH, True, None),
    _sale(12, 12, None, 2, 1, "5.00", CASH, True, "1.00"),
    _sale(13, 13, 1, None, 2, "5.00", CASH, True, "2.00"),
    _sale(14, 1, 1, 5, 1, None, NON_CASH, False, "7.00"),
    _sale(15, 15, 2, 1, 1, "3.00", CASH, False, "0.00"),
]


def make_store(spark, clients, products, sales) -> Store:
    return Store(
        spark.createDataFrame(clients, S.CLIENTS_SCHEMA),
        spark.createDataFrame(products, S.PRODUCTS_SCHEMA),
        spark.createDataFrame(sales, S.SALES_SCHEMA),
    )


@pytest.fixture(scope="session")
def seed(spark):
    return make_store(spark, SEED_CLIENTS, SEED_PRODUCTS, SEED_SALES)


@pytest.fixture(scope="session")
def edge(spark):
    return make_store(spark, SEED_CLIENTS + EXTRA_CLIENTS, SEED_PRODUCTS, SEED_SALES + EXTRA_SALES)
