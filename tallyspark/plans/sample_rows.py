"""A few sample rows, inserted into the store's tables by SQL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyspark import schema as S
from tallyspark.plans.inserts import next_id

# The sample rows of each table.  Their ids count from 1; :clients, :products and
# :sales are the largest ids stored before, which are added to them.
SAMPLE_ROWS = {
    S.CLIENTS: """
SELECT :clients + id, name, kind, address, phone, contact, account FROM VALUES
  (1, 'Фірма 1', 'Юридична', 'Вулиця 1, Київ', '+380501234567', 'Контакт 1', 'UA1234567890'),
  (2, 'Фірма 2', 'Юридична', 'Вулиця 2, Львів', '+380671234567', 'Контакт 2', 'UA9876543210'),
  (3, 'Фізична особа 1', 'Фізична', 'Вулиця 3, Одеса', '+380501234678', 'Контакт 3', 'UA1122334455'),
  (4, 'Фізична особа 2', 'Фізична', 'Вулиця 4, Харків', '+380631234567', 'Контакт 4', 'UA2233445566')
  AS sample(id, name, kind, address, phone, contact, account)""",
    S.PRODUCTS: """
SELECT :products + id, name, price, stock FROM VALUES
  (1, 'Товар 1', 100.50, 50),
  (2, 'Товар 2', 200.75, 40),
  (3, 'Товар 3', 150.20, 30),
  (4, 'Товар 4', 75.90, 60),
  (5, 'Товар 5', 50.00, 100),
  (6, 'Товар 6', 120.30, 80),
  (7, 'Товар 7', 250.40, 20),
  (8, 'Товар 8', 99.99, 90),
  (9, 'Товар 9', 300.00, 15),
  (10, 'Товар 10', 150.00, 25)
  AS sample(id, name, price, stock)""",
    S.SALES: """
SELECT :sales + id, day, :clients + client, :products + product, quantity, discount, payment, delivery, cost FROM VALUES
  (1, DATE'2024-11-01', 1, 1, 2, 5.00, 'готівковий', true, 15.00),
  (2, DATE'2024-11-02', 2, 2, 1, 10.00, 'безготівковий', false, 0.00),
  (3, DATE'2024-11-03', 3, 3, 3, 15.00, 'готівковий', true, 10.00),
  (4, DATE'2024-11-04', 4, 4, 1, 20.00, 'безготівковий', true, 20.00),
  (5, DATE'2024-11-05', 1, 5, 4, 3.00, 'готівковий', false, 0.00),
  (6, DATE'2024-11-06', 2, 6, 2, 10.00, 'безготівковий', true, 12.00),
  (7, DATE'2024-11-07', 3, 7, 1, 5.00, 'готівковий', false, 0.00),
  (8, DATE'2024-11-08', 4, 8, 2, 7.00, 'безготівковий', true, 25.00),
  (9, DATE'2024-11-09', 1, 9, 1, 5.00, 'готівковий', false, 0.00),
  (10, DATE'2024-11-10', 2, 10, 3, 10.00, 'безготівковий', true, 5.00)
  AS sample(id, day, client, product, quantity, discount, payment, delivery, cost)""",
}


def insert_sample_rows(spark: SparkSession, database: str) -> DataFrame:
    """Insert the sample rows by SQL, under ids that follow the stored ones, and report each table's rows and new ids."""
    last = {name: next_id(spark.table(f"{database}.{name}"), S.PRIMARY_KEYS[name]) - 1 for name in S.STORED_TABLES}
    ids = {"clients": last[S.CLIENTS], "products": last[S.PRODUCTS], "sales": last[S.SALES]}
    reports = []
    for name, rows in SAMPLE_ROWS.items():
        before = spark.sql(f"SELECT count(*) FROM {database}.{name}").first()[0]
        used = {k: v for k, v in ids.items() if f":{k}" in rows}
        spark.sql(f"INSERT INTO {database}.{name} {rows}", args=used)
        key = S.PRIMARY_KEYS[name]
        reports.append(
            spark.sql(
                f"""SELECT '{name}' AS table_name, {before}L AS stored_rows,
                           min({key}) FILTER (WHERE {key} > {last[name]}L) AS first_new_id,
                           max({key}) AS last_new_id, count(*) AS rows_after
                    FROM {database}.{name}"""
            )
        )
    return reduce(DataFrame.unionByName, reports)


# DuckDB statement stating the result over the stored tables, for the tests.

INSERT_SAMPLE_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}', count(*), coalesce(max({S.PRIMARY_KEYS[name]}), 0) + 1,
               coalesce(max({S.PRIMARY_KEYS[name]}), 0) + {rows}, count(*) + {rows} FROM {name}"""
    for name, rows in ((S.CLIENTS, 4), (S.PRODUCTS, 10), (S.SALES, 10))
)
