"""Publish a copy of the store in which every declared constraint holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark import schema as S
from tallyspark.functions.text import fit_to_limit
from tallyspark.operators.quality import TABLE_RULES, reference_flags, rule_names
from tallyspark.operators.relational import dealt_out
from tallyspark.session import stored
from tallyspark.sources.store import Store


def _judged(table: DataFrame, name: str, parents: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows with the rules that any row of their id breaks; an id on several different rows breaks its key."""
    key = S.PRIMARY_KEYS[name]
    rows = dealt_out(table, key).distinct()
    flags = TABLE_RULES[name]()
    if parents:
        rows = reference_flags(rows, parents, table)
        flags["foreign_key"] = F.col("_fk_broken")
    rows = rows.withColumn("_broken", rule_names(flags))
    of_id = Window.partitionBy(key)
    reused = F.when((F.count(F.lit(1)).over(of_id) > 1) | F.col(key).isNull(), F.array(F.lit("primary_key"))).otherwise(F.array().cast("array<string>"))
    # a set of rule lists stays small however many rows an id has
    broken = F.flatten(F.collect_set("_broken").over(of_id))
    return rows.select(*S.SCHEMAS[name].fieldNames(), F.array_sort(F.array_union(broken, reused)).alias("violations"))


def publish_valid_store(spark: SparkSession, store: Store, root: str) -> DataFrame:
    """Write the valid rows under ``root``, the others with their reasons under ``root/quarantine``.

    A sale is valid only if the client and product it names are published too.
    Texts that exceed their limit by spaces alone are cut.  Returns every row id
    with its status and the rules it breaks.
    """
    verdicts, published = [], {}
    for name in S.STORED_TABLES:
        parents = {S.PRIMARY_KEYS[t]: published[t] for t in (S.CLIENTS, S.PRODUCTS)} if name == S.SALES else {}
        judged = stored(_judged(store.table(name), name, parents), "judged-rows")
        valid = F.size("violations") == 0
        fitted = {c: fit_to_limit(c, limit) for c, limit in S.TEXT_LIMITS[name].items()}
        judged.filter(valid).drop("violations").withColumns(fitted).write.parquet(f"{root}/{name}")
        judged.filter(~valid).write.parquet(f"{root}/quarantine/{name}")
        published[name] = spark.read.schema(S.SCHEMAS[name]).parquet(f"{root}/{name}")
        status = F.when(valid, "kept").otherwise("quarantined").alias("status")
        verdicts.append(judged.select(F.lit(name).alias("table_name"), F.col(S.PRIMARY_KEYS[name]).alias("row_id"), status, "violations").distinct())
    return reduce(DataFrame.unionByName, verdicts)


# DuckDB statement stating the result over the stored tables, for the tests.


def _limits_sql(table: str) -> str:
    return " OR ".join(f"length(rtrim({c}, ' ')) > {n}" for c, n in S.TEXT_LIMITS[table].items())


def _missing_sql(table: str) -> str:
    return " OR ".join(f"{c} IS NULL" for c in S.REQUIRED_COLUMNS[table])


def _verdicts_sql(table: str, rules: dict[str, str]) -> str:
    key = S.PRIMARY_KEYS[table]
    rules = {**rules, "length": _limits_sql(table), "not_null": _missing_sql(table), "primary_key": "count(*) > 1"}
    found = ", ".join(
        f"CASE WHEN {test if rule == 'primary_key' else f'bool_or({test})'} THEN '{rule}' END" for rule, test in sorted(rules.items())
    )
    return f"""SELECT '{table}' AS table_name, {key} AS row_id, list_filter([{found}], lambda x: x IS NOT NULL) AS violations
      FROM (SELECT DISTINCT * FROM {table}) GROUP BY {key}"""


_CLIENT_RULES = {
    "domain": f"legal_or_physical NOT IN {S.CLIENT_KINDS}",
    "pattern": r"NOT regexp_full_match(phone, '\+?[0-9]{10,15}')",
}
_SALE_RULES = {
    "domain": f"payment_method NOT IN {S.PAYMENT_METHODS}",
    "foreign_key": """(client_id IS NOT NULL AND client_id NOT IN (SELECT row_id FROM clients WHERE violations = []))
      OR (product_id IS NOT NULL AND product_id NOT IN (SELECT row_id FROM products WHERE violations = []))""",
    "lower_bound": "quantity <= 0 OR delivery_cost < 0",
    "range": f"discount NOT BETWEEN {S.DISCOUNT_MIN} AND {S.DISCOUNT_MAX}",
}

PUBLISH_VALID_STORE_SQL = f"""
WITH clients AS ({_verdicts_sql(S.CLIENTS, _CLIENT_RULES)}),
products AS ({_verdicts_sql(S.PRODUCTS, {"lower_bound": "price <= 0 OR stock_quantity < 0"})}),
sales AS ({_verdicts_sql(S.SALES, _SALE_RULES)})
SELECT table_name, row_id, CASE WHEN violations = [] THEN 'kept' ELSE 'quarantined' END, violations
FROM (FROM clients UNION ALL FROM products UNION ALL FROM sales)
"""
