"""Integrity rules of the store, run as distributed data-quality jobs.

Parquet tables enforce no constraint, so every rule is a filter or a join:
required values, the two-value domains, the phone pattern, numeric bounds,
the discount range, text limits, unique surrogate keys and references from
sales to clients and products.  A rule passes on NULL unless it is the
required-value rule.  Each ``*_rules`` function returns, per rule name, the
column expression that is true on a breaking row, so the single-rule checks,
the all-rules validators and the loaders share one definition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark import schema as S
from tallyspark.functions.text import trimmed_length
from tallyspark.operators.relational import dealt_out, hashed
from tallyspark.session import stored

# Ids that one task counts: about 200 MB.
_IDS_PER_TASK = 1_000_000
# Ids that are sent to every executor at most; more are dealt out instead.
_MOST_IDS_HELD = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Rule expressions: true where a row breaks the rule, NULL/false otherwise.


def _either(flags: list[Column]) -> Column:
    """True when any flag is true (flags are never NULL here)."""
    return F.greatest(*flags) if len(flags) > 1 else flags[0]


def missing_any(cols) -> Column:
    return _either([_col(c).isNull() for c in cols])


def outside_domain(col, values) -> Column:
    return _col(col).isNotNull() & ~_col(col).isin(*values)


def breaks_pattern(col, regex: str) -> Column:
    return _col(col).isNotNull() & ~_col(col).rlike(regex)


def below_bound(col, bound, strict: bool) -> Column:
    """strict: value must be > bound; otherwise >= bound."""
    return (_col(col) <= F.lit(bound)) if strict else (_col(col) < F.lit(bound))


def outside_range(col, lo, hi) -> Column:
    return _col(col).isNotNull() & ~_col(col).between(F.lit(lo), F.lit(hi))


def too_long(limits: dict[str, int]) -> Column:
    return _either([F.coalesce(trimmed_length(c) > F.lit(n), F.lit(False)) for c, n in limits.items()])


def any_rule(flags: list[Column]) -> Column:
    return _either([F.coalesce(f, F.lit(False)) for f in flags])


def client_rules() -> dict[str, Column]:
    return {
        "not_null": missing_any(S.REQUIRED_COLUMNS[S.CLIENTS]),
        "domain": outside_domain("legal_or_physical", S.CLIENT_KINDS),
        "pattern": breaks_pattern("phone", S.PHONE_PATTERN),
        "length": too_long(S.TEXT_LIMITS[S.CLIENTS]),
    }


def product_rules() -> dict[str, Column]:
    return {
        "not_null": missing_any(S.REQUIRED_COLUMNS[S.PRODUCTS]),
        "lower_bound": any_rule([below_bound("price", 0, True), below_bound("stock_quantity", 0, False)]),
        "length": too_long(S.TEXT_LIMITS[S.PRODUCTS]),
    }


def sale_rules() -> dict[str, Column]:
    return {
        "not_null": missing_any(S.REQUIRED_COLUMNS[S.SALES]),
        "lower_bound": any_rule([below_bound("quantity", 0, True), below_bound("delivery_cost", 0, False)]),
        "range": outside_range("discount", S.DISCOUNT_MIN, S.DISCOUNT_MAX),
        "domain": outside_domain("payment_method", S.PAYMENT_METHODS),
        "length": too_long(S.TEXT_LIMITS[S.SALES]),
    }


TABLE_RULES = {S.CLIENTS: client_rules, S.PRODUCTS: product_rules, S.SALES: sale_rules}

# Every rule name of each table, in report order.
RULE_NAMES = {
    S.CLIENTS: ["domain", "length", "not_null", "pattern", "primary_key"],
    S.PRODUCTS: ["length", "lower_bound", "not_null", "primary_key"],
    S.SALES: ["domain", "foreign_key", "length", "lower_bound", "not_null", "primary_key", "range"],
}


def rule_names(flags: dict[str, Column]) -> Column:
    """Sorted names of the rules whose flag is true."""
    named = [F.when(F.coalesce(flag, F.lit(False)), F.lit(name)) for name, flag in sorted(flags.items())]
    return F.array_sort(F.array_compact(F.array(*named)))


# Single-rule checks: one row per offending (row id, value), with how many stored rows carry it.


def check_not_null(df: DataFrame, table: str, key: str, cols) -> DataFrame:
    """Rows per (id, column) where the required column is NULL."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
    return (
        df.select(F.col(key).alias("row_id"), F.explode(missing).alias("column_name"))
        .groupBy("row_id", "column_name")
        .agg(F.count(F.lit(1)).alias("bad_rows"))
        .select(F.lit(table).alias("table_name"), "row_id", "column_name", "bad_rows")
    )


def _bad_values(df: DataFrame, table: str, key: str, checks: dict[str, Column]) -> DataFrame:
    """(table, id, column, value as text, rows) for each column whose flag is true."""
    entries = F.array_compact(
        F.array(
            *[
                F.when(F.coalesce(flag, F.lit(False)), F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")))
                for c, flag in checks.items()
            ]
        )
    )
    return (
        df.select(F.col(key).alias("row_id"), F.explode(entries).alias("e"))
        .groupBy("row_id", F.col("e.c").alias("column_name"), F.col("e.v").alias("bad_value"))
        .agg(F.count(F.lit(1)).alias("bad_rows"))
        .select(F.lit(table).alias("table_name"), "row_id", "column_name", "bad_value", "bad_rows")
    )


def check_domain(df: DataFrame, table: str, key: str, col: str, values) -> DataFrame:
    return _bad_values(df, table, key, {col: outside_domain(col, values)})


def check_lower_bounds(df: DataFrame, table: str, key: str, bounds: dict[str, tuple]) -> DataFrame:
    """bounds: column -> (bound, strict)."""
    return _bad_values(df, table, key, {c: below_bound(c, b, s) for c, (b, s) in bounds.items()})


def check_pattern(df: DataFrame, key: str, col: str, regex: str) -> DataFrame:
    return (
        df.filter(breaks_pattern(col, regex))
        .groupBy(key, col)
        .agg(F.count(F.lit(1)).alias("bad_rows"))
    )


def check_between(df: DataFrame, key: str, col: str, lo, hi) -> DataFrame:
    return df.filter(outside_range(col, lo, hi)).groupBy(key, col).agg(F.count(F.lit(1)).alias("bad_rows"))


def check_length(df: DataFrame, table: str, key: str, limits: dict[str, int]) -> DataFrame:
    """(table, id, column) with text over its limit after trailing spaces; longest trimmed length."""
    entries = F.array_compact(
        F.array(
            *[
                F.when(
                    trimmed_length(c) > F.lit(n),
                    F.struct(F.lit(c).alias("c"), trimmed_length(c).alias("n")),
                )
                for c, n in limits.items()
            ]
        )
    )
    return (
        df.select(F.col(key).alias("row_id"), F.explode(entries).alias("e"))
        .groupBy("row_id", F.col("e.c").alias("column_name"))
        .agg(F.max("e.n").cast("int").alias("max_length"), F.count(F.lit(1)).alias("bad_rows"))
        .select(F.lit(table).alias("table_name"), "row_id", "column_name", "max_length", "bad_rows")
    )


def check_primary_key(df: DataFrame, table: str, key: str) -> DataFrame:
    """Ids on two or more stored rows (or NULL): rows with the id, and distinct versions among them."""
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy(F.col(key).alias("row_id"))
        .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .filter((F.col("rows") > 1) | F.col("row_id").isNull())
        .select(F.lit(table).alias("table_name"), "row_id", "rows", "versions")
    )


def check_foreign_key(child: DataFrame, parent: DataFrame, key: str, child_key: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row, per (child id, missing id)."""
    parents = parent.select(key).filter(F.col(key).isNotNull()).distinct()
    return (
        child.filter(F.col(key).isNotNull())
        .join(hashed(parents), key, "left_anti")
        .groupBy(child_key, F.col(key).alias("missing_id"))
        .agg(F.count(F.lit(1)).alias("bad_rows"))
        .select(child_key, F.lit(key).alias("column_name"), "missing_id", "bad_rows")
    )


# All rules at once.


def repeated_ids(df: DataFrame, key: str) -> DataFrame:
    """The non-NULL ids that several stored rows have.

    Only the ids are shuffled, into more tasks the larger the table is, so that each one's share stays small.
    """
    ids = df.select(key).filter(F.col(key).isNotNull())
    counted = ids.repartition(df.count() // _IDS_PER_TASK + 1, key).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return counted.filter(F.col("_rows") > 1).select(key)


def _marked(rows: DataFrame, ids: DataFrame, key: str, flag: str) -> DataFrame:
    """Add ``flag``: true where ``key`` is among the distinct ``ids``, else NULL.

    Ids that break a rule are mostly few. Then every task holds them all and the rows stay where they are.
    """
    found = stored(ids.withColumn(flag, F.lit(True)), "marked-ids")
    few = found.count() <= _MOST_IDS_HELD
    return rows.join(F.broadcast(found) if few else hashed(found), key, "left")


def reference_flags(rows: DataFrame, parents: dict[str, DataFrame], table: DataFrame | None = None) -> DataFrame:
    """Add ``_fk_broken``: a non-NULL reference with no row in its parent table.

    ``table`` (default ``rows``) holds every reference of ``rows``.  The missing ids are found in
    it first: they are few, so ``rows`` need not be shuffled by each reference to look it up.
    """
    source = rows if table is None else table
    out = rows
    for key, parent in parents.items():
        ids = source.select(key).filter(F.col(key).isNotNull()).distinct()
        unknown = ids.join(hashed(parent.select(key).distinct()), key, "left_anti")
        out = _marked(out, unknown, key, f"_no_{key}")
    flags = [f"_no_{key}" for key in parents]
    return out.withColumn("_fk_broken", any_rule([F.col(flag) for flag in flags])).drop(*flags)


def validate(df: DataFrame, table: str, parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Every distinct stored row that breaks a rule, with ``copies`` and sorted ``violations``.

    Rows are judged where they are read; only those that break a rule are shuffled, to count their copies.
    """
    key = S.PRIMARY_KEYS[table]
    columns = list(S.SCHEMAS[table].fieldNames())
    rows = _marked(df.select(*columns), repeated_ids(df, key), key, "_pk_broken")
    flags = {**TABLE_RULES[table](), "primary_key": F.col("_pk_broken")}
    if parents:
        rows = reference_flags(rows, parents, df)
        flags["foreign_key"] = F.col("_fk_broken")
    broken = rows.filter(any_rule(list(flags.values()))).withColumn("violations", rule_names(flags))
    counted = dealt_out(broken.select(*columns, "violations"), key).groupBy(*columns, "violations")
    return counted.agg(F.count(F.lit(1)).alias("copies")).select(*columns, "copies", "violations")
