"""Days on which a product's usual daily demand shifts to another level.

Demand is taken relative to what all products share, such as season and growth.
A product's history is split where two levels explain it far better than one,
again within each part, until no split is worth it.  The gain in likelihood is
measured for Poisson sales and divided by how much more the product's days vary,
so that irregular products need a clearer shift.

Sales are summed per product and day first.  Then each product is one row whose
length the calendar bounds, however often it was sold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.relational import distinct_rows
from tallyspark.session import stored
from tallyspark.sources.store import Store

# A level lasts at least this many days.
LEAST_DAYS = 28

# Steady Poisson sales reach half this gain in one of a hundred products.
LEAST_GAIN = 20.0

# Smaller changes than by a quarter are not another level.
LEAST_RATIO = 1.25

# A day counts with at most so many times the product's median day with sales.
MOST_MEDIANS = 4

# Products with fewer units a month are taken together in groups that have about as many.
LEAST_MONTHLY_UNITS = 100

# What fewer products or groups share can't be told from what each does by itself.
LEAST_GROUPS = 20


def daily_histories(sales: DataFrame) -> DataFrame:
    """(product_id, days, units, usual, total): per product its days with sales in order, as days since 1970.

    ``usual`` has the units with single unusual days cut down, and ``total`` is their sum.
    """
    sold = distinct_rows(sales).filter((F.col("quantity") > 0) & F.col("product_id").isNotNull() & F.col("sale_date").isNotNull())
    daily = sold.groupBy("product_id", F.unix_date("sale_date").alias("day")).agg(F.sum("quantity").cast("double").alias("units"))
    histories = daily.groupBy("product_id").agg(
        F.array_sort(F.collect_list(F.struct("day", "units"))).alias("history"), F.median("units").alias("median")
    )
    return histories.select(
        "product_id",
        F.col("history.day").alias("days"),
        F.col("history.units").alias("units"),
        F.expr(f"transform(history.units, u -> least(u, {MOST_MEDIANS} * median))").alias("usual"),
        F.expr(f"aggregate(history.units, 0D, (sum, u) -> sum + least(u, {MOST_MEDIANS} * median))").alias("total"),
    )


def shared_demand(histories: DataFrame, first_day: int, last_day: int) -> np.ndarray:
    """For each day from the first to the last, what all products share: demand relative to its average, by calendar month.

    It changes from month to month as the median product does.  In any one month few products
    shift by themselves, so their shifts don't show in it even if most products have one.
    """
    days = np.arange(first_day, last_day + 1).astype("datetime64[D]")
    months, place, lengths = np.unique(days.astype("datetime64[M]").astype(np.int64), return_inverse=True, return_counts=True)
    needed = LEAST_MONTHLY_UNITS * len(months)
    rare = F.col("total") < needed
    groups = int((histories.filter(rare).agg(F.sum("total")).first()[0] or 0) // max(needed, 1)) + 1
    group = F.when(rare, -1 - F.pmod(F.xxhash64("product_id"), F.lit(groups))).otherwise(F.col("product_id"))
    sold = histories.select(group.alias("group"), rare.alias("rare"), F.explode(F.arrays_zip("days", "usual")).alias("x"))
    date = F.date_from_unix_date("x.days")
    month = ((F.year(date) - 1970) * 12 + F.month(date) - 1).alias("month")
    monthly = sold.groupBy("group", "rare", month).agg(F.sum("x.usual").alias("units"))
    before = monthly.select("group", "rare", (F.col("month") + 1).alias("month"), F.col("units").alias("units_before"))
    changes = monthly.join(before, ["group", "rare", "month"]).groupBy("month")
    change = F.percentile_approx(F.ln(F.col("units") / F.col("units_before")), 0.5)
    found = changes.agg(change.alias("change"), F.count("*").alias("groups")).filter(F.col("groups") >= LEAST_GROUPS).collect()
    # months differ in length, and the first and last one can be cut
    length = dict(zip(months.tolist(), lengths.tolist()))
    change_of = {r["month"]: r["change"] - np.log(length[r["month"]] / length[r["month"] - 1]) for r in found}
    level = np.exp(np.cumsum([change_of.get(m, 0.0) for m in months.tolist()]))[place]
    return level / level.mean() if len(level) else level


def _gain(units: np.ndarray, exposure: np.ndarray) -> np.ndarray:
    """Units times the logarithm of their rate, 0 without units."""
    return np.where(units > 0, units * np.log(np.where(units > 0, units, 1) / exposure), 0)


class History:
    """One product's sums up to each of its days with sales, and the exposure up to every day."""

    def __init__(self, days: np.ndarray, units: np.ndarray, exposure: np.ndarray):
        self.days, self.units, self.exposure = days, units, exposure
        self.sums = np.concatenate(([0], np.cumsum(units)))

    def upto(self, day) -> np.ndarray:
        """Units sold before ``day``."""
        return self.sums[np.searchsorted(self.days, day)]

    def split(self, start: int, end: int) -> int | None:
        """The day in [start, end) from which another level holds, or None."""
        low, high = start + LEAST_DAYS, end - LEAST_DAYS
        inside = slice(*np.searchsorted(self.days, [start, end]))
        days, units = self.days[inside], self.units[inside]
        total, whole = units.sum(), self.exposure[end] - self.exposure[start]
        if low > high or not total:
            return None
        # between two days with sales the gain is largest next to one of them
        places = np.unique(np.concatenate((days, days + 1, [low, high])))
        places = places[(places >= low) & (places <= high)]
        before, exposed = self.upto(places) - self.upto(start), self.exposure[places] - self.exposure[start]
        gains = 2 * (_gain(before, exposed) + _gain(total - before, whole - exposed) - _gain(total, whole))
        best = int(gains.argmax())
        expected = total / whole * (self.exposure[days + 1] - self.exposure[days])
        spread = (((units - expected) ** 2 / expected).sum() + total - expected.sum()) / (end - start - 1)
        rates = before[best] / exposed[best], (total - before[best]) / (whole - exposed[best])
        if gains[best] < LEAST_GAIN * max(1.0, spread) or max(rates) < LEAST_RATIO * min(rates):
            return None
        return int(places[best])

    def shifts(self) -> list[int]:
        """All days with a shift; each is placed anew between its neighbours, and goes if it isn't one there."""
        last = len(self.exposure) - 1
        found, open_parts = [], [(0, last)]
        while open_parts:
            start, end = open_parts.pop()
            day = self.split(start, end)
            if day is not None:
                found.append(day)
                open_parts += [(start, day), (day, end)]
        found.sort()
        at = 0
        while at < len(found):
            day = self.split(found[at - 1] if at else 0, found[at + 1] if at + 1 < len(found) else last)
            if day is None:
                del found[at]
            else:
                found[at] = day
                at += 1
        return found


def demand_change_points(store: Store) -> DataFrame:
    """One row per product and day on which its usual daily units shift, with the average units before and after."""
    histories = stored(daily_histories(store.sales), "daily-demand")
    # the calendar is that of all sales, with or without a product
    span = store.sales.agg(F.min(F.unix_date("sale_date")), F.max(F.unix_date("sale_date"))).first()
    first_day, last_day = (0, -1) if span[0] is None else span
    exposure = np.concatenate(([0], np.cumsum(shared_demand(histories, first_day, last_day))))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            bounds = batch.column("days").offsets.to_numpy()
            days = batch.column("days").values.to_numpy() - first_day
            usual, units = (batch.column(c).values.to_numpy() for c in ("usual", "units"))
            for product, start, end in zip(batch.column("product_id").to_pylist(), bounds[:-1], bounds[1:]):
                shifts = History(days[start:end], usual[start:end], exposure).shifts()
                if shifts:
                    sold = History(days[start:end], units[start:end], exposure)
                    edges = np.array([0, *shifts, len(exposure) - 1])
                    levels = np.diff(sold.upto(edges)) / np.diff(edges)
                    rows += zip([product] * len(shifts), [first_day + s for s in shifts], levels[:-1].tolist(), levels[1:].tolist())
            names = ["product_id", "day", "units_before", "units_after"]
            kinds = [pa.int64(), pa.int32(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)

    found = histories.select("product_id", "days", "units", "usual").mapInArrow(
        find, "product_id long, day int, units_before double, units_after double"
    )
    return found.select("product_id", F.date_from_unix_date("day").alias("shift_date"), "units_before", "units_after")
