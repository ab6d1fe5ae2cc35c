"""Level shifts in daily revenue."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablake.functions import calendar_date, month_label, month_of_file
from cablake.functions.money import exact_money
from cablake.plans.core import enrich_trips

# Shortest run of days that counts as a level, and the price of a further run.
LEAST_DAYS = 7
PRICE = 3.0


def cut_levels(values: np.ndarray, least: int = LEAST_DAYS, price: float = PRICE) -> list[int]:
    """Where the runs of a series begin that make the squared differences from
    each run's mean, and a price per run, smallest in sum.

    The price is ``price`` times the variance of daily noise, taken from
    neighbouring days, times the logarithm of the length.  Of equally good cuts,
    fewer and then earlier ones are taken."""
    n = len(values)
    if n < 2 * least:
        return [0]
    noise = np.mean(np.diff(values) ** 2) / 2
    own = price * noise * np.log(n)
    # From the first value, so that an even series has no rounding error.
    shifted = values - values[0]
    total, square = (np.concatenate([[0.0], np.cumsum(x)]) for x in (shifted, shifted**2))
    best: list[tuple[float, int, tuple[int, ...]] | None] = [(0.0, 0, ())] + [None] * n
    for end in range(least, n + 1):
        starts = np.array([i for i in range(end - least + 1) if best[i] is not None])
        days = end - starts
        spread = np.maximum(square[end] - square[starts] - (total[end] - total[starts]) ** 2 / days, 0)
        cost = np.array([best[i][0] for i in starts]) + spread + own
        ties = starts[cost == cost.min()]
        best[end] = min((cost.min(), best[i][1] + 1, (*best[i][2], int(i))) for i in ties)
    return list(best[n][2])


def _runs(series: pa.Table) -> pa.Table:
    """The levels of one borough, whose days may have gaps."""
    found = dict(zip(series.column("date").to_pylist(), series.column("revenue").to_pylist()))
    first = min(found)
    days = [first + dt.timedelta(days=i) for i in range((max(found) - first).days + 1)]
    values = np.array([found.get(day, 0.0) for day in days])
    starts = cut_levels(values)
    ends = [*starts[1:], len(days)]
    means = [float(values[a:b].mean()) for a, b in zip(starts, ends)]
    return pa.table({
        "PUBorough": pa.array([series.column("PUBorough")[0].as_py()] * len(starts), pa.string()),
        "from_date": [days[a] for a in starts], "to_date": [days[b - 1] for b in ends], "days": [b - a for a, b in zip(starts, ends)],
        "mean_revenue": means, "previous_mean": pa.array([None, *means[:-1]], pa.float64())})


def revenue_level_shifts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup borough the runs of days on one level of revenue: ``from_date``,
    ``to_date``, ``days``, ``mean_revenue`` and ``previous_mean``.

    Only pickups in a month that some source file is named after count, so a wrong
    clock does not stretch a series by years.  Days without trips have no revenue.
    Trips are summed per day first: a task sees one number per day of a borough."""
    months = trips.select(month_of_file("source_file").alias("month")).distinct().where("month IS NOT NULL")
    per_day = enrich_trips(trips, zones, view_name=None).where("PUBorough IS NOT NULL AND tpep_pickup_datetime IS NOT NULL").groupBy(
        "PUBorough", calendar_date("tpep_pickup_datetime").alias("date")).agg(F.sum(exact_money("total_amount")).alias("revenue"))
    series = per_day.withColumn("month", month_label("date")).join(months, "month", "left_semi").select(
        "PUBorough", "date", F.coalesce("revenue", F.lit(0)).cast("double").alias("revenue"))
    return series.groupBy("PUBorough").applyInArrow(
        _runs, "PUBorough string, from_date date, to_date date, days long, mean_revenue double, previous_mean double")
