"""Months in which a business's check-ins moved to a lastingly higher or lower level.

A series of monthly visits is cut into stretches so that the squared distances from the mean of
each stretch, plus a price for every cut, are least. The price follows from how much the series
varies from one month to the next, so noise isn't cut.
"""

from __future__ import annotations

import datetime
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def level_shifts(visits: np.ndarray) -> tuple[int, ...]:
    """Positions at which new stretches begin. Of equally good cuts the fewest, then the
    earliest are taken. The best cuts up to each month follow from those up to earlier ones."""
    n = len(visits)
    noise = float(np.mean(np.diff(visits) ** 2)) / 2 if n > 1 else 0.0
    if not noise:
        return ()
    price = 3 * noise * math.log(n)
    sums, squares = (np.append(0.0, np.cumsum(x)) for x in (visits, visits**2))
    least, cuts = np.full(n + 1, -price), [()]
    for end in range(1, n + 1):
        start = np.arange(end)
        apart = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - start)
        total = least[:end] + apart + price
        least[end] = total.min()
        as_good = np.flatnonzero(total <= least[end] + 1e-9 * max(least[end], price))
        cuts.append(min((cuts[s] + (s,) * (s > 0) for s in as_good.tolist()), key=lambda c: (len(c), c)))
    return cuts[n]


def _first_day(month: int) -> datetime.date:
    return datetime.date(month // 12, month % 12 + 1, 1)


def _find_shifts(last_month: int):
    def find(batches):
        for batch in batches:
            rows = []
            for business, months in zip(*(batch.column(k).to_pylist() for k in range(2))):
                first = min(m["month"] for m in months)
                visits = np.zeros(last_month - first + 1)
                for m in months:
                    visits[m["month"] - first] = m["visits"]
                cuts = level_shifts(visits)
                means = [float(s.mean()) for s in np.split(visits, cuts)]
                rows += [(business, _first_day(first + cut), *pair) for cut, *pair in zip(cuts, means, means[1:])]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(_RESULT.names, row)) for row in rows], schema=_RESULT)
    return find


_RESULT = pa.schema([("business_id", pa.string()), ("shift_month", pa.date32()), ("visits_before", pa.float64()), ("visits_after", pa.float64())])


def checkin_level_shifts(fact_checkin: DataFrame) -> DataFrame:
    """``business_id, shift_month, visits_before, visits_after``: each lasting change in a
    business's monthly visits, with the mean of the stretches before and after it. A series
    runs from the business's first visit to the latest month of any, months without a visit
    included. It is one row per business with one entry a month, however many visits it had."""
    day = F.col("date_key")
    month = (F.floor(day / 10000) * 12 + F.floor(day / 100) % 100 - 1).cast("int")
    monthly = fact_checkin.where("business_id IS NOT NULL AND date_key IS NOT NULL").groupBy("business_id", month.alias("month")).agg(
        F.sum("visit_count").alias("visits"))
    last_month = monthly.agg(F.max("month")).first()[0] or 0
    series = monthly.groupBy("business_id").agg(F.collect_list(F.struct("month", "visits")).alias("months"))
    return series.mapInArrow(_find_shifts(last_month), "business_id string, shift_month date, visits_before double, visits_after double")
