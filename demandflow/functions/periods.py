"""Report calendars: monthly boundaries, period indexes and boundary parsing.

A report horizon is ``months`` consecutive calendar months starting at
``start`` (the first of a month).  Its boundaries b0..bN are midnight on the
first of each month.  Under *closed* bounds, period n holds rows with
b(n-1) <= ts <= b(n), so a row at midnight on an inner boundary counts in two
periods; under *half-open* bounds, b(n-1) <= ts < b(n) and each row counts at
most once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shipped report horizon: 24 monthly periods from January 2016 to
# December 2017, bounded by 01/01/2016 and 01/01/2018.
REPORT_START = dt.date(2016, 1, 1)
REPORT_MONTHS = 24

CLOSED = "closed"
HALF_OPEN = "half_open"

# Text format of boundary dates in calendars: month/day/year.
BOUND_FORMAT = "MM/dd/yyyy"


def add_months(day: dt.date, months: int) -> dt.date:
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)


def month_bounds(start: dt.date = REPORT_START, months: int = REPORT_MONTHS) -> list[dt.datetime]:
    """Boundaries b0..b<months> as midnights on the first of each month."""
    if start.day != 1:
        raise ValueError("a monthly horizon must start on the first of a month")
    return [dt.datetime.combine(add_months(start, k), dt.time()) for k in range(months + 1)]


def ts_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, so comparisons stay on the column's own type."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def in_horizon(ts: Column, start: dt.date = REPORT_START, months: int = REPORT_MONTHS, bounds: str = CLOSED) -> Column:
    """Rows inside the horizon; written on ``ts`` itself so it reaches the scan."""
    b = month_bounds(start, months)
    lower = ts >= ts_literal(b[0])
    upper = ts <= ts_literal(b[-1]) if bounds == CLOSED else ts < ts_literal(b[-1])
    return lower & upper


def month_index(ts: Column, start: dt.date = REPORT_START) -> Column:
    """1-based index of the calendar month of ``ts`` counted from ``start``."""
    return (F.year(ts) - start.year) * 12 + (F.month(ts) - start.month) + 1


def at_month_start(ts: Column) -> Column:
    """True when ``ts`` is exactly midnight on the first of its month."""
    return ts == F.trunc(ts, "month").cast("timestamp_ntz")


def period_list(ts: Column, start: dt.date = REPORT_START, months: int = REPORT_MONTHS, bounds: str = CLOSED) -> Column:
    """Array of the periods (1..months) whose bounds contain ``ts``.

    A row at an inner boundary b(n) under closed bounds belongs to n and n+1;
    b(months) belongs to the last period only.  Rows outside the horizon give
    an empty array.
    """
    p = month_index(ts, start)
    both = F.array(p - 1, p) if bounds == CLOSED else F.array(p)
    candidates = F.when(at_month_start(ts), both).otherwise(F.array(p))
    return F.filter(candidates, lambda n: (n >= 1) & (n <= months))


def in_period(ts: Column, n: int, start: dt.date = REPORT_START, bounds: str = CLOSED) -> Column:
    """True when period ``n`` contains ``ts`` (for rows already inside the horizon)."""
    p = month_index(ts, start)
    if bounds == CLOSED:
        return (p == n) | (at_month_start(ts) & (p == n + 1))
    return p == n


def parse_bound(text: Column) -> Column:
    """Boundary text ``MM/DD/YYYY`` as a date."""
    return F.to_date(text, BOUND_FORMAT)


def count_up_to(values: Column, size: int, limit: Column) -> Column:
    """How many of ``size`` rising values are at most ``limit``, by binary search."""
    steps = F.array(*[F.lit(2**k) for k in reversed(range(size.bit_length()))]).cast("array<int>")

    def advance(found: Column, step: Column) -> Column:
        return F.when(F.get(values, found + step - 1) <= limit, found + step).otherwise(found)

    return F.aggregate(steps, F.lit(0), advance)


def month_calendar(spark, start: dt.date = REPORT_START, months: int = REPORT_MONTHS):
    """The horizon as a calendar DataFrame: ``period, period_start, period_end`` (dates).

    Built with ``sequence`` and ``posexplode`` so it can feed the generic
    calendar jobs; period n runs from b(n-1) to b(n).
    """
    from pyspark.sql import functions as F

    first = F.lit(start.isoformat()).cast("date")
    starts = F.sequence(first, F.add_months(first, months - 1), F.expr("INTERVAL 1 MONTH"))
    return spark.range(1).select(F.posexplode(starts).alias("i", "period_start")).select(
        (F.col("i") + 1).cast("int").alias("period"),
        "period_start",
        F.add_months(F.col("period_start"), 1).alias("period_end"),
    )
