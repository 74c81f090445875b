"""Small hand-built tables for tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from demandflow import schemas


def d(x):
    return None if x is None else Decimal(str(x))


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def items_df(spark, rows):
    """rows: (sku, description, case_weight); the other master columns are filled in."""
    full = [
        (sku, desc, d(w), "brand", "segment", "category", "CS", 12, "A", ts("2016-01-01 00:00:00"))
        for sku, desc, w in rows
    ]
    return spark.createDataFrame(full, schemas.ITEM_MASTER)


def export_df(spark, rows):
    """rows: (sku, start_ts text, qty)."""
    full = [(sku, "grp", "DC1", ts(t), 43200, d(q), ts("2015-06-01 00:00:00")) for sku, t, q in rows]
    return spark.createDataFrame(full, schemas.FCST_EXPORT)


def import_df(spark, rows):
    full = [(sku, "DC1", ts(t), d(q), ts("2015-06-01 00:00:00")) for sku, t, q in rows]
    return spark.createDataFrame(full, schemas.FCST_IMPORT)


def networks_df(spark, terms):
    return spark.createDataFrame([(t,) for t in terms], schemas.NETWORKS)


# The golden case: ordinary items, case folding, a null weight, an item
# without description, an item without forecasts and a repeated item code.
GOLDEN_ITEMS = [
    ("A", "Choc Cookie", 2),
    ("B", "COOKIE mini", 0.5),
    ("C", "Cracker", None),
    ("D", None, 1),
    ("E", "Wafer", 3),
    ("F", "Wafer duo", 1),
    ("F", "Wafer duo", 2),
]

# Forecast rows around the horizon's edges and month boundaries, with null
# dates, null quantities, an orphan code and a null code.
GOLDEN_FORECAST = [
    ("A", "2016-01-01 00:00:00", 1),
    ("A", "2016-01-15 00:00:00", 10),
    ("A", "2016-02-01 00:00:00", 100),
    ("A", "2016-02-01 08:00:00", 1000),
    ("A", None, 3),
    ("B", "2015-12-31 00:00:00", 4),
    ("B", "2018-01-01 00:00:00", 8),
    ("B", "2018-01-01 00:00:01", 16),
    ("C", "2016-03-10 00:00:00", 5),
    ("D", "2016-01-10 00:00:00", 7),
    ("F", "2016-02-10 00:00:00", 10),
    ("F", "2016-03-10 00:00:00", None),
    ("Z", "2016-01-10 00:00:00", 9),
    (None, "2016-01-10 00:00:00", 9),
]
