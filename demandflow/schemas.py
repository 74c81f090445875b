"""Declared schemas of the tables the jobs read and write.

Reading with a declared schema (instead of inferring one) keeps the column
types stable, so downstream decimal arithmetic has a known precision and a
drifted source file fails at read time instead of producing wrong sums.
"""

from pyspark.sql import types as T

QTY = T.DecimalType(18, 4)
WEIGHT = T.DecimalType(12, 4)
LBS_ROW = T.DecimalType(31, 8)
CASES_SUM = T.DecimalType(28, 4)
LBS_SUM = T.DecimalType(38, 8)


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ITEM_MASTER = _struct(
    ("sku", T.StringType()),
    ("description", T.StringType()),
    ("case_weight", WEIGHT),
    ("brand", T.StringType()),
    ("segment", T.StringType()),
    ("category", T.StringType()),
    ("uom", T.StringType()),
    ("pack_count", T.IntegerType()),
    ("status", T.StringType()),
    ("updated_at", T.TimestampNTZType()),
)

ITEM_CATALOG = _struct(
    ("item", T.StringType()),
    ("descr", T.StringType()),
    ("segment_desc", T.StringType()),
    ("category_desc", T.StringType()),
    ("load_group_item", T.StringType()),
    ("load_group", T.StringType()),
    ("level_code", T.StringType()),
    ("level_desc", T.StringType()),
)

FCST_EXPORT = _struct(
    ("sku", T.StringType()),
    ("dmd_group", T.StringType()),
    ("loc", T.StringType()),
    ("start_ts", T.TimestampNTZType()),
    ("dur_min", T.IntegerType()),
    ("qty", QTY),
    ("published_at", T.TimestampNTZType()),
)

FCST_IMPORT = _struct(
    ("sku", T.StringType()),
    ("loc", T.StringType()),
    ("start_ts", T.TimestampNTZType()),
    ("qty", QTY),
    ("loaded_at", T.TimestampNTZType()),
)

SKU_SERVING = _struct(
    ("sku", T.StringType()),
    ("description", T.StringType()),
    ("case_weight", WEIGHT),
    ("brand", T.StringType()),
    ("segment", T.StringType()),
)

FCST_SERVING = _struct(
    ("rn", T.LongType()),
    ("sku", T.StringType()),
    ("cal_month", T.IntegerType()),
    ("cal_year", T.IntegerType()),
    ("cases", CASES_SUM),
    ("lbs", LBS_SUM),
)

SHIPMENTS = _struct(
    ("sku", T.StringType()),
    ("loc", T.StringType()),
    ("ship_date", T.DateType()),
    ("cases", QTY),
)

ITEM_EXTRACTS = _struct(*[(f.name, f.dataType) for f in SKU_SERVING.fields], ("synced_at", T.TimestampNTZType()))

NETWORKS = _struct(("term", T.StringType()))

PERIOD_BOUNDS = _struct(
    ("calendar", T.StringType()),
    ("seq", T.IntegerType()),
    ("bound_text", T.StringType()),
)

AUDIT = _struct(
    ("target", T.StringType()),
    ("rn", T.LongType()),
    ("sku", T.StringType()),
    ("description", T.StringType()),
    ("cal_month", T.IntegerType()),
    ("cal_year", T.IntegerType()),
    ("cases", CASES_SUM),
    ("message", T.StringType()),
)

TABLES = {
    "item_master": ITEM_MASTER,
    "item_catalog": ITEM_CATALOG,
    "fcst_export": FCST_EXPORT,
    "fcst_import": FCST_IMPORT,
    "sku_serving": SKU_SERVING,
    "fcst_serving": FCST_SERVING,
    "catalog_serving": ITEM_CATALOG,
    "shipments": SHIPMENTS,
    "item_extracts": ITEM_EXTRACTS,
    "networks": NETWORKS,
    "period_bounds": PERIOD_BOUNDS,
}


def month_columns(months: int = 24) -> list[str]:
    """Names of the matrix's period columns: month_1 .. month_<months>."""
    return [f"month_{n}" for n in range(1, months + 1)]
