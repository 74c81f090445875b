"""Demand reports: the 24-month pounds matrix and the views derived from it.

All monthly views share the report horizon of 24 calendar months from
January 2016, with closed bounds unless a job says otherwise (see
:mod:`demandflow.functions.periods`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandflow import schemas
from demandflow.functions import periods as P
from demandflow.functions.text import DEFAULT_LABEL
from demandflow.operators import matrix as M
from demandflow.operators.networks import match_labels, match_terms, network_labels as label_terms
from demandflow.operators.numbering import number_rows
from demandflow.operators.pricing import priced_rows, priced_totals
from demandflow.operators.topk import top_k_with_ties
from demandflow.session import materialize, new_run_dir, work_root
from demandflow.sinks.reports import read_report_lines, write_reports
from demandflow.sources.tables import read_table

MONTHS = schemas.month_columns(P.REPORT_MONTHS)


def _tables(spark, tables_dir, *names):
    return [read_table(spark, tables_dir, n) for n in names]


def report_labels(networks: DataFrame, default_label: str = DEFAULT_LABEL) -> list[str]:
    """Distinct report labels of a (small) term list, in code-point order."""
    rows = label_terms(networks, default_label).select("label").distinct().collect()
    return sorted(r["label"] for r in rows)


def default_report_dir(spark: SparkSession, job: str) -> str:
    """Where a job's reports go when the caller names no folder."""
    return f"{work_root(spark)}/demandflow/reports/{job}"


# -- row-level views ---------------------------------------------------------

def forecast_pounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export forecast rows priced in pounds, one row per forecast and item row."""
    fc, items = _tables(spark, tables_dir, "fcst_export", "item_master")
    return priced_rows(fc, items)


def horizon_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export forecast rows starting inside the report horizon, both ends included."""
    (fc,) = _tables(spark, tables_dir, "fcst_export")
    return fc.where(P.in_horizon(F.col("start_ts")))


def forecast_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each priced forecast row once per monthly period containing it (closed bounds)."""
    fc, items = _tables(spark, tables_dir, "fcst_export", "item_master")
    inside = fc.where(P.in_horizon(F.col("start_ts")))
    priced = priced_rows(inside, items)
    return priced.select(
        "sku", "start_ts", "qty", "lbs", F.explode(P.period_list(F.col("start_ts"))).alias("period")
    ).withColumn("period", F.col("period").cast("int"))


# -- networks ----------------------------------------------------------------

def network_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each search term with its match pattern and report label."""
    (networks,) = _tables(spark, tables_dir, "networks")
    return label_terms(networks)


def network_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items each search term selects, with the label of the report they go to."""
    networks, items = _tables(spark, tables_dir, "networks", "item_master")
    return match_terms(items.select("sku", "description"), networks).select("network", "term", "sku", "description")


def multi_network_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item codes in two or more networks, with their sorted labels."""
    networks, items = _tables(spark, tables_dir, "networks", "item_master")
    pairs = match_labels(items.select("sku", "description"), networks).select("sku", "network").distinct()
    return (
        pairs.groupBy("sku")
        .agg(F.count(F.lit(1)).cast("int").alias("networks"), F.sort_array(F.collect_list("network")).alias("labels"))
        .where(F.col("networks") >= 2)
    )


# -- the matrix ----------------------------------------------------------------

def _numbered_matrix(spark, tables_dir, bounds):
    fc, items, networks = _tables(spark, tables_dir, "fcst_export", "item_master", "networks")
    wide = M.network_matrix(fc, items, networks, bounds=bounds)
    numbered = number_rows(wide, [F.col("sku").asc()], out_col="row_index", partition_by=["network"], start=0)
    return numbered.select("network", "row_index", "sku", *MONTHS), networks


def demand_matrix(spark: SparkSession, tables_dir: str, report_dir: str | None = None,
                  bounds: str = P.CLOSED, single_file: bool = False) -> DataFrame:
    """Forecast pounds per SKU in 24 monthly columns per network, with CSV reports.

    Writes one report per network label to ``report_dir`` (replacing earlier
    reports; ``single_file`` makes each one plain file) and returns the
    matrix that was written.
    """
    job = "demand_matrix" if bounds == P.CLOSED else "demand_matrix_half_open"
    result, networks = _numbered_matrix(spark, tables_dir, bounds)
    stage = new_run_dir(spark, job)
    write_reports(result, report_labels(networks), report_dir or default_report_dir(spark, job), stage,
                  single_file=single_file)
    return result


def demand_matrix_half_open(spark: SparkSession, tables_dir: str, report_dir: str | None = None,
                            single_file: bool = False) -> DataFrame:
    """The demand matrix with half-open months: a row counts in at most one month."""
    return demand_matrix(spark, tables_dir, report_dir, bounds=P.HALF_OPEN, single_file=single_file)


def default_network_report(spark: SparkSession, tables_dir: str, report_dir: str | None = None,
                           single_file: bool = False) -> DataFrame:
    """The shipped run: one matrix over every described item, written as the Biscuit report."""
    fc, items = _tables(spark, tables_dir, "fcst_export", "item_master")
    wide = M.sku_matrix(fc, items)
    numbered = number_rows(wide, [F.col("sku").asc()], out_col="row_index", start=0)
    stage = new_run_dir(spark, "default_network_report")
    result = numbered.select("row_index", "sku", *MONTHS)
    write_reports(result.withColumn("network", F.lit(DEFAULT_LABEL)), [DEFAULT_LABEL],
                  report_dir or default_report_dir(spark, "default_network_report"), stage, single_file=single_file)
    return result


def csv_report_text(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Line-by-line text of the demand reports as written: network, file, line_no, line."""
    result, networks = _numbered_matrix(spark, tables_dir, P.CLOSED)
    stage = new_run_dir(spark, "csv_report_text")
    paths = write_reports(result, report_labels(networks), report_dir or f"{stage}/reports", stage)
    return read_report_lines(spark, paths)


# -- long form and summaries ---------------------------------------------------

def _long(spark, tables_dir, bounds=P.CLOSED):
    fc, items, networks = _tables(spark, tables_dir, "fcst_export", "item_master", "networks")
    return M.network_period_long(fc, items, networks, bounds=bounds), networks


def network_period_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The matrix in long form: pounds per network, SKU and period holding rows."""
    long, _ = _long(spark, tables_dir)
    return long.select("network", "sku", F.col("period").cast("int"), "lbs")


def network_demand_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pounds per network and period, with the number of SKUs whose pounds are known."""
    long, _ = _long(spark, tables_dir)
    return long.groupBy("network", F.col("period").cast("int").alias("period")).agg(
        F.sum("lbs").cast(schemas.LBS_SUM).alias("lbs"), F.count("lbs").alias("skus")
    )


def network_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search term: items selected, matrix rows and total pounds of its network."""
    long, networks = _long(spark, tables_dir)
    (items,) = _tables(spark, tables_dir, "item_master")
    terms = label_terms(networks).select("term", F.col("label").alias("network"))
    matched = (
        match_terms(items.select("sku", "description"), networks)
        .groupBy("term")
        .agg(F.countDistinct("sku").alias("matched_items"))
    )
    per_label = long.groupBy("network").agg(
        F.countDistinct("sku").alias("matrix_rows"), F.sum("lbs").cast(schemas.LBS_SUM).alias("total_lbs")
    )
    return (
        terms.join(matched, "term", "left")
        .join(per_label, "network", "left")
        .select(
            "network", "term",
            F.coalesce("matched_items", F.lit(0)).cast("bigint").alias("matched_items"),
            F.coalesce("matrix_rows", F.lit(0)).cast("bigint").alias("matrix_rows"),
            "total_lbs",
        )
    )


def top_skus_by_network(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` SKUs with the most pounds over the horizon per network, ties kept."""
    long, _ = _long(spark, tables_dir)
    totals = long.groupBy("network", "sku").agg(F.sum("lbs").cast(schemas.LBS_SUM).alias("total_lbs"))
    return top_k_with_ties(totals, ["network"], ["sku"], "total_lbs", k, rank_col="sku_rank").select(
        "network", "sku", "total_lbs", "sku_rank"
    )


def sku_horizon_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, cases and pounds per SKU over the horizon, each forecast row counted once."""
    fc, items = _tables(spark, tables_dir, "fcst_export", "item_master")
    sums = (
        M.horizon_rows(fc)
        .groupBy("sku")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("qty").alias("qty"))
    )
    it = items.select("sku", "case_weight").where(F.col("sku").isNotNull())
    joined = sums.join(it, "sku")
    return joined.groupBy("sku").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.sum("qty").cast(schemas.CASES_SUM).alias("cases"),
        F.sum(F.col("qty").cast("decimal(25,4)") * F.col("case_weight")).cast(schemas.LBS_SUM).alias("lbs"),
    )


# -- single periods and boundaries ----------------------------------------------

def period_demand(spark: SparkSession, tables_dir: str, period: int = 3) -> DataFrame:
    """Pounds per SKU for one report period (March 2016 by default), both ends included."""
    fc, items = _tables(spark, tables_dir, "fcst_export", "item_master")
    b = P.month_bounds()
    return M.single_period_totals(fc, items, b[period - 1], b[period]).select("sku", "lbs")


def period_totals_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The matrix over described items, widened by merging 24 monthly totals on SKU."""
    fc, items = _tables(spark, tables_dir, "fcst_export", "item_master")
    sums = M.period_case_sums_long(fc)
    it = M.described_items(items).select("sku", "case_weight")
    long = priced_totals(sums, it, ["period"], ["qty"], lbs_names=["lbs"])
    return M.merge_period_totals(long).select("sku", *MONTHS)


def boundary_overlap_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pounds dated exactly on a month boundary b1..b24, per SKU and boundary."""
    fc, items = _tables(spark, tables_dir, "fcst_export", "item_master")
    b = P.month_bounds()
    ts = F.col("start_ts")
    rows = fc.select("sku", "start_ts", "qty").where(
        F.col("sku").isNotNull() & (ts >= P.ts_literal(b[1])) & (ts <= P.ts_literal(b[-1])) & P.at_month_start(ts)
    )
    sums = rows.groupBy("sku", (P.month_index(ts) - 1).cast("int").alias("boundary")).agg(F.sum("qty").alias("qty"))
    it = M.described_items(items).select("sku", "case_weight")
    return priced_totals(sums, it, ["boundary"], ["qty"], lbs_names=["lbs_at_boundary"]).select(
        "sku", "boundary", "lbs_at_boundary"
    )
