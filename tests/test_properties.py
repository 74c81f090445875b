"""Laws between jobs, and term matching against a brute-force matcher."""

import os
import random
import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from demandflow.functions import periods as P
from demandflow.operators import matrix as M
from demandflow.operators.networks import match_terms
from demandflow.operators.pricing import priced_totals
from demandflow.plans.demand import boundary_overlap_demand
from demandflow.sources.tables import read_table
from tests.builders import items_df, networks_df


def test_closed_minus_half_open_is_boundary_pounds(spark, data_root):
    tables = os.path.join(data_root, "odd")
    fc, items = read_table(spark, tables, "fcst_export"), read_table(spark, tables, "item_master")
    closed = {r["sku"]: r for r in M.sku_matrix(fc, items).collect()}
    half = {r["sku"]: r for r in M.sku_matrix(fc, items, bounds=P.HALF_OPEN).collect()}
    on_bound = {(r["sku"], r["boundary"]): r["lbs_at_boundary"] or Decimal(0)
                for r in boundary_overlap_demand(spark, tables).collect()}
    assert closed
    for sku, row in closed.items():
        for n in range(1, P.REPORT_MONTHS + 1):
            c = row[f"month_{n}"] or Decimal(0)
            h = (half[sku][f"month_{n}"] if sku in half else None) or Decimal(0)
            assert c - h == on_bound.get((sku, n), Decimal(0)), (sku, n)


def _like(text: str, term: str) -> bool:
    pattern = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in term.lower())
    return re.search(pattern, text.lower(), re.DOTALL) is not None


ALPHABET = st.sampled_from(list("abcAB %_'\\ÉE\u0300™"))


@settings(max_examples=25, deadline=None)
@given(
    descriptions=st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=8)), min_size=1, max_size=8),
    terms=st.lists(st.text(ALPHABET, max_size=3), min_size=1, max_size=4, unique=True),
)
def test_term_matching_equals_brute_force(spark, descriptions, terms):
    # Made-up descriptions and terms, mixing case, wildcards, accents and quotes.
    items = items_df(spark, [(f"s{i}", d, 1) for i, d in enumerate(descriptions)])
    got = sorted((r["term"], r["sku"]) for r in match_terms(items, networks_df(spark, terms)).collect())
    want = sorted(
        (t, f"s{i}") for t in terms for i, d in enumerate(descriptions) if d not in (None, "") and _like(d, t)
    )
    assert got == want


def _brute_matrix(forecast, items, bounds):
    """Per (sku, period): sum of non-null qty * weight over joined rows, None when none; sku rows kept."""
    import datetime as dt

    b = P.month_bounds()
    cells, seen = {}, set()
    for sku, ts, qty in forecast:
        if sku is None or ts is None:
            continue
        t = dt.datetime.fromisoformat(ts)
        for isku, desc, w in items:
            if isku != sku or desc in (None, ""):
                continue
            for n in range(1, P.REPORT_MONTHS + 1):
                inside = b[n - 1] <= t <= b[n] if bounds == P.CLOSED else b[n - 1] <= t < b[n]
                if not inside:
                    continue
                seen.add(sku)
                if qty is not None and w is not None:
                    key = (sku, n)
                    cells[key] = cells.get(key, Decimal(0)) + Decimal(str(qty)) * Decimal(str(w))
    return {s: tuple(cells.get((s, n)) for n in range(1, P.REPORT_MONTHS + 1)) for s in seen}


STAMPS = st.sampled_from([
    "2015-12-31 23:59:59", "2016-01-01 00:00:00", "2016-01-01 00:00:01", "2016-02-01 00:00:00",
    "2016-02-15 12:00:00", "2016-12-01 00:00:00", "2017-06-30 23:59:59", "2017-12-01 00:00:00",
    "2018-01-01 00:00:00", "2018-01-01 00:00:01",
])


@settings(max_examples=15, deadline=None)
@given(
    forecast=st.lists(
        st.tuples(st.sampled_from(["A", "B", "C", None]), st.one_of(st.none(), STAMPS),
                  st.one_of(st.none(), st.integers(-5, 50))),
        min_size=1, max_size=12),
    weights=st.lists(st.one_of(st.none(), st.integers(0, 9)), min_size=4, max_size=4),
    bounds=st.sampled_from([P.CLOSED, P.HALF_OPEN]),
)
def test_matrix_equals_brute_force(spark, forecast, weights, bounds):
    from tests.builders import export_df

    # Made-up items: B is listed twice, C has no description.
    items = [("A", "x", weights[0]), ("B", "y", weights[1]), ("B", "y", weights[2]), ("C", None, weights[3])]
    got = {
        r["sku"]: tuple(None if r[f"month_{n}"] is None else Decimal(r[f"month_{n}"]) for n in range(1, 25))
        for r in M.sku_matrix(export_df(spark, forecast), items_df(spark, items), bounds=bounds).collect()
    }
    assert got == _brute_matrix(forecast, items, bounds)


def test_calendar_path_with_months_equals_the_matrix(spark, data_root):
    from pyspark.sql import functions as F

    from demandflow.plans.calendars import calendar_demand
    from tests.oracle import rows_of_spark

    tables = os.path.join(data_root, "odd")
    fc = read_table(spark, tables, "fcst_export")
    items = M.described_items(read_table(spark, tables, "item_master"))
    cal = P.month_calendar(spark).withColumn("calendar", F.lit("months"))
    bounds = [r["period_start"] for r in cal.orderBy("period").collect()]
    assert [b.isoformat() for b in bounds[:2]] == ["2016-01-01", "2016-02-01"] and len(bounds) == 24
    via_calendar = calendar_demand(fc, items, cal).select("sku", "period", "lbs")
    via_matrix = priced_totals(M.period_case_sums_long(fc), items.select("sku", "case_weight"), ["period"], ["qty"],
                                 lbs_names=["lbs"]).select("sku", F.col("period").cast("int"), "lbs")
    assert rows_of_spark(via_calendar) == rows_of_spark(via_matrix)


def test_merged_monthly_totals_equal_the_single_pass_report(spark, data_root):
    from demandflow.plans.demand import default_network_report, period_totals_merge
    from tests.oracle import rows_of_spark

    tables = os.path.join(data_root, "odd")
    merged = period_totals_merge(spark, tables)
    report = default_network_report(spark, tables).drop("row_index")
    assert rows_of_spark(merged) == rows_of_spark(report)


@settings(max_examples=10, deadline=None)
@given(keys=st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"])), min_size=1, max_size=40),
       buckets=st.integers(1, 6))
def test_numbers_are_one_to_n_in_key_order_for_any_bucketing(spark, keys, buckets):
    from pyspark.sql import functions as F

    from demandflow.operators.numbering import number_rows

    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, i int").repartition(3)
    rows = sorted(number_rows(df, [F.col("k").asc_nulls_last()], buckets=buckets).collect(), key=lambda r: r["rn"])
    assert [r["rn"] for r in rows] == list(range(1, len(keys) + 1))
    order = [(r["k"] is None, r["k"] or "") for r in rows]
    assert order == sorted(order)


def test_binary_search_counts_like_bisect(spark):
    from bisect import bisect_right

    rng = random.Random(5)
    for size in (1, 2, 7, 8, 100):
        values = sorted(rng.randrange(200) for _ in range(size))
        rows = spark.range(-1, 201).select("id", P.count_up_to(F.array(*map(F.lit, values)), size, F.col("id")).alias("n")).collect()
        assert all(r["n"] == bisect_right(values, r["id"]) for r in rows)
