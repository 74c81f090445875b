"""Hand-sized cases with known answers for the matrix, networks and rollup."""

from decimal import Decimal


from demandflow.functions import periods as P
from demandflow.operators import matrix as M
from demandflow.operators.networks import match_labels, network_labels
from demandflow.operators.numbering import rank_rows
from demandflow.operators.rollup import monthly_rollup
from demandflow.plans.serving import numbered_rollup
from tests.builders import GOLDEN_FORECAST, GOLDEN_ITEMS, export_df, import_df, items_df, networks_df


def n(x):
    return None if x is None else Decimal(x).normalize()


def _cells(df, cols=("month_1", "month_2", "month_24")):
    """Cells of months 1, 2 and 24 per SKU; months 3 to 23 must all be empty."""
    out = {}
    for r in df.collect():
        out[r["sku"]] = tuple(n(r[c]) for c in cols)
        assert all(r[f"month_{m}"] is None for m in range(3, 24))
    return out


def test_closed_matrix_blank_term(spark):
    fc = export_df(spark, GOLDEN_FORECAST)
    it = items_df(spark, GOLDEN_ITEMS)
    wide = M.sku_matrix(fc, it)
    got = _cells(wide)
    assert got == {
        "A": (n(222), n(2200), None),
        "B": (None, None, n(4)),
        "C": (None, None, None),
        "F": (None, n(30), None),
    }


def test_half_open_matrix_blank_term(spark):
    fc = export_df(spark, GOLDEN_FORECAST)
    it = items_df(spark, GOLDEN_ITEMS)
    got = _cells(M.sku_matrix(fc, it, bounds=P.HALF_OPEN))
    assert got == {"A": (n(22), n(2200), None), "C": (None, None, None), "F": (None, n(30), None)}


def test_network_membership(spark):
    fc = export_df(spark, GOLDEN_FORECAST)
    it = items_df(spark, GOLDEN_ITEMS)
    nets = networks_df(spark, ["", "Cookie", "cr_cker", "choc%kie", "wafer", "baker's"])
    wide = M.network_matrix(fc, it, nets)
    members = {}
    for r in wide.select("network", "sku").collect():
        members.setdefault(r["network"], set()).add(r["sku"])
    assert members == {
        "Biscuit": {"A", "B", "C", "F"},
        "COOKIE": {"A", "B"},
        "CR_CKER": {"C"},
        "CHOC%KIE": {"A"},
        "WAFER": {"F"},
    }
    labels = {r["term"]: r["label"] for r in network_labels(nets).collect()}
    assert labels[""] == "Biscuit" and labels["baker's"] == "BAKER'S"


def test_terms_sharing_a_label_form_one_network(spark):
    it = items_df(spark, [("A", "Choc Cookie", 2)])
    nets = networks_df(spark, ["cookie", "COOKIE"])
    pairs = match_labels(it, nets).select("network", "sku").collect()
    assert [(r["network"], r["sku"]) for r in pairs] == [("COOKIE", "A")]


def test_backslash_in_term_is_literal(spark):
    it = items_df(spark, [("A", "a\\b", 1), ("B", "ab", 1)])
    nets = networks_df(spark, ["a\\b"])
    assert {r["sku"] for r in match_labels(it, nets).collect()} == {"A"}


def test_numbered_rollup(spark):
    fc = import_df(spark, GOLDEN_FORECAST)
    it = items_df(spark, GOLDEN_ITEMS)
    rows = numbered_rollup(fc, it).orderBy("rn").collect()
    got = [(r["rn"], r["sku"], r["cal_month"], r["cal_year"], n(r["cases"]), n(r["lbs"])) for r in rows]
    assert got == [
        (1, "A", 1, 2016, n(11), n(22)),
        (2, "A", 2, 2016, n(1100), n(2200)),
        (3, "A", None, None, n(3), n(6)),
        (4, "B", 12, 2015, n(4), n(2)),
        (5, "B", 1, 2018, n(24), n(12)),
        (6, "C", 3, 2016, n(5), None),
        (7, "D", 1, 2016, n(7), n(7)),
        (8, "F", 2, 2016, n(20), n(30)),
        (9, "F", 3, 2016, None, None),
    ]


def test_rollup_keeps_cases_when_weight_missing(spark):
    fc = import_df(spark, [("C", "2016-03-10 00:00:00", 5)])
    it = items_df(spark, [("C", "Cracker", None)])
    r = monthly_rollup(fc, it).first()
    assert Decimal(r["cases"]) == 5 and r["lbs"] is None


def test_rank_ties_share_and_skip(spark):
    df = spark.createDataFrame([("A",), ("B",), ("B",), ("C",), (None,), (None,)], "k string")
    ranked = rank_rows(df, ["k"], out_col="r", buckets=3)
    got = sorted((r["k"] or "~", r["r"]) for r in ranked.collect())
    assert got == [("A", 1), ("B", 2), ("B", 2), ("C", 4), ("~", 5), ("~", 5)]
