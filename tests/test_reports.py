"""CSV reports: exact text, empty cells, plain numbers, header-only reports."""

import glob
import io
import os

import pandas as pd

from demandflow.operators import matrix as M
from demandflow.operators.numbering import number_rows
from demandflow.sinks.reports import header_line, read_report_lines, write_reports
from demandflow import schemas
from pyspark.sql import functions as F
from tests.builders import GOLDEN_FORECAST, GOLDEN_ITEMS, export_df, items_df, networks_df


def _text(path):
    parts = sorted(glob.glob(os.path.join(path, "part-*")))
    return "".join(open(p, encoding="utf-8").read() for p in parts)


def _matrix(spark):
    fc = export_df(spark, GOLDEN_FORECAST)
    it = items_df(spark, GOLDEN_ITEMS)
    nets = networks_df(spark, ["", "Cookie", "baker's"])
    wide = M.network_matrix(fc, it, nets)
    numbered = number_rows(wide, [F.col("sku").asc()], out_col="row_index", partition_by=["network"], start=0)
    return numbered.select("network", "row_index", "sku", *schemas.month_columns())


def test_report_text(spark, scratch):
    paths = write_reports(_matrix(spark), ["BAKER'S", "Biscuit", "COOKIE"], f"{scratch}/reports", f"{scratch}/stage")
    text = _text(paths["Biscuit"])
    lines = text.splitlines()
    assert lines[0] == header_line() and lines[0].startswith(",SKU,Month 1,Month 2") and len(lines[0].split(",")) == 26
    empty = "," * 22
    assert lines[1] == "0,A,222.00000000,2200.00000000" + empty
    assert lines[2] == "1,B" + "," * 23 + ",4.00000000"
    assert lines[3] == "2,C" + "," * 24
    assert lines[4] == "3,F,,30.00000000" + "," * 22
    assert len(lines) == 5 and "E" not in text
    assert _text(paths["BAKER'S"]).splitlines() == [header_line()]
    frame = pd.read_csv(io.StringIO(text), index_col=0, dtype={"SKU": str})
    assert list(frame["SKU"]) == ["A", "B", "C", "F"] and frame["Month 1"].iloc[0] == 222


def test_report_replaces_earlier_file_and_reads_back(spark, scratch):
    m = _matrix(spark)
    write_reports(m, ["Biscuit"], f"{scratch}/reports", f"{scratch}/stage1")
    paths = write_reports(m.where(F.col("sku") == "A"), ["Biscuit"], f"{scratch}/reports", f"{scratch}/stage2")
    assert len(_text(paths["Biscuit"]).splitlines()) == 2
    lines = {r["line_no"]: r["line"] for r in read_report_lines(spark, paths).collect()}
    assert lines[0] == header_line() and lines[1].startswith("0,A,")


def test_padded_code_and_comma_survive(spark, scratch):
    # Made-up codes: one padded with a space, one holding a comma and a quote.
    rows = [("Biscuit", 0, "0000104450 "), ("Biscuit", 1, 'a,"b')]
    m = spark.createDataFrame(rows, "network string, row_index long, sku string")
    for c in schemas.month_columns():
        m = m.withColumn(c, F.lit(None).cast(schemas.LBS_SUM))
    paths = write_reports(m, ["Biscuit"], f"{scratch}/r", f"{scratch}/s")
    lines = _text(paths["Biscuit"]).splitlines()
    assert lines[1].startswith("0,0000104450 ,") and lines[2].startswith('1,"a,""b",')


def test_single_file_report_replaces_earlier_file(spark, scratch):
    m = _matrix(spark)
    out = f"{scratch}/single"
    write_reports(m, ["Biscuit", "BAKER'S"], out, f"{scratch}/s1", single_file=True)
    paths = write_reports(m.where(F.col("sku") == "A"), ["Biscuit", "BAKER'S"], out, f"{scratch}/s2",
                          single_file=True)
    assert os.path.isfile(paths["Biscuit"]) and paths["Biscuit"].endswith("/Biscuit.csv")
    text = open(paths["Biscuit"], encoding="utf-8").read().splitlines()
    assert text[0] == header_line() and len(text) == 2 and text[1].startswith("0,A,")
    assert open(paths["BAKER'S"], encoding="utf-8").read().splitlines() == [header_line()]
    lines = {r["line_no"] for r in read_report_lines(spark, paths).collect()}
    assert lines == {0, 1}


def test_no_terms_means_no_reports(spark, scratch):
    from demandflow.operators.networks import match_labels

    it = items_df(spark, GOLDEN_ITEMS)
    assert match_labels(it, networks_df(spark, [])).count() == 0
    paths = write_reports(_matrix(spark).where(F.lit(False)), [], f"{scratch}/r", f"{scratch}/s")
    assert paths == {} and read_report_lines(spark, paths).count() == 0


def test_every_part_has_the_header_and_every_row_is_read(spark, scratch):
    m = _matrix(spark)
    paths = write_reports(m, ["Biscuit"], f"{scratch}/r", f"{scratch}/s", lines_per_file=3)
    parts = sorted(glob.glob(os.path.join(paths["Biscuit"], "part-*")))
    assert len(parts) == 2 and all(open(p, encoding="utf-8").readline().rstrip() == header_line() for p in parts)
    assert spark.read.csv(paths["Biscuit"], header=True).count() == 4
    lines = [r["line_no"] for r in read_report_lines(spark, paths).collect()]
    assert sorted(lines) == [0, 1, 2, 3, 4]


def test_zero_is_plain_and_similar_labels_get_their_own_reports(spark, scratch):
    rows = [("A/B", 0, "1"), ("A_B", 0, "2")]
    m = spark.createDataFrame(rows, "network string, row_index long, sku string")
    for c in schemas.month_columns():
        m = m.withColumn(c, F.lit(0).cast(schemas.LBS_SUM))
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            paths = write_reports(m, ["A/B", "A_B"], f"{scratch}/{mode}", f"{scratch}/s{mode}")
            assert _text(paths["A/B"]).splitlines()[1] == "0,1" + ",0.00000000" * 24
            assert _text(paths["A_B"]).splitlines()[1].startswith("0,2,")
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
