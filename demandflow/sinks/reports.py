"""CSV demand reports: one report per network label.

A report's text is an unnamed 0-based index column, ``SKU`` and ``Month 1`` ..
``Month N`` headers, one line per SKU in ascending code order, empty cells for
missing values, and numbers in plain decimal notation.  Lines are formatted as
text inside Spark (so no CSV writer option can trim a padded code or switch a
number to exponent form) and written as a folder of part files named by the
label.  Part files hold consecutive index ranges in name order and each starts
with the header, so any CSV reader that expects one reads the folder whole; a
network without rows still gets a header-only report.
"""

from __future__ import annotations

import math
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandflow import schemas
from demandflow.session import hadoop_fs

# Target number of report lines per part file.
LINES_PER_FILE = 1_000_000


def header_line(months: int = 24) -> str:
    """``,SKU,Month 1,...,Month N``: the header of a report."""
    return ",".join(["", "SKU", *[f"Month {n}" for n in range(1, months + 1)]])


def csv_field(col) -> F.Column:
    """A text value as a CSV field: quoted only when it holds a comma, quote or line break."""
    text = F.coalesce(col.cast("string"), F.lit(""))
    needs_quotes = text.rlike('[",\\r\\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(text)


def report_file_name(label: str) -> str:
    """File name of a label's report; characters that a name cannot hold are percent-encoded."""
    return label.replace("%", "%25").replace("/", "%2F").replace(":", "%3A") + ".csv"


def plain_number(col: F.Column) -> F.Column:
    """A sum of pounds in plain decimal notation, whatever its size and the session's settings."""
    return F.coalesce(F.call_function("format_number", col.cast(schemas.LBS_SUM), F.lit("0.00000000")), F.lit(""))


def report_lines(matrix: DataFrame, months: int = 24) -> DataFrame:
    """``network, row_index, line``: one line per matrix row."""
    cells = [plain_number(F.col(m)) for m in schemas.month_columns(months)]
    return matrix.select(
        "network",
        "row_index",
        F.concat_ws(",", F.col("row_index").cast("string"), csv_field(F.col("sku")), *cells).alias("line"),
    )


def write_reports(matrix: DataFrame, labels: list[str], report_dir: str, stage_dir: str, months: int = 24,
                  single_file: bool = False, lines_per_file: int = LINES_PER_FILE) -> dict[str, str]:
    """Write one report per label under ``report_dir``, replacing earlier ones.

    ``matrix`` has ``network, row_index, sku, month_1..``; ``labels`` lists every
    label that gets a report, including those without rows.  One job writes all
    reports.  By default a report is a folder ``report=<label>.csv`` of part
    files in line order; with ``single_file`` it is one file ``<label>.csv``,
    written by one task, for delivery.  Returns label -> report path.
    """
    if not labels:
        return {}
    spark = matrix.sparkSession
    sizes = {r["network"]: r["count"] for r in matrix.groupBy("network").count().collect()}
    parts = [1 if single_file else max(1, math.ceil(sizes.get(label, 0) / lines_per_file)) for label in labels]
    # Files are numbered over all reports, and each is written by the task of its number.
    reports = spark.createDataFrame(list(zip(labels, accumulate(parts, initial=0), parts)), "network string, first int, parts int")
    part = F.least(F.floor(F.col("row_index") / lines_per_file).cast("int"), F.col("parts") - 1)
    body = report_lines(matrix, months).join(F.broadcast(reports), "network").select(
        "network", (F.col("first") + part).alias("file"), "row_index", "line"
    )
    files = F.explode(F.sequence("first", F.col("first") + F.col("parts") - 1))
    headers = reports.select("network", files.alias("file"), F.lit(-1).cast("long"), F.lit(header_line(months)))
    report = F.concat("network", F.lit(".csv")).alias("report")
    ordered = body.union(headers).select(report, "file", "row_index", "line").repartitionById(sum(parts), F.col("file"))
    folder = f"{stage_dir}/single" if single_file else report_dir.rstrip("/")
    ordered.sortWithinPartitions("report", "row_index").select("report", "line").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("report").text(folder)

    fs, written = hadoop_fs(spark, folder)
    folders = {unquote(st.getPath().getName()): f"{folder}/{st.getPath().getName()}" for st in fs.listStatus(written)}
    paths = {label: folders[f"report={label}.csv"] for label in labels}
    if single_file:
        for label, path in paths.items():
            paths[label] = f"{report_dir.rstrip('/')}/{report_file_name(label)}"
            _publish_single_file(spark, path, paths[label])
    return paths


def _publish_single_file(spark: SparkSession, part_dir: str, path: str) -> None:
    """Move the one part file of ``part_dir`` to ``path``, replacing an earlier file in one rename."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_dir = jvm.org.apache.hadoop.fs.Path(part_dir)
    fs = src_dir.getFileSystem(conf)
    parts = [st.getPath() for st in fs.listStatus(src_dir) if st.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise OSError(f"expected one part file in {part_dir}, found {len(parts)}")
    dst = jvm.org.apache.hadoop.fs.Path(path)
    fs.mkdirs(dst.getParent())
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), conf)
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(parts[0], dst, options)


def read_report_lines(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Lines of written reports: ``network, file, line_no, line`` (header is line 0).

    The line number is read from each line's own index field, so the result
    does not depend on how the part files are split into read tasks.  The
    header, which every part file repeats, is returned once.
    """
    frames = []
    for label, path in paths.items():
        first = F.substring_index(F.col("value"), ",", 1)
        text = spark.read.text(path)
        text = text.where(first != "").union(text.where(first == "").distinct())
        frames.append(
            text.select(
                F.lit(label).alias("network"),
                F.lit(path.rsplit("/", 1)[-1].removeprefix("report=")).alias("file"),
                F.when(first == F.lit(""), F.lit(0)).otherwise(first.cast("bigint") + 1).cast("bigint").alias("line_no"),
                F.col("value").alias("line"),
            )
        )
    if not frames:
        return spark.createDataFrame([], "network string, file string, line_no bigint, line string")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
