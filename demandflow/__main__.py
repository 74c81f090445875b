"""Command line: run a job over a tables folder, or a serving run on targets.

    python -m demandflow run demand_matrix /data/warehouse --reports /data/reports --single-file
    python -m demandflow serve /data/warehouse --items /serving/sku_serving \\
        --forecast /serving/fcst_serving --audit /serving/load_audit

    python -m demandflow stream matrix /landing/fcst_export /data/warehouse /work/matrix_stream

``run`` writes the job's result as Parquet to ``--out`` (or prints a row
count); ``serve`` syncs new items, then replaces the forecast table;
``stream`` keeps a streaming job running (reuse its work folder to resume).
"""

from __future__ import annotations

import argparse

from demandflow.jobs import JOBS

REPORT_JOBS = {"demand_matrix", "demand_matrix_half_open", "default_network_report", "csv_report_text"}
from demandflow.plans.serving import serving_run
from demandflow.session import build_session
from demandflow.sources.tables import read_table


def run_stream(spark, args) -> None:
    """Start one stream with a one-minute trigger and block until it stops."""
    from demandflow.sources.tables import stream_table
    from demandflow.streaming.demand import stream_month_sums, stream_period_sums
    from demandflow.streaming.items import stream_item_sync
    from demandflow.streaming.validation import stream_validation

    if args.kind == "matrix":
        query = stream_period_sums(stream_table(spark, args.landing, "fcst_export"), args.work_dir, available_now=False)
    elif args.kind == "rollup":
        query = stream_month_sums(stream_table(spark, args.landing, "fcst_import"), args.work_dir, available_now=False)
    elif args.kind == "validation":
        items = read_table(spark, args.tables_dir, "item_master")
        query = stream_validation(stream_table(spark, args.landing, "fcst_export"), items, args.work_dir,
                                  available_now=False)
    else:
        if not args.items_target:
            raise SystemExit("--items-target is required for the item stream")
        query = stream_item_sync(stream_table(spark, args.landing, "item_master"), args.items_target, args.work_dir,
                                 args.audit, available_now=False)
    query.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="demandflow")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir")
    run.add_argument("--out")
    run.add_argument("--reports", help="folder for CSV reports (report jobs only)")
    run.add_argument("--single-file", action="store_true", help="write each CSV report as one file")
    stream = sub.add_parser("stream", help="keep a streaming job running on a landing folder")
    stream.add_argument("kind", choices=["matrix", "rollup", "validation", "items"])
    stream.add_argument("landing", help="folder (or glob) that new Parquet files land in")
    stream.add_argument("tables_dir", help="folder with the static tables (item master, networks)")
    stream.add_argument("work_dir", help="checkpoint and output folder; reuse it to resume")
    stream.add_argument("--items-target", help="serving item table (kind items)")
    stream.add_argument("--audit")
    serve = sub.add_parser("serve", help="item sync, then forecast refresh")
    serve.add_argument("tables_dir")
    serve.add_argument("--items", required=True)
    serve.add_argument("--forecast", required=True)
    serve.add_argument("--audit")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "run":
        options = {}
        if args.job in REPORT_JOBS:
            options["report_dir"] = args.reports
            if args.job != "csv_report_text":
                options["single_file"] = args.single_file
        result = JOBS[args.job](spark, args.tables_dir, **options)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            print(f"{args.job}: {result.count()} rows")
    elif args.command == "stream":
        run_stream(spark, args)
    else:
        items = read_table(spark, args.tables_dir, "item_master")
        forecast = read_table(spark, args.tables_dir, "fcst_import")
        serving_run(items, forecast, args.items, args.forecast, args.audit).show(truncate=False)


if __name__ == "__main__":
    main()
