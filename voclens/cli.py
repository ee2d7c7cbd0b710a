"""Command line: ingest landed export files, or run a report.

    python -m voclens.cli ingest --landing PATH [PATH ...] --store ROOT --replies TABLES_DIR
    python -m voclens.cli refresh --landing PATH [PATH ...] --store ROOT --replies TABLES_DIR --out FOLDER
    python -m voclens.cli watch --landing FOLDER --store ROOT --replies TABLES_DIR --progress FOLDER
    python -m voclens.cli report NAME --tables TABLES_DIR [--out FOLDER]

``ingest`` labels new rows from the model-call log in TABLES_DIR (or from
a chat-completions endpoint with ``--endpoint``/``--model``/``--key-env``)
and prints the processed and failed counts. ``watch`` runs the same ingest
continuously over a landing folder, keeping its progress in ``--progress``
(add ``--once`` to stop after the files landed so far); with ``--endpoint`` it
saves every model call in the store, so a restart repeats none. ``report`` prints a report, or
writes it as JSON lines to ``--out``. Run it with ``spark-submit`` on a
cluster; ``--master`` is for local runs only.
"""

import argparse
import datetime as dt
import inspect
import json
import sys

from voclens.plans import reports
from voclens.plans.ingest import ingest, reply_log_labeller
from voclens.plans.refresh import refresh_reports
from voclens.operators.labelling import ChatCompletionsBackend, model_labeller
from voclens.operators.saved_calls import saving_labeller
from voclens.session import build_session
from voclens.sources.landing import read_export_files
from voclens.sources.store import FeedbackStore
from voclens.sources.tables import read_feedback, read_replies
from voclens.streaming import ingest_stream

#: Every public report over the stored table.
REPORTS = {
    name: f
    for name, f in vars(reports).items()
    if inspect.isfunction(f) and f.__module__ == reports.__name__ and next(iter(inspect.signature(f).parameters), "") == "feedback" and name[0] != "_"
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="voclens")
    parser.add_argument("--master", default=None, help="Spark master for local runs, e.g. local[8]")
    sub = parser.add_subparsers(dest="command", required=True)
    ing = sub.add_parser("ingest", help="load landed export files into a store")
    ing.add_argument("--landing", nargs="+", required=True, help="export files or folders")
    ing.add_argument("--store", required=True, help="store folder on shared storage")
    ing.add_argument("--replies", help="folder holding model_replies.parquet to label from")
    ing.add_argument("--endpoint", help="chat-completions base URL to label with instead")
    ing.add_argument("--model", help="model name for --endpoint")
    ing.add_argument("--key-env", default="LABEL_API_KEY", help="environment variable holding the API key")
    ing.add_argument("--partitions", type=int, default=None, help="concurrent labelling tasks")
    ing.add_argument("--max-files", type=int, default=None, help="treat at most this many files")
    ref = sub.add_parser("refresh", help="load landed export files, then write all six reports")
    ref.add_argument("--landing", nargs="+", required=True, help="export files or folders")
    ref.add_argument("--store", required=True, help="store folder on shared storage")
    ref.add_argument("--replies", required=True, help="folder holding model_replies.parquet to label from")
    ref.add_argument("--out", required=True, help="new folder for the reports, as JSON lines")
    ref.add_argument("--urgency", help="only issues of this urgency")
    ref.add_argument("--category", help="only issues of this category")
    ref.add_argument("--as-of", type=dt.datetime.fromisoformat, help="UTC instant that ages end at (default: now)")
    watch = sub.add_parser("watch", help="ingest export files continuously as they land")
    watch.add_argument("--landing", required=True, help="landing folder")
    watch.add_argument("--store", required=True, help="store folder on shared storage")
    watch.add_argument("--replies", help="folder holding model_replies.parquet to label from")
    watch.add_argument("--endpoint", help="chat-completions base URL to label with instead")
    watch.add_argument("--model", help="model name for --endpoint")
    watch.add_argument("--key-env", default="LABEL_API_KEY", help="environment variable holding the API key")
    watch.add_argument("--progress", required=True, help="stream progress folder on shared storage")
    watch.add_argument("--files-per-batch", type=int, help="files to treat together at most (default: about 1 GB of them)")
    watch.add_argument("--once", action="store_true", help="stop once the files landed so far are treated")
    rep = sub.add_parser("report", help="run one report over a deployment folder")
    rep.add_argument("name", choices=sorted(REPORTS))
    rep.add_argument("--tables", required=True, help="folder holding feedback.parquet")
    rep.add_argument("--urgency", help="only issues of this urgency")
    rep.add_argument("--category", help="only issues of this category")
    rep.add_argument("--as-of", type=dt.datetime.fromisoformat, help="UTC instant that ages and look-back windows end at (default: now)")
    rep.add_argument("--days", type=int, dest="days_back", help="length of the look-back window")
    rep.add_argument("--out", help="write JSON lines here instead of printing")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    if args.command == "ingest":
        if args.endpoint:
            labeller = model_labeller(ChatCompletionsBackend(args.endpoint, args.model, args.key_env), args.partitions)
        elif args.replies:
            labeller = reply_log_labeller(read_replies(spark, args.replies))
        else:
            parser.error("give --replies or --endpoint")
        result = ingest(spark, read_export_files(spark, args.landing), FeedbackStore(args.store), labeller,
                        max_files=args.max_files)
        print(json.dumps({"processed": result.processed, "failed": result.failed, "run_id": result.run_id}))
        return 0
    if args.command == "refresh":
        labeller = reply_log_labeller(read_replies(spark, args.replies))
        counts = refresh_reports(spark, read_export_files(spark, args.landing), FeedbackStore(args.store), labeller, args.out,
                                 args.urgency, args.category, args.as_of)
        print(json.dumps({r["report"]: r["row_count"] for r in counts.collect()}))
        return 0
    if args.command == "watch":
        if args.endpoint:
            labeller = saving_labeller(ChatCompletionsBackend(args.endpoint, args.model, args.key_env), f"{args.store.rstrip('/')}/calls")
        elif args.replies:
            labeller = reply_log_labeller(read_replies(spark, args.replies))
        else:
            parser.error("give --replies or --endpoint")
        query = ingest_stream.start(spark, args.landing, FeedbackStore(args.store), labeller, args.progress,
                                    files_per_batch=args.files_per_batch, available_now=args.once)
        query.awaitTermination()
        return 0
    given = {k: v for k in ("urgency", "category", "as_of", "days_back") if (v := getattr(args, k)) is not None}
    report = REPORTS[args.name]
    if unknown := given.keys() - inspect.signature(report).parameters.keys():
        parser.error(f"{args.name} takes no {', '.join(sorted(unknown))}")
    df = report(read_feedback(spark, args.tables), **given)
    if args.out:
        df.write.option("ignoreNullFields", "false").json(args.out)
    else:
        for row in df.toLocalIterator():
            print(json.dumps(row.asDict(), default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
