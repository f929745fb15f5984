"""Command line for spark-submit.

    spark-submit -m tidemark job NAME TABLES_DIR OUTPUT
        Run a batch job of tidemark.plans and write its result as Parquet.
    spark-submit -m tidemark detect INPUT OUTPUT CHECKPOINT [--csv]
                 [--trigger '10 seconds' | --available-now] [--size ...]
        Run the detector stream: bar files in, closed windows appended out.
    spark-submit -m tidemark alerts INPUT OUTPUT CHECKPOINT [...]
        Same stream, keeping only flagged windows with their suggestion.
    spark-submit -m tidemark ewma|zscore|bollinger INPUT [--symbol SYMBOL]
        Print one indicator's windows to the console as bars change them.
    spark-submit -m tidemark live RESULTS SIGNALS CHECKPOINT [--trigger '10 seconds']
        Keep smoothed price and suggestion per symbol current from a result folder.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

PLAN_MODULES = ["events", "feed", "ticks", "market", "results", "history", "maintenance",
                "streams"]
INDICATORS = ("ewma", "zscore", "bollinger")


def find_job(name: str):
    for mod in PLAN_MODULES:
        module = importlib.import_module(f"tidemark.plans.{mod}")
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("job", help="run a batch job and write Parquet")
    job.add_argument("name")
    job.add_argument("tables_dir")
    job.add_argument("output")
    for name in ("detect", "alerts"):
        s = sub.add_parser(name, help="run the detector stream")
        s.add_argument("input")
        s.add_argument("output")
        s.add_argument("checkpoint")
        s.add_argument("--csv", action="store_true", help="headerless nine-column CSV parts")
        s.add_argument("--trigger", default=None, help="processing-time trigger, e.g. '10 seconds'")
        s.add_argument("--available-now", action="store_true", help="process what is there, then stop")
        s.add_argument("--symbol", help="the series, where the bar files do not name one")
        s.add_argument("--max-files", type=int, help="most files read at once, e.g. for a backlog")
        s.add_argument("--size", default="5 minutes")
        s.add_argument("--slide", default="1 minute")
        s.add_argument("--lateness", default="2 minutes")
        s.add_argument("--alpha", type=float, default=0.3)
        s.add_argument("--threshold", type=float, default=2.0)
        s.add_argument("--band-width", type=float, default=2.0)
    for name in INDICATORS:
        s = sub.add_parser(name, help="print one indicator's changed windows")
        s.add_argument("input")
        s.add_argument("--symbol", help="the series, where the bar files do not name one")
        s.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    live = sub.add_parser("live", help="keep the live signals of a result folder current")
    live.add_argument("results")
    live.add_argument("signals")
    live.add_argument("checkpoint")
    live.add_argument("--trigger", default="10 seconds")
    live.add_argument("--available-now", action="store_true")
    live.add_argument("--alpha", type=float, default=0.3)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tidemark-{args.command}").getOrCreate()
    if args.command == "job":
        find_job(args.name)(spark, args.tables_dir).write.parquet(args.output)
        return
    from tidemark.streaming import detector as D
    if args.command == "live":
        from tidemark.sources.results import result_folder_stream
        from tidemark.streaming.stateful import start_live_signals
        D.run_to_end(start_live_signals(result_folder_stream(spark, args.results), args.signals,
                                        args.checkpoint, alpha=args.alpha,
                                        trigger_interval=args.trigger,
                                        available_now=args.available_now))
        return
    if args.command in INDICATORS:
        from tidemark.operators import windows
        bars = D.delivered_bars(spark, args.input, symbol=args.symbol).withWatermark("datetime", "2 minutes")
        changed = getattr(windows, f"{args.command}_windows")(
            bars, ["symbol"], ts="datetime", price="close", order=["datetime", "delivery_id"])
        D.run_to_end(D.start_update_sink(changed, available_now=args.available_now))
        return
    params = dict(size=args.size, slide=args.slide, lateness=args.lateness, alpha=args.alpha,
                  threshold=args.threshold, band_width=args.band_width)
    if args.command == "detect":
        query = D.start_detector(spark, args.input, args.output, args.checkpoint,
                                 symbol=args.symbol, max_files_per_trigger=args.max_files,
                                 csv_layout=args.csv, available_now=args.available_now,
                                 trigger_interval=args.trigger, **params)
    else:
        query = D.start_alerts(spark, args.input, args.output, args.checkpoint, symbol=args.symbol,
                               max_files_per_trigger=args.max_files,
                               available_now=args.available_now, **params)
    D.run_to_end(query)


if __name__ == "__main__":
    main()
