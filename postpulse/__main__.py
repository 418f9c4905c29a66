"""Command line: run a named batch job or start a stream.

    python -m postpulse batch hashtag_counts /data --show 20
    python -m postpulse batch daily_hashtag_totals /exports/hashtags --write /tables/daily
    python -m postpulse stream export --feed /feeds/incoming --out /exports/hashtags \\
        --checkpoint /checkpoints/export

Batch jobs are looked up in ``posts_jobs`` (argument: a data folder with
``posts.parquet``), ``export_jobs`` (argument: an export folder) and
``feed_jobs`` (argument: a feed folder).  Streams run until stopped (Ctrl-C)
unless ``--available-now`` is given.
"""

from __future__ import annotations

import argparse
import sys

from postpulse.plans import export_jobs, feed_jobs, posts_jobs
from postpulse.plans.session import build_session
from postpulse.streaming import change_log, console, dedup, export, ingest, leaderboards

BATCH_MODULES = (posts_jobs, export_jobs, feed_jobs)

STREAMS = {
    "leaderboard": "hashtag ranking (complete mode, console and snapshot table)",
    "date-leaderboard": "hashtag ranking per posting date",
    "word-leaderboard": "word ranking",
    "export": "windowed hashtag export to JSON lines (needs --out)",
    "hourly-export": "clock-hour hashtag export to JSON lines (needs --out)",
    "ingest": "feed ingestion into a posts table and a quarantine (needs --out and --quarantine)",
    "merge": "de-duplicating merge into a post table (needs --out)",
    "upsert": "hashtag leaderboard change log (needs --out)",
    "word-updates": "changed word totals change log (needs --out)",
    "console": "first rows of the three rankings on the console",
}


def _batch_job(name: str):
    for module in BATCH_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def _start_stream(spark, args):
    common = {"available_now": args.available_now}
    if args.files_per_trigger:
        common["files_per_trigger"] = args.files_per_trigger
    if args.state_partitions:
        common["state_partitions"] = args.state_partitions
    kind = args.kind
    if kind in ("leaderboard", "date-leaderboard", "word-leaderboard"):
        start = {
            "leaderboard": leaderboards.start_hashtag_leaderboard,
            "date-leaderboard": leaderboards.start_date_hashtag_leaderboard,
            "word-leaderboard": leaderboards.start_word_leaderboard,
        }[kind]
        return [start(spark, args.feed, args.checkpoint, table=args.out, **common)]
    if kind == "console":
        return console.start_console_leaderboards(spark, args.feed, args.checkpoint, **common)
    if not args.out:
        raise SystemExit(f"stream {kind} needs --out")
    if kind == "export":
        return [export.start_windowed_export(spark, args.feed, args.out, args.checkpoint, **common)]
    if kind == "hourly-export":
        return [export.start_hourly_export(spark, args.feed, args.out, args.checkpoint, **common)]
    if kind == "merge":
        return [dedup.start_dedup_merge(spark, args.feed, args.out, args.checkpoint, **common)]
    if kind == "upsert":
        return [change_log.start_hashtag_upsert(spark, args.feed, args.out, args.checkpoint, **common)]
    if kind == "word-updates":
        return [change_log.start_word_updates(spark, args.feed, args.out, args.checkpoint, **common)]
    if kind == "ingest":
        if not args.quarantine:
            raise SystemExit("stream ingest needs --quarantine")
        common.pop("state_partitions", None)
        return [
            ingest.start_feed_ingest(spark, args.feed, args.out, args.quarantine, args.checkpoint, **common)
        ]
    raise SystemExit(f"unknown stream {kind!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m postpulse", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", help="Spark master (default: from spark-submit or local)")
    sub = parser.add_subparsers(dest="command", required=True)

    batch = sub.add_parser("batch", help="run a named batch job")
    batch.add_argument("job")
    batch.add_argument("path", help="data folder, export folder or feed folder, as the job expects")
    batch.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    batch.add_argument("--write", help="write the full result as Parquet to this new path")

    stream = sub.add_parser("stream", help="start a streaming job",
                            description="\n".join(f"{k}: {v}" for k, v in STREAMS.items()),
                            formatter_class=argparse.RawDescriptionHelpFormatter)
    stream.add_argument("kind", choices=sorted(STREAMS))
    stream.add_argument("--feed", required=True, help="watched folder of CSV exports")
    stream.add_argument("--checkpoint", required=True, help="checkpoint folder (one per stream)")
    stream.add_argument("--out", help="output folder or table")
    stream.add_argument("--quarantine", help="quarantine table (ingest)")
    stream.add_argument("--available-now", action="store_true", help="process the folder and stop")
    stream.add_argument("--files-per-trigger", type=int)
    stream.add_argument("--state-partitions", type=int)

    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    if args.command == "batch":
        df = _batch_job(args.job)(spark, args.path)
        if args.write:
            df.write.parquet(args.write)
        if args.show:
            df.show(args.show, truncate=False)
        return 0
    queries = _start_stream(spark, args)
    try:
        for q in queries:
            q.awaitTermination()
    except KeyboardInterrupt:
        for q in queries:
            q.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
