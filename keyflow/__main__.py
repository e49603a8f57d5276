"""Run one job over a folder of topic archives and write its result.

    python -m keyflow paid_orders --base /data/topics --out /data/results/paid_orders

Jobs are the ``<name>_query`` functions of ``keyflow.plans`` and
``keyflow.streaming``; ``--list`` prints them. The result is written as Parquet
to a new folder (``--format json`` or ``csv`` for other formats).

With ``--every "10 seconds"`` a streaming job keeps running and looks for new records that
often, until it is stopped. Started again with the same ``--out`` it goes on where it was:

    python -m keyflow word_count --base /data/topics --out /data/live/word_count --every "10 seconds"
"""

from __future__ import annotations

import argparse
import importlib
import sys
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from keyflow.session import RECOMMENDED_CONF
from keyflow.streaming import directory, folds, hourly, jobs, pipelines
from keyflow.streaming.runner import topic_stream

JOB_MODULES = [
    "keyflow.plans.orders",
    "keyflow.plans.order_stream",
    "keyflow.plans.words",
    "keyflow.plans.changelogs",
    "keyflow.plans.notes",
    "keyflow.plans.events",
    "keyflow.plans.factors",
    "keyflow.plans.lines",
    "keyflow.plans.health",
    "keyflow.plans.customers",
    "keyflow.plans.fields",
    "keyflow.plans.erasure",
    "keyflow.plans.replay",
    "keyflow.plans.recommendations",
    "keyflow.streaming.jobs",
    "keyflow.streaming.folds",
    "keyflow.streaming.hourly",
    "keyflow.streaming.directory",
    "keyflow.streaming.pipelines",
]


def find_job(name: str):
    """The ``<name>_query`` function of the job modules, or None."""
    for module in JOB_MODULES:
        fn = getattr(importlib.import_module(module), f"{name}_query", None)
        if fn is not None:
            return fn
    return None


def job_names() -> list[str]:
    names = []
    for module in JOB_MODULES:
        names += [n[: -len("_query")] for n in dir(importlib.import_module(module)) if n.endswith("_query")]
    return sorted(names)


#: Streaming jobs by name: the topics they read, and how to start them with these streams, a folder and an interval.
CONTINUOUS: dict[str, tuple[list[str], Callable[..., StreamingQuery]]] = {
    "word_count": (["text_lines"], lambda lines, out, every: jobs.word_count_job(lines, f"{out}/checkpoint", f"{out}/updates", every=every)),
    "word_last_seen": (["text_lines"], lambda lines, out, every: jobs.word_last_seen_job(lines, f"{out}/checkpoint", f"{out}/updates", every=every)),
    "user_order_counts": (["user_orders"], lambda orders, out, every: jobs.user_order_counts_job(orders, f"{out}/checkpoint", f"{out}/updates", every=every)),
    "dedup_user_orders": (["user_orders"], lambda orders, out, every: jobs.dedup_topic_job(orders, f"{out}/checkpoint", f"{out}/records", every=every)),
    "latest_profiles": (["profile_changes"], lambda changes, out, every: jobs.latest_profiles_job(changes, f"{out}/checkpoint", f"{out}/updates", every=every)),
    "running_product": (["factor_inputs"], lambda factors, out, every: jobs.running_product_job(factors, f"{out}/checkpoint", f"{out}/products", every=every)),
    "factor_quarantine": (["factor_inputs"], lambda factors, out, every: jobs.factor_quarantine_job(factors, f"{out}/checkpoint", f"{out}/rejected", every=every)),
    "payment_faults": (["payment_events"], lambda payments, out, every: folds.payment_faults_job(payments, f"{out}/checkpoint", f"{out}/faults", every=every)),
    "user_directory": (["member_changes", "person_changes"], lambda members, persons, out, every: directory.user_directory_job(
        members, persons, f"{out}/checkpoint", f"{out}/updates", every=every)),
    "order_payment_pairs": (["order_notes", "paid_notes"], lambda notes, paid, out, every: jobs.order_payment_pairs_job(
        notes, paid, f"{out}/checkpoint", f"{out}/pairs", every=every, lines_path=f"{out}/lines")),
    "order_descriptions": (["order_notes", "member_changes"], lambda notes, members, out, every: pipelines.order_descriptions_job(
        notes, members, f"{out}/checkpoint", f"{out}/descriptions", every=every, lines_path=f"{out}/lines")),
    "enrich_events": (["activity_events", "person_changes"], lambda events, persons, out, every: pipelines.enrich_events_job(
        events, persons, f"{out}/checkpoint", f"{out}/events", f"{out}/topic", every=every)),
}


def start_continuous(spark: SparkSession, name: str, base: str, out: str, every: str) -> StreamingQuery:
    """Start a job of :data:`CONTINUOUS` over the archives under ``base``; it keeps running."""
    topics, begin = CONTINUOUS[name]
    return begin(*(topic_stream(spark, base, t) for t in topics), out=out.rstrip("/"), every=every)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m keyflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, for example paid_orders")
    parser.add_argument("--base", help="folder holding <topic>.parquet archives")
    parser.add_argument("--out", help="new folder for the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--every", help='keep a streaming job running and look for new records that often, for example "10 seconds"')
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(n + (" (also with --every)" if n in CONTINUOUS else "") for n in job_names()))
        return 0
    if not (args.job and args.base and args.out):
        parser.error("job, --base and --out are required")
    fn = find_job(args.job)
    if args.every and args.job not in CONTINUOUS:
        parser.error(f"{args.job!r} can't be kept running; see --list")
    if fn is None:
        parser.error(f"unknown job {args.job!r}; see --list")
    builder = SparkSession.builder.appName(f"keyflow-{args.job}").config("spark.ui.enabled", "false")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    try:
        if args.every:
            start_continuous(spark, args.job, args.base, args.out, args.every).awaitTermination()
        else:
            fn(spark, args.base).write.mode("errorifexists").format(args.format).save(args.out)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
