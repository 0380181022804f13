"""Run any job of the package by name over a data folder.

    python -m reviewlens.plans.cli reply_strategy_ratings --data /data/reviews --show 20
    spark-submit --py-files reviewlens.zip reviewlens/plans/cli.py \\
        category_trend --data hdfs:///data/reviews --output hdfs:///results/trend

A job name is the name of a ``<name>_job(spark, data_dir)`` function in one of
the plan modules. With ``--output`` the result is saved as Parquet in a new
folder; otherwise ``--show`` rows are printed. Streaming jobs take ``--root``,
a folder that keeps their checkpoint and tables between scheduled runs. ``--select``
passes a selection to jobs that take one; repeat it for several values::

    python -m reviewlens.plans.cli category_trend --data /data/reviews \\
        --select categories=Cafe --select categories=Bakery
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reviewlens.plans import (
    categories,
    ingest,
    insights,
    patterns,
    preparation,
    profiles,
    reply_strategy,
    report,
    streams,
    submit,
)
from reviewlens.sources.sinks import write_parquet

JOB_MODULES = (
    reply_strategy,
    categories,
    preparation,
    ingest,
    profiles,
    insights,
    patterns,
    streams,
    submit,
    report,
)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job function of the plan modules, by job name."""
    jobs = {}
    for module in JOB_MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and not attr.startswith("_"):
                jobs[attr.removesuffix("_job")] = getattr(module, attr)
    return jobs


def selections(job: Callable[..., DataFrame], given: Sequence[str]) -> dict[str, str | list[str]]:
    """``name=value`` texts as arguments of a job; a name given twice makes a list."""
    values = defaultdict(list)
    for text in given:
        name, _, value = text.partition("=")
        values[name].append(value)
    known = list(inspect.signature(job).parameters)[2:]
    unknown = sorted(set(values) - set(known))
    if unknown:
        raise ValueError(f"cannot select by {', '.join(unknown)}; known: {', '.join(known) or 'nothing'}")
    several = {"states", "categories"}
    return {n: v if n in several or len(v) > 1 else v[0] for n, v in values.items()}


def main(argv: Sequence[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="reviewlens.plans.cli")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument("--output", help="new folder for the result as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--root", help="streaming jobs: checkpoint folder to resume from")
    parser.add_argument("--select", action="append", default=[], metavar="NAME=VALUE")
    ns = parser.parse_args(argv)
    if ns.root and not ns.job.startswith("stream_"):
        parser.error("--root applies to streaming jobs only")
    try:
        options = selections(jobs[ns.job], ns.select)
    except ValueError as err:
        parser.error(str(err))
    if ns.root:
        options["root"] = ns.root
    spark = SparkSession.builder.appName(f"reviewlens {ns.job}").getOrCreate()
    result = jobs[ns.job](spark, ns.data, **options)
    if ns.output:
        write_parquet(result, ns.output)
    else:
        result.show(ns.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
