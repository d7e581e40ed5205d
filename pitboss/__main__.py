"""Run one floor job from the command line.

    python -m pitboss floor_report_daily /data/floor --show 20
    python -m pitboss floor_report_recent /data/floor --as-of 2019-09-27 --output /data/out/recent

With ``--output`` the result is written as Parquet (replacing that folder);
otherwise the first rows are printed.  On a cluster, submit this module with
``spark-submit``; the session it gets is the cluster's.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from pitboss import jobs
from pitboss.session import apply_report_conf


def _job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"])


def _moment(text: str) -> dt.datetime:
    """A time given in ISO format, in UTC unless it names an offset."""
    moment = dt.datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)


#: Parameters of jobs that can be given as options.
PARAMETERS = {
    "as_of": (dt.date.fromisoformat, "report date, or the day of the one-day report"),
    "days": (int, "days to look back"),
    "year": (int, "year of the one-month report"),
    "month": (int, "month of the one-month report"),
    "min_year": (int, "first year of the pooled report"),
    "cutoff": (_moment, "load time from which rows are late"),
    "t1": (_moment, "load time up to which the report was published"),
    "t2": (_moment, "load time up to which recent days are restated"),
    "location": (str, "folder of the stored report"),
    "table": (str, "table to replace"),
    "schema": (str, "catalog schema that holds the inputs"),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pitboss", description="Run a floor report job.")
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("folder", nargs="?", help="folder holding the eight feeds as Parquet; not needed for feeds in a catalog")
    for name, (kind, meaning) in PARAMETERS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", type=kind, help=meaning)
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    job = getattr(jobs, args.job)
    given = {name: getattr(args, name) for name in PARAMETERS if getattr(args, name) is not None}
    accepted = inspect.signature(job).parameters.keys()
    if "as_of" in given and "day" in accepted:
        given["day"] = given.pop("as_of")
    for name in given.keys() - accepted:
        parser.error(f"{args.job} takes no --{name.replace('_', '-')}")
    spark = apply_report_conf(SparkSession.builder.appName(f"pitboss-{args.job}").getOrCreate())
    result = job(spark, args.folder, **given)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
