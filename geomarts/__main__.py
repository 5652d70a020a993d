"""Run one named job over a landing folder and write its result as Parquet.

    python -m geomarts --list
    python -m geomarts user_geo_mart /data/landing /data/out/user_geo_mart [--master local[8]]

Written intermediates go below the session's ``spark.checkpoint.dir``
(pass it with ``--conf spark.checkpoint.dir=...``).
"""

from __future__ import annotations

import argparse
import inspect

from geomarts.plans import jobs
from geomarts.session import build_session


def job_names() -> list[str]:
    return sorted(
        n
        for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and not n.startswith("_") and n != "run_stamp"
    )


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="python -m geomarts", description=__doc__.split("\n")[0])
    p.add_argument("job", nargs="?", help="job name (see --list)")
    p.add_argument("folder", nargs="?", help="landing folder with the delivered tables")
    p.add_argument("output", nargs="?", help="where to write the result (Parquet, replaced)")
    p.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    p.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    p.add_argument("--list", action="store_true", help="list the jobs and exit")
    a = p.parse_args(argv)
    if a.list:
        print("\n".join(job_names()))
        return
    if not (a.job and a.folder and a.output):
        p.error("job, folder and output are required")
    if a.job not in job_names():
        p.error(f"unknown job {a.job!r}; see --list")
    conf = dict(kv.split("=", 1) for kv in a.conf)
    spark = build_session(a.master, app_name=f"geomarts-{a.job}", **conf)
    getattr(jobs, a.job)(spark, a.folder).write.mode("overwrite").parquet(a.output)
    spark.stop()


if __name__ == "__main__":
    main()
