"""Run one batch job and write its result.

    python -m flowkit trips.zone_trip_share /data/landing /data/out/zone_share [--format parquet]

The job is ``flowkit.plans.<module>.<function>`` taking ``(spark, tables_dir)``.
The result is written with the chosen format, replacing an earlier run's output.
"""

from __future__ import annotations

import argparse
import importlib

from flowkit.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m flowkit", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under flowkit.plans, e.g. trips.revenue_by_zone")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet for each landed table")
    parser.add_argument("out", help="output path")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    args = parser.parse_args(argv)

    module_name, func_name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"flowkit.plans.{module_name}"), func_name)
    spark = build_session(f"flowkit-{func_name}", master=args.master)
    writer = job(spark, args.tables_dir).write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.out)


if __name__ == "__main__":
    main()
