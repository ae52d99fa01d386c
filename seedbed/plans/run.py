"""Run one job from the command line and write its result as a table.

    python -m seedbed.plans.run reports.location_scorecard /data/nursery /data/out/location_scorecard

The job is `<module>.<function>` under `seedbed.plans`, a function of
`(spark, data_dir)`. The session comes from `SparkSession.builder`, so
`spark-submit` settings (master, checkpoint folder, ...) apply.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from seedbed.session import apply_job_conf
from seedbed.sources.sinks import write_table


def main(argv: list[str] | None = None) -> str:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> under seedbed.plans, e.g. reports.location_scorecard")
    parser.add_argument("data_dir", help="folder holding one table per <name>.parquet")
    parser.add_argument("out", help="where to write the result table")
    parser.add_argument("--partition-by", nargs="*", default=None)
    args = parser.parse_args(argv)
    module, _, func = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"seedbed.plans.{module}"), func)
    spark = apply_job_conf(SparkSession.builder.appName(f"seedbed {args.job}").getOrCreate())
    return write_table(job(spark, args.data_dir), args.out, args.partition_by)


if __name__ == "__main__":
    main()
