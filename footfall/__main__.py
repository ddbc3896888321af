"""Run one job and write its result: python -m footfall <module.job> <tables_folder> <output_path>.

Example: python -m footfall web.session_facts hdfs:///data/tables hdfs:///out/session_facts
"""

from __future__ import annotations

import argparse
import importlib

from footfall.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="footfall", description="Run a footfall job and write its result.")
    parser.add_argument("job", help="module.function under footfall.plans, e.g. live.live_session_metrics")
    parser.add_argument("tables", help="folder holding the input Parquet tables")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args()
    module, func = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"footfall.plans.{module}"), func)
    spark = build_session(f"footfall {args.job}", master=args.master)
    job(spark, args.tables).write.mode("errorifexists").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
