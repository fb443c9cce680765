"""Command line: run a whole chart job on a data folder.

    python -m hitparade word-list /data/charts
    spark-submit --py-files hitparade.zip hitparade/__main__.py report /data/charts --out /reports/charts

The session comes from the launcher (``spark-submit`` settings or the local
defaults); ``spark.checkpoint.dir`` must name a shared folder unless every
output folder is given.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from hitparade.plans import batch

JOBS = {
    "report": batch.chart_report_from_lines,
    "text-report": batch.chart_report_from_text_files,
    "word-list": batch.word_list_from_lines,
    "entries-report": batch.chart_report,
    "current-chart": batch.latest_chart_positions,
    "parse": batch.parse_chart_lines,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hitparade", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS), help="the whole job to run")
    parser.add_argument("data_dir", help="folder holding chart_lines.parquet and chart_entries.parquet, or text files for text-report")
    parser.add_argument("--out", default=None, help="output folder (default: a new one under spark.checkpoint.dir)")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"hitparade-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir, out_dir=args.out)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
