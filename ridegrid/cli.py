"""Command-line interface. Run ``python -m ridegrid`` or pass ``__main__.py`` to spark-submit."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ridegrid.catalog import Job, all_jobs
from ridegrid.plans.analysis import analyse_trip_files
from ridegrid.settings import TRIP_FILE_PATTERN, ZONE_COUNT
from ridegrid.sources.outputs import write_table
from ridegrid.sources.schemas import TABLE_SCHEMAS


def main(argv: Sequence[str] | None = None) -> None:
    jobs = all_jobs()
    args = _build_parser(list(jobs)).parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return

    spark = SparkSession.builder.appName("ridegrid").getOrCreate()
    if args.command == "analyse":
        places_df = spark.read.schema(TABLE_SCHEMAS["places"]).parquet(args.places)
        result_df = analyse_trip_files(
            spark, args.input_dir, places_df, args.output_dir, args.pattern, args.zones
        )
    else:
        result_df = run_job(spark, jobs[args.job], args.data_dir, args.output_dir)
    result_df.show()


def run_job(
    spark: SparkSession, job: Job, data_dir: str, output_dir: str | None
) -> DataFrame:
    """Run a job. Unless it writes its own output, save it as Parquet in ``output_dir``, if set."""
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, data_dir, output_dir)
    df = job(spark, data_dir)
    return df if output_dir is None else write_table(df, f"{output_dir}/{job.__name__}")


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ridegrid", description="Taxi trip analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")

    analyse = commands.add_parser(
        "analyse", help="turn a folder of trip CSV files into reports"
    )
    analyse.add_argument("--input-dir", required=True, help="folder of trip CSV files")
    analyse.add_argument(
        "--places", required=True, help="Parquet table that names the zones"
    )
    analyse.add_argument(
        "--output-dir", required=True, help="folder for the eleven reports"
    )
    analyse.add_argument(
        "--pattern", default=TRIP_FILE_PATTERN, help="names of the files to read"
    )
    analyse.add_argument(
        "--zones", type=int, default=ZONE_COUNT, help="zones per trip end"
    )

    run = commands.add_parser("run", help="run one job on a dataset folder")
    run.add_argument(
        "job", choices=job_names, metavar="JOB", help="a name from the list command"
    )
    run.add_argument(
        "--data-dir", required=True, help="folder that holds the input tables"
    )
    run.add_argument(
        "--output-dir", help="folder in which the job gets a folder of its own"
    )
    return parser
