"""Restore text files from an archive table with one row per line."""

from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.operators.joins import lookup_join
from ridegrid.sources.storage import Storage
from ridegrid.sources.trip_files import list_files
from ridegrid.workspace import run_concurrently

LINES_PER_PART = 10_000

_PARTITION_PREFIX = "file_name="


def restore_files(
    lines: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Rebuild the original files in ``folder`` from rows of ``(file_name, line_no, line_text)``.

    Lines are sorted and concatenated into chunks in parallel, so the task that writes a file only
    appends prebuilt chunks, regardless of file size. Each file is written to a hidden staging
    directory and then renamed into place, so readers never see a partial file. Lines of files that
    already exist are filtered out during the scan.
    """
    spark = lines.sparkSession
    storage = Storage(spark, folder)
    if storage.exists(folder):
        lines = lookup_join(
            lines, list_files(spark, folder, "*"), ["file_name"], "left_anti"
        )
    sorted_lines_expr = "sort_array(collect_list(struct(line_no, line_text))).line_text"
    writer = (
        lines.groupBy("file_name", F.expr(f"line_no DIV {lines_per_part} AS part"))
        .agg(F.concat_ws("\n", F.expr(sorted_lines_expr)).alias("text"))
        .repartition("file_name")
        .sortWithinPartitions("file_name", "part")
        .select("file_name", "text")
        .write.partitionBy("file_name")
        .options(compression="none", maxRecordsPerFile=0)
    )
    with storage.staging_folder(folder) as staging_dir:
        writer.mode("append").text(staging_dir)
        partition_dirs = {
            unquote(name.removeprefix(_PARTITION_PREFIX)): f"{staging_dir}/{name}"
            for name in storage.names_in(staging_dir)
            if name.startswith(_PARTITION_PREFIX)
        }
        run_concurrently(
            spark,
            [
                partial(_place, storage, *entry, folder)
                for entry in partition_dirs.items()
            ],
        )


def _place(storage: Storage, file_name: str, written_to: str, folder: str) -> None:
    if "/" in file_name or file_name in (".", ".."):
        raise ValueError(f"not a plain file name: {file_name!r}")
    (part_file,) = storage.names_in(written_to)
    if not storage.exists(f"{folder}/{file_name}"):
        storage.move(f"{written_to}/{part_file}", f"{folder}/{file_name}")
