"""Scan raw element files into the line table, keeping line order.

A text file can be split across many tasks. Each split keeps its lines in
order, so a line's position is its rank inside its split plus the number of
lines in earlier splits of the same file. The split sizes form a small table
(one row per split), so no task ever has to see a whole file. The scan is
written once: Spark may split the same files differently each time it reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skysieve import stages
from skysieve.session import new_run_dir


def scan_lines(spark: SparkSession, paths: str | list[str], folder_column: str | None = None) -> DataFrame:
    """Read text files into ``(line_id, source_file, line_no, value, landed_ts)``.

    Blank lines are kept, because framing of element records is positional.
    ``landed_ts`` is the file's modification time and ``line_id`` is unique
    across the scan. Line endings are removed by the text reader; stray
    carriage returns inside a line are left for stripping. ``source_file`` is
    the file's path or, with ``folder_column``, the value of the folder
    ``<folder_column>=<value>`` that holds the file alone. A missing path is an error.
    """
    reader, name = spark.read, F.col("_metadata.file_path")
    if folder_column:
        reader, name = reader.schema(f"value string, `{folder_column}` string"), F.col(folder_column)
    scan = (reader.text(paths)
           .select("value",
                   name.alias("source_file"),
                   F.col("_metadata.file_block_start").alias("block_start"),
                   F.col("_metadata.file_modification_time").alias("landed_ts"),
                   F.monotonically_increasing_id().alias("scan_pos")))
    raw = stages.written(scan, f"{new_run_dir(spark, 'scanned_lines')}/lines")
    in_split = Window.partitionBy("source_file", "block_start").orderBy("scan_pos")
    positioned = raw.withColumn("pos_in_split", F.row_number().over(in_split) - 1)
    split_sizes = raw.groupBy("source_file", "block_start").agg(F.count(F.lit(1)).alias("n"))
    earlier = (Window.partitionBy("source_file").orderBy("block_start")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = split_sizes.select(
        "source_file", "block_start",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    lines = (positioned.join(offsets, ["source_file", "block_start"])
             .select(F.col("source_file"),
                     (F.col("offset") + F.col("pos_in_split")).cast("bigint").alias("line_no"),
                     F.col("value"), F.col("landed_ts")))
    return lines.select(F.xxhash64("source_file", "line_no").alias("line_id"),
                        "source_file", "line_no", "value", "landed_ts")
