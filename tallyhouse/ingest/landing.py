"""Read CSV files from a landing folder as numbered lines with the `feed_lines` schema.

A file's feed comes from its name, as in `events.csv` or `2024-10-24/events_b.csv`, or from a parent
folder, as in `events/2024-10-24/part-0.csv`. Its delivery date is the first date in its path
relative to the landing folder, falling back to its modification date in UTC.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count,
    date_from_unix_date,
    floor,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    substring_index,
)
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.ingest.csv_format import DATE_PATTERN, FORMATS, CsvFormat
from tallyhouse.sources.feeds import FEED_LINES
from tallyhouse.sources.files import Location, list_files, escape_glob_paths
from tallyhouse.sources.scratch import Scratch

# Longer files are exported in chunks, so that no single task has to write a huge file.
LINES_PER_PIECE = 1_000_000


def scan_files(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """List the files in `folder` as a batch or streaming DataFrame, without opening them.

    `file_name` is the path relative to the folder. `name` is its suffix starting at the last path
    component named after a feed. `feed` is null if no component matches.
    """
    file_name = substring_index("uri", Location(spark, folder).uri_path() + "/", -1)
    feed_pattern = "|".join(csv_format.name for csv_format in FORMATS)
    name_pattern = f"^(?:.*/)?(({feed_pattern}).*)"
    path_date = regexp_extract(file_name, f"({DATE_PATTERN})", 1).try_cast("date")
    modified_date = date_from_unix_date(floor(col("modified") / 86_400_000).cast("int"))
    return list_files(reader, folder).withColumns(
        {
            "file_name": file_name,
            "name": regexp_extract(file_name, name_pattern, 1),
            "feed": nullif(regexp_extract(file_name, name_pattern, 2), lit("")),
            "file_date": coalesce(path_date, modified_date),
        }
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all files in `folder` for inspection. Use `FileIngestor` to load them."""
    return read_scanned_lines(
        scan_files(spark, spark.read, folder), Scratch(spark, "lines")
    )


def read_scanned_lines(files: DataFrame, scratch: Scratch) -> DataFrame:
    """Read the lines of the given files, as listed by `scan_files`."""
    paths = escape_glob_paths(path for (path,) in files.select("path").collect())
    text = files.sparkSession.read.text(paths, lineSep="\n").select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line_text"),
    )
    lines = _add_line_numbers(text, scratch).join(broadcast(files), "uri")
    return lines.withColumn("line_id", lit(None).cast("long")).select(
        *FEED_LINES.columns
    )


def _add_line_numbers(text: DataFrame, scratch: Scratch) -> DataFrame:
    """Add 1-based line numbers within each file, without shuffling a whole file to one task.

    Large files are read in blocks, and lines within a block get consecutive positions, so only the
    block sizes need a cumulative sum. The positions are materialized first because the aggregation
    and the join must see the same values.
    """
    lines = scratch.store(text.withColumn("position", monotonically_increasing_id()))
    block_sizes = lines.groupBy("uri", "block").agg(
        count("*").alias("lines"), F.max("position").alias("last_position")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("uri").orderBy("block"))
    offsets = block_sizes.withColumn("shift", last_line_no - col("last_position"))
    line_no = (col("position") + col("shift")).cast("int")
    return lines.join(broadcast(offsets), ["uri", "block"]).withColumn(
        "line_no", line_no
    )


def export_files(
    lines: DataFrame, csv_format: CsvFormat, folder: str, under: Sequence[str] = ()
) -> None:
    """Export a format's archived `lines` as files, partitioned by delivery date.

    Every file starts with the format's header; the other lines are written unchanged. `under`
    lists additional partition columns that precede the date.
    """
    partition_columns = [*under, "file_date", "file_name", "piece"]
    body = (
        lines.filter((col("feed") == csv_format.name) & (col("line_no") != 1))
        .withColumn("piece", floor(col("line_no") / LINES_PER_PIECE))
        .select(*partition_columns, "line_no", "line_text")
    )
    headers = (
        body.select(*partition_columns)
        .distinct()
        .withColumn("line_text", lit(csv_format.header))
    )
    (
        body.unionByName(headers, allowMissingColumns=True)
        .repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns, asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy(*partition_columns)
        .text(folder)
    )
