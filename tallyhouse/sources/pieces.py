"""Repartition rows by date, splitting large partitions to keep task size bounded."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from math import ceil

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, xxhash64

SPLIT_COLUMN = "_piece"

# Partitions with more fields (rows times columns) are split. A task gets two splits on average.
FIELDS_PER_PIECE = 3_000_000

# Maximum rows per compressed block, so that splits are roughly equal in size.
ROWS_PER_BUNDLE = 20_000

# How much input a Python worker buffers at a time.
CHUNK_BYTES = 64 * 1024 * 1024

PartitionSizes = Mapping[date | int | None, int]


def repartition_into_splits(
    df: DataFrame,
    partition_col: str,
    row_counts: PartitionSizes,
    hash_cols: Sequence[str] = (),
) -> DataFrame:
    """Repartition `df` by `partition_col` and a new salt column, `SPLIT_COLUMN`.

    Within a partition, rows with equal `hash_cols` (all columns by default) share a split.
    `row_counts` gives the rows per partition. It only affects task sizing, never the result.
    """
    return _distribute_rows(
        df, partition_col, row_counts, hash_cols or df.columns, _rows_per_split(df)
    )


def repartition_into_compressed_splits(
    df: DataFrame,
    date_col: str,
    row_counts: PartitionSizes,
    sort_cols: Sequence[str] = (),
) -> DataFrame:
    """Like `repartition_into_splits`, but only for writes: equal rows may not be colocated.

    Rows are shuffled as compressed Parquet blocks, which are much smaller than Spark's row format.
    Each buffered chunk is sorted by date and `sort_cols` to keep matching rows adjacent. Input
    that fits in one split skips compression, as it is not worth starting Python workers.
    """
    if sum(row_counts.values()) <= _rows_per_split(df):
        return repartition_into_splits(df, date_col, row_counts).drop(SPLIT_COLUMN)
    max_buffer_bytes = CHUNK_BYTES
    max_block_rows = ROWS_PER_BUNDLE
    sort_keys = [(column, "ascending") for column in (date_col, *sort_cols)]
    timestamp_cols = [
        column for column, dtype in df.dtypes if dtype.startswith("timestamp")
    ]
    options = {
        "compression": "zstd",
        "write_statistics": False,
        "use_dictionary": [
            column for column in df.columns if column not in timestamp_cols
        ],
        "column_encoding": dict.fromkeys(timestamp_cols, "BYTE_STREAM_SPLIT"),
    }

    # These are nested so that they are pickled by value, and executors need not import the package.
    def compress_chunk(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(buffer).combine_chunks().sort_by(sort_keys)
        offsets, blocks, end = [], [], 0
        for count in table[date_col].value_counts().field("counts").to_pylist():
            end += count
            for start in range(end - count, end, max_block_rows):
                stream = pa.BufferOutputStream()
                table_slice = table.slice(start, min(max_block_rows, end - start))
                pq.write_table(table_slice, stream, **options)
                offsets.append(start)
                blocks.append(stream.getvalue().to_pybytes())
        dates = table[date_col].take(offsets).combine_chunks()
        return pa.record_batch(
            [dates, pa.array(blocks, pa.binary())], [date_col, "content"]
        )

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in filter(len, batches):
            buffer.append(batch)
            buffer_bytes += batch.nbytes
            if buffer_bytes >= max_buffer_bytes:
                yield compress_chunk(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield compress_chunk(buffer)

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["content"]:
                parquet_file = pq.ParquetFile(pa.BufferReader(block.as_py()))
                yield from parquet_file.iter_batches(use_threads=False)

    compressed_df = df.mapInArrow(
        compress_batches, f"`{date_col}` date, content binary"
    )
    shuffled_df = _distribute_rows(
        compressed_df, date_col, row_counts, ["content"], _rows_per_split(df)
    )
    return shuffled_df.mapInArrow(decompress_batches, df.schema)


def _rows_per_split(df: DataFrame) -> int:
    return ceil(FIELDS_PER_PIECE / len(df.columns))


def _distribute_rows(
    df: DataFrame,
    partition_col: str,
    row_counts: PartitionSizes,
    hash_cols: Sequence[str],
    rows_per_split: int,
) -> DataFrame:
    spark = df.sparkSession
    if split_counts := [
        (value, ceil(count / rows_per_split))
        for value, count in row_counts.items()
        if count > rows_per_split
    ]:
        schema = f"_large_day {dict(df.dtypes)[partition_col]}, _pieces int"
        split_counts_df = broadcast(spark.createDataFrame(split_counts, schema))
        salt = pmod(xxhash64(*hash_cols), coalesce("_pieces", lit(1)))
        joined_df = df.join(
            split_counts_df, col(partition_col).eqNullSafe(col("_large_day")), "left"
        )
        df = joined_df.select(*df.columns, salt.alias(SPLIT_COLUMN))
        keys = [partition_col, SPLIT_COLUMN]
    else:
        df = df.withColumn(SPLIT_COLUMN, lit(0))
        keys = [partition_col]
    num_tasks = ceil(sum(row_counts.values()) / (2 * rows_per_split))
    usable_cores = min(spark.sparkContext.defaultParallelism, len(row_counts))
    return df.repartition(max(num_tasks, usable_cores, 1), *keys)
