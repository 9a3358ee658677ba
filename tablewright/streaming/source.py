"""Read a Parquet table as a streaming file source."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablewright.model import Table
from tablewright.sources.schema import conform_to_schema

# Process a backlog in batches of this size to limit the work lost on failure.
MAX_BATCH_BYTES = 256 * 2**30


def read_stream(
    spark: SparkSession, path: str, table: Table, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read the Parquet file or directory at ``path`` as a stream with the table's declared schema.

    As with ``load_table``, a missing column or a value that does not fit its type is an error.
    """
    try:
        source_schema = spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        source_schema = table.schema
    parent_dir, separator, basename = path.rstrip("/").rpartition("/")
    stream = (
        spark.readStream.schema(source_schema).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        # By default Spark ignores a file that is a week older than the newest one it has seen.
        .option("maxFileAge", "36500d")
        # The streaming file source accepts a single file only as a glob pattern.
        .parquet(f"{parent_dir}{separator}{{{basename}}}")
    )
    return conform_to_schema(stream, table)


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate ``stream`` on ``id_column`` to remove redelivered rows.

    Spark's streaming deduplication shuffles all duplicates of an id to a single task. To limit
    skew, each Arrow batch is first deduplicated locally, which needs no state and no shuffle.
    The id column must not have a nested type.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[id_column]), batch[id_column]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )
