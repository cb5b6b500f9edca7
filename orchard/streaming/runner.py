"""Running a stream to completion into per-batch folders, and reading its final result.

Every micro-batch is written to ``<output>/batch=<id>``, replacing an earlier
attempt of the same batch, so a batch replayed after a failure or restart is
written exactly once. Update-mode results are resolved by keeping, per key,
the row of the latest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException


#: A backlog of files is worked off in at most so many micro-batches.
MOST_BATCHES = 6


def files_per_batch(spark: SparkSession, source_dir: str) -> int:
    """Files that each micro-batch takes, so that the folder's files make at most ``MOST_BATCHES`` batches.

    A batch opens and saves the state of every task however few rows it brings, so its size has to follow the backlog.
    """
    return max(1, -(-len(spark.read.text(source_dir).inputFiles()) // MOST_BATCHES))


#: Source bytes for which a stream's state gets one more task.
BYTES_PER_STATE_TASK = 64 << 20


def state_settings(spark: SparkSession, source_dir: str) -> dict[str, str]:
    """Session settings for the state of a stream over ``source_dir``.

    Every batch opens and saves a store for each task, however few rows that holds, so the tasks follow the size of the
    source and the cores at hand. The stores lie on local disk and save only their changes, so they may outgrow the memory.
    """
    size = spark.read.format("binaryFile").load(source_dir).agg(F.sum("length")).first()[0] or 0
    store = "spark.sql.streaming.stateStore"
    return {"spark.sql.shuffle.partitions": str(max(spark.sparkContext.defaultParallelism, -(-size // BYTES_PER_STATE_TASK))),
            f"{store}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
            f"{store}.rocksdb.changelogCheckpointing.enabled": "true"}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Settings that hold for what is started within the block; the session then gets its own back."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def batch_path(output_dir: str, batch_id: int) -> str:
    return f"{output_dir}/batch={batch_id}"


def run_available(stream: DataFrame, output_dir: str, checkpoint_dir: str, mode: str = "append",
                  transform: Callable[[DataFrame, int], DataFrame | None] | None = None,
                  files_trigger: bool = True, source_dir: str | None = None) -> StreamingQuery:
    """Process everything available now (in as many micro-batches as the source allows) and stop.

    ``transform`` may turn each micro-batch into the rows to write (or write
    them itself and return None). Progress lives in ``checkpoint_dir``: a
    later run with the same checkpoint continues after the last committed batch.
    With ``source_dir``, the state is laid out for the size of that folder (fixed by the checkpoint's first run).
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out = batch if transform is None else transform(batch, batch_id)
        if out is not None:
            out.write.mode("overwrite").parquet(batch_path(output_dir, batch_id))

    writer = (stream.writeStream.outputMode(mode).foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if files_trigger else writer.trigger(once=True)
    spark = stream.sparkSession
    with session_settings(spark, state_settings(spark, source_dir) if source_dir else {}):
        query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return query


def landed(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    """All rows written by :func:`run_available`, with their ``batch`` number."""
    try:
        return spark.read.parquet(output_dir)
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, batch int")


def latest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For update-mode output: each key's row from the latest batch that wrote it."""
    values = [c for c in rows.columns if c not in keys and c != "batch"]
    latest = rows.groupBy(*keys).agg(F.max(F.struct("batch", *values)).alias("_l"))
    return latest.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in values])
