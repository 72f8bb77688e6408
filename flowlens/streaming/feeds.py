"""Read input tables as streams and run streaming queries."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from flowlens.session import set_defaults
from flowlens.sources.filesystem import exists, is_file, list_names
from flowlens.sources.schemas import TableSpec

_CHECKPOINT_FOLDER = "checkpoint"
# Cap the micro-batch size so that little work is lost if a query stops while processing a backlog.
_MAX_BATCH_BYTES = 256 * 2**30

# Keep state on disk in RocksDB, checkpoint only the changelog, and disable row counting to save a read per write.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_table_stream(
    spark: SparkSession, data_dir: str, table: TableSpec
) -> DataFrame:
    """Read ``table`` as a stream with its declared schema, picking up new files in its folder."""
    name = f"{table.name}.parquet"
    path = f"{data_dir}/{name}"
    if not exists(spark, path):
        raise FileNotFoundError(f"Missing input: no {name} in {data_dir}")
    if is_file(spark, path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        path = f"{data_dir}/{{{name}}}"
    return (
        spark.readStream.schema(table.ddl)
        .option("maxBytesPerTrigger", _MAX_BATCH_BYTES)
        .parquet(path)
    )


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None = None
) -> None:
    """Run a streaming query over the files available at startup, resuming from the checkpoint in ``folder``.

    Set ``every`` to a trigger interval, such as ``"5 minutes"``, to keep polling for new files instead.
    """
    entries = list_names(spark, folder)
    if entries and _CHECKPOINT_FOLDER not in entries:
        # Batch ids would restart at 0, and the output tables would skip new batches as replays.
        raise FileNotFoundError(
            f"{folder} holds results but has lost its checkpoint; start over in a new folder"
        )
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _use_state_store_settings(spark):
        query = triggered_writer.option(
            "checkpointLocation", f"{folder}/{_CHECKPOINT_FOLDER}"
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies them when it starts."""
    applied_keys = set_defaults(spark, _STATE_STORE_SETTINGS)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
