"""File streams over landing folders, a helper that runs a query until the files
present at start are processed, and folders for what its batches stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from farebox.session import Workspace
from farebox.sinks.writers import path_exists

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(
    spark: SparkSession, landing_dir: str, schema: StructType, files_per_batch: int = 1
) -> DataFrame:
    """New Parquet files of ``landing_dir`` with a declared schema.

    Files are taken oldest first, ``files_per_batch`` per micro-batch; a
    ``source_file=<name>`` folder level is read back as the ``source_file``
    column.
    """
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != STATE_STORE:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("basePath", landing_dir)
        .parquet(landing_dir)
    )


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, state_partitions: int | None = None) -> None:
    """Process everything available now (in several micro-batches), then stop.

    Restarting with the same checkpoint continues after the last committed
    batch, so a stopped or failed run neither reloads nor skips a file.
    ``state_partitions`` fixes the number of state-store partitions of a
    stateful query on its first run (later runs keep the checkpoint's).
    """
    spark = writer._df.sparkSession if hasattr(writer, "_df") else SparkSession.getActiveSession()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    if state_partitions is not None:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class BatchFolders:
    """Names for what a stream's batches stage in a workspace.

    The names carry the checkpoint's own id: a new checkpoint counts its batches
    from 0 again, and must not find the copies of another.  What this run staged
    for a batch is deleted once the next one begins, as the first is then
    committed and never repeated.
    """

    def __init__(self, ws: Workspace, checkpoint: str):
        self.ws, self.checkpoint = ws, checkpoint
        self.made: list[str] = []
        self.batch = ""

    def begin(self, batch_id: int) -> None:
        for path in self.made:
            folder = self.ws.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.ws.spark._jsc.hadoopConfiguration()).delete(folder, True)
        self.made = []
        stream = self.ws.spark.read.json(f"{self.checkpoint}/metadata").first()["id"]
        self.batch = f"{stream}_{batch_id}"

    def name(self, table: str) -> str:
        """A table name for this batch; one that an earlier run left is kept."""
        name = f"{table}__{self.batch}"
        if not path_exists(self.ws.spark, self.ws.path(name)):
            self.made.append(self.ws.path(name))
        return name
