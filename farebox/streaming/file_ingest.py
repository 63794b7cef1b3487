"""Load each newly arrived monthly file exactly once into a fingerprinted
target, by insert-only merge per micro-batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from farebox.plans.loads import MergeTarget, stamp
from farebox.streaming.sources import file_stream, run_until_caught_up


def ingest_new_files(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    target: MergeTarget,
    key: Sequence[str],
    checkpoint: str,
    files_per_batch: int = 1,
) -> None:
    """Merge every file landed since the last run into ``target``.

    Files are taken in arrival order, up to ``files_per_batch`` per
    micro-batch.  Rows are stamped with their fingerprint and file name; within
    a batch the earliest file holding a fingerprint keeps its rows, and rows
    whose fingerprint the target already has are left out, so the result equals
    loading the files one at a time.  A batch that is replayed after a crash
    replaces what its first attempt wrote.
    """
    stream = file_stream(spark, landing_dir, schema, files_per_batch)

    def merge_batch(batch, batch_id):
        # The checkpoint's own id: a new checkpoint counts its batches from 0 again.
        stream_id = spark.read.schema("id string").json(f"{checkpoint}/metadata").first()["id"]
        target.merge(stamp(batch, list(key)), stage=False, load_id=f"{stream_id}-{batch_id}", source="filename")

    run_until_caught_up(stream.writeStream.foreachBatch(merge_batch), checkpoint)
