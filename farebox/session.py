"""Session settings and the shared work folder jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: wall-clock times compare in UTC, casts and
# arithmetic fail loudly (ANSI), and adaptive execution re-plans shuffles at
# run time (partition coalescing, skew-join splitting).
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs assume; safe to call repeatedly."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be storage every executor reaches (HDFS, object
    store).  Only a local-mode session without the setting gets a fresh
    temporary folder, so that tests and notebooks work out of the box.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for job output"
            )
        root = tempfile.mkdtemp(prefix="farebox-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    return root.rstrip("/")


class Workspace:
    """A fresh run folder under the shared root, holding one job run's tables.

    Each run gets its own folder, so reruns and concurrent runs never read or
    overwrite each other's half-written files.  ``save`` writes a table and
    returns it read back, which also cuts the lineage of long pipelines.
    """

    def __init__(self, spark: SparkSession, label: str, root: str | None = None):
        self.spark = spark
        base = root.rstrip("/") if root else shared_root(spark) + "/farebox"
        self.root = f"{base}/{label}-{uuid.uuid4().hex[:12]}"

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "Workspace":
        """A workspace at a fixed folder: saving a table there again replaces it."""
        ws = cls.__new__(cls)
        ws.spark = spark
        ws.root = folder.rstrip("/")
        return ws

    @classmethod
    def for_job(cls, spark: SparkSession, label: str, target_dir: str | None) -> "Workspace":
        """The given stable folder, or a fresh run folder when none is given."""
        return cls.at(spark, target_dir) if target_dir else cls(spark, label)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(
        self,
        df: DataFrame,
        name: str,
        *,
        partition_by: list[str] | tuple[str, ...] = (),
        mode: str = "overwrite",
        register: bool = False,
    ) -> DataFrame:
        """Write ``df`` as Parquet under the run folder and return it read back;
        ``register`` also names it as a temporary view for SQL."""
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        back = self.load(name, df.schema)
        if register:
            back.createOrReplaceTempView(name)
        return back

    def load(self, name: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        back = reader.parquet(self.path(name))
        if schema is not None:
            back = back.select(*schema.fieldNames())
        return back
