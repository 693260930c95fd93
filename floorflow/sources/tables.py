"""Reading the input tables and locating shared working storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from floorflow.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Full scan of one input table with its declared schema.

    Catalyst prunes columns and pushes filters into the Parquet scan, so callers
    select what they need after this call.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Streaming progress, stores written by jobs and lineage cuts live here; a
    machine-local temporary folder would not survive the loss of an executor.
    """
    base = None
    try:
        base = spark.sparkContext.getCheckpointDir()
    except Exception:
        base = None
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A path for new files under the shared checkpoint folder, removed when the application ends.

    The path itself doesn't exist yet; the folder above it is made here and is this
    run's own.
    """
    jvm = spark.sparkContext._jvm
    parent = jvm.org.apache.hadoop.fs.Path(f"{shared_dir(spark)}/floorflow-{purpose}-{uuid.uuid4().hex[:12]}")
    files = parent.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(parent)
    files.deleteOnExit(parent)
    return f"{parent.toString()}/{purpose}"


def work_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a Parquet table of this run and read it back.

    Cuts the lineage as a checkpoint does, but compressed and by column, for wide rows
    of which later steps read some columns.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and drop its lineage."""
    return df.checkpoint(eager=True)


@contextmanager
def session_option(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a session option another value for the queries that run inside the block."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def short_lived_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete a query's shuffle files when it ends, for steps that store their results one by one.

    Otherwise they stay until the driver collects garbage, and many steps fill the disks.
    """
    return session_option(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
