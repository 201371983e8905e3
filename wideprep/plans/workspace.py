"""Where jobs keep what they write: outputs, saved stages, stream state.

Everything goes under the folder the session names in ``spark.checkpoint.dir``
(shared storage on a cluster, so lost executors and restarted drivers find
it). Only a local session without the setting gets a temporary folder.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    When the setting is absent and the master is local (a test or a laptop,
    where every task shares one file system), a fresh temporary folder is
    made and registered as the checkpoint folder. On a cluster the setting is
    required, since a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        d = tempfile.mkdtemp(prefix="wideprep-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a folder (see :func:`shared_dir`)."""
    return shared_dir(spark)


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for this library's outputs."""
    return posixpath.join(shared_dir(spark), "wideprep", *parts)


def run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path under the shared folder, unique to this call."""
    return output_path(spark, "runs", uuid.uuid4().hex, *parts)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the session's shared folder and read again, so
    that later steps neither repeat its work nor depend on lost executors."""
    path = run_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str) -> DataFrame:
    """``df`` stored like :func:`stored`, with files of their own for each value of ``key``:
    later steps that ask for some of its values read no others."""
    path = run_path(df.sparkSession, "table")
    df.write.partitionBy(key).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def bucketed(df: DataFrame, key: str) -> Iterator[DataFrame]:
    """``df`` as a table in the warehouse with its rows dealt by ``key``, so that joins on
    ``key`` move only the other side. The table is dropped at the end of the block."""
    spark = df.sparkSession
    name = f"wideprep_{uuid.uuid4().hex}"
    try:
        df.write.format("parquet").bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).saveAsTable(name)
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))
