"""Session settings and scratch locations.

Jobs never build their own session; the caller owns it.  ``tune`` applies the
SQL settings the jobs rely on (adaptive execution, skew handling, zoneless
time) and ``scratch_dir`` hands out a fresh folder below the cluster's shared
checkpoint directory for tables a job writes and reads back.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

SQL_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings every job expects; leaves other settings alone."""
    for key, value in SQL_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system, and the setting is needed.
    A local session without it gets a folder under the system temp directory,
    chosen once and recorded in the session, so later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all machines of the cluster share")
        import tempfile

        root = tempfile.mkdtemp(prefix="fxstrength-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    return os.path.join(root, "fxstrength", f"{name}-{uuid.uuid4().hex[:12]}")


def state_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The folder under the checkpoint root where a job keeps its state for one folder of tables."""
    own = hashlib.sha256(tables_dir.encode()).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "fxstrength", "state", f"{name}-{own}")


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise a small intermediate that later steps read several times.

    The rows are written as a Parquet table in a new folder under the shared
    checkpoint directory and read back: the result survives the loss of an
    executor, and plans built on it stay small instead of repeating the whole
    upstream job in every branch.  Reading the table back gives a fresh
    relation, so it can be joined with tables derived from itself.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the cluster uses."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


# Reference tables (instruments, presets, minute grids) are broadcast only
# below this many rows; a larger table is joined by a shuffle instead.
BROADCAST_MAX_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged.

    The check counts at most ``max_rows + 1`` rows of a small reference
    table; beyond the bound the join falls back to a shuffle (and adaptive
    execution may still broadcast it from runtime sizes).
    """
    from pyspark.sql import functions as F

    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this run created and has finished reading.

    Only for paths returned by ``scratch_dir`` in the same run, never for a
    path that came from an argument, a setting or the data.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


class SharedFiles:
    """Single files on whatever file system the cluster uses."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._jvm.org.apache.hadoop.fs
        rename = getattr(self._fs, "Options$Rename")
        self._overwrite = spark.sparkContext._gateway.new_array(rename, 1)
        self._overwrite[0] = rename.OVERWRITE

    def write(self, path: str, text: str) -> None:
        target = self._fs.Path(path)
        out = target.getFileSystem(self._conf).create(target, False)
        out.write(bytearray(text.encode()))
        out.close()

    def parts(self, pattern: str) -> list[str]:
        """The files that match a pattern."""
        wanted = self._fs.Path(pattern)
        return [f.getPath().toString() for f in wanted.getFileSystem(self._conf).globStatus(wanted) or []]

    def put(self, source: str, target: str) -> None:
        """Move a finished file to its place in one step; readers see the old file or the new one."""
        place = self._fs.Path(target)
        place.getFileSystem(self._conf).mkdirs(place.getParent())
        context = self._fs.FileContext.getFileContext(place.toUri() if "://" in target else self._fs.Path(f"file://{target}").toUri(), self._conf)
        context.rename(self._fs.Path(source), place, self._overwrite)
