"""Shared storage for job outputs, checkpoints and lineage cuts.

Job outputs and stream checkpoints must live on storage every executor can
reach. The cluster names that folder in ``spark.checkpoint.dir``; jobs place
their folders beneath it unless the caller passes an explicit path. Only a
single-machine (``local[...]``) session without the setting gets a scratch
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own scratch folder is reachable by every task.
        root = tempfile.mkdtemp(prefix="tickflow-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to storage every executor can reach, or pass an explicit output path"
        )
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tickflow/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame to the shared checkpoint folder and return it.

    Used where a small intermediate feeds both a driver-side decision and the
    rest of the plan, so that it is computed once and survives executor loss.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None if no write to it was ever completed."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def has_rows(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a readable Parquet dataset with at least one row."""
    there = stored(spark, path)
    return there is not None and not there.isEmpty()


def write_missing(
    df: DataFrame, path: str, keys: list[str] | None = None, partition_by: tuple[str, ...] = ()
) -> None:
    """Append the rows of ``df`` that are not at ``path`` yet.

    ``keys`` (by default all columns) tell rows apart and must be unique in
    ``df``; nulls equal each other. Repeating a write adds nothing, one that
    stopped part-way gets what it lacks, and a larger input adds its new rows.
    With the columns of ``partition_by`` (not null) among the keys, only the folders
    of their values in ``df`` are read back.
    """
    keys = keys or df.columns
    earlier = stored(df.sparkSession, path)
    if earlier is not None:
        for column in partition_by:
            # Plain values, since a join does not prune folders.
            values = [row[0] for row in df.select(column).distinct().collect()]
            earlier = earlier.where(F.col(column).isin(values))
        there = earlier.select(*[F.col(k).alias(f"_there_{i}") for i, k in enumerate(keys)])
        same = [F.col(k).eqNullSafe(F.col(f"_there_{i}")) for i, k in enumerate(keys)]
        df = df.join(there, reduce(and_, same), "left_anti")
    df.write.mode("append").partitionBy(*partition_by).parquet(path)


def input_fingerprint(df: DataFrame) -> str:
    """A short fingerprint of the files a DataFrame reads: their paths, sizes and times of change.

    Jobs use it to record that an input was processed; a file that is written
    anew counts as new input.
    """
    import hashlib

    spark = df.sparkSession
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    lines = []
    for name in sorted(df.inputFiles()):
        path = hadoop.Path(spark.sparkContext._jvm.java.net.URI(name))
        status = path.getFileSystem(conf).getFileStatus(path)
        lines.append(f"{name} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(lines).encode()).hexdigest()[:12]
