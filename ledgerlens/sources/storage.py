"""Where jobs keep their intermediate and published tables.

Intermediate data lives under the shared folder the cluster names in
`spark.checkpoint.dir`, never on a machine-local temporary folder.  The
setting is read from the session; `ensure_checkpoint_dir` only sets one
when it is absent (tests and local runs).
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import weakref
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"
# Tables that `materialize` wrote in this process, with their folders.
_SCRATCH: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up on the context."""
    context = spark.sparkContext
    root = spark.conf.get(_CONF, None) or context.getConf().get(_CONF, None) or context.getCheckpointDir()
    if not root:
        raise RuntimeError(f"{_CONF} is not set; name a shared folder for intermediate data")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The configured checkpoint folder. Only a session whose executors run in
    this very process gets a new local one where none is set."""
    context = spark.sparkContext
    configured = spark.conf.get(_CONF, None) or context.getConf().get(_CONF, None) or context.getCheckpointDir()
    if not configured and re.fullmatch(r"local(\[.*\])?", context.master):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-ckpt-"))
    return checkpoint_root(spark)


def read_if_present(spark: SparkSession, path: str, **options: str) -> DataFrame | None:
    """The Parquet table at `path`, or None if nothing has been written there.

    A folder without files, as a first write that was cut off leaves it, counts
    as nothing. Any other failure to read is raised: it must not look like an
    empty table.
    """
    try:
        return spark.read.options(**options).parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def input_paths(df: DataFrame) -> list[str]:
    """The files behind `df`, as paths that Spark reads: it names files as URIs
    and takes paths in which some characters are patterns."""
    return [re.sub(r"([\\\[\]{}*?])", r"\\\1", unquote(f)) for f in df.inputFiles()]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "ledgerlens", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut lineage by writing `df` as a Parquet table under the shared
    checkpoint folder and reading it back.

    Used where several consumers would otherwise recompute a plan from the
    raw extract.  The written table survives executor loss (unlike a cached
    or locally checkpointed copy), is read with column pruning and
    predicate pushdown, and knows its exact size.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    table = spark.read.parquet(path)
    _SCRATCH[table] = path
    return table


def written_path(table: DataFrame) -> str | None:
    """The folder of a table that `materialize` returned in this process."""
    return _SCRATCH.get(table)


def discard(*tables: DataFrame) -> None:
    """Delete tables that `materialize` returned in this process. Whatever was
    built on them must have been written; other DataFrames are left alone."""
    for table in tables:
        if path := _SCRATCH.pop(table, None):
            jvm = table.sparkSession._jvm
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
