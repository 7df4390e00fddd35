"""Spark session defaults and the shared working folder.

Jobs that cut lineage or land intermediate files write under the folder the
cluster names in ``spark.checkpoint.dir``: it is shared by all executors and
survives the loss of any one of them.  The folder is read from the session.
Only a local session (``local[...]`` master, where this machine is the whole
cluster) gets a fresh folder of its own when none is configured.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "optcost",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the library's defaults (UTC, adaptive execution)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a folder set on the context).  A local
    session without one gets a fresh folder; a cluster session without one is
    an error, since a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="optcost-checkpoint-"))
    return sc.getCheckpointDir()


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint folder.

    The path is unique per call, so concurrent or repeated runs never see
    each other's files.  The folder itself is created by whoever writes to it.
    """
    safe = re.sub(r"[^A-Za-z0-9_-]+", "_", purpose)
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/optcost-work/{safe}-{uuid.uuid4().hex[:12]}"


def unique_table_name(prefix: str) -> str:
    """A catalog table name that no earlier run has used."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", prefix)
    return f"{safe}_{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme, for the few helpers that use Python file APIs on local paths."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


_STAGED: list[str] = []
_collected: ContextVar[list[str] | None] = ContextVar("collected", default=None)


@contextmanager
def collect_staged() -> Iterator[list[str]]:
    """List the copies that :func:`stage` makes within this context, not those that other threads make meanwhile."""
    made: list[str] = []
    token = _collected.set(made)
    try:
        yield made
    finally:
        _collected.reset(token)


def release_staged(spark: SparkSession, paths: list[str] | None = None) -> int:
    """Delete copies that :func:`stage` made in this process (all unless ``paths`` names some); returns how many.

    Call it once the results that read them have been written or collected.
    """
    chosen = [p for p in _STAGED if paths is None or p in paths]
    for path in chosen:
        files, at = file_system(spark, path)
        files.delete(at, True)
        _STAGED.remove(path)
    return len(chosen)


def stage(df, purpose: str, **options: str | int):
    """Write ``df`` as Parquet (with ``options`` of the writer) under the shared folder and return it read back.

    Later actions read the written copy instead of recomputing ``df``: the
    lineage is cut, every reader sees the same rows, and a lost executor
    only costs re-reading files from shared storage.  Writing Parquet is
    cheaper than ``checkpoint()``'s serialized rows or an in-memory cache.
    """
    spark = df.sparkSession
    path = shared_folder(spark, purpose)
    _STAGED.append(path)
    if (made := _collected.get()) is not None:
        made.append(path)
    df.write.mode("errorifexists").options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
