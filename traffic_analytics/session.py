"""Session helpers: shared working folders for jobs that write."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import count

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder from ``spark.checkpoint.dir``.

    On a cluster this names storage every executor can reach.  Only when the
    setting is missing (a local session, as in tests) is a fresh local folder
    made and registered as the checkpoint folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="traffic-analytics-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


_reused: ContextVar[Iterator[str] | None] = ContextVar("reused_folders", default=None)


@contextmanager
def reusing(workspace: str) -> Iterator[None]:
    """Let results stored inside replace those of the last use of this workspace, so that a job that
    runs for ever keeps one set of them.  The workspace is one that this run made."""
    token = _reused.set(f"{workspace}/{i}" for i in count())
    try:
        yield
    finally:
        _reused.reset(token)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder under the shared root and read back, for results used
    several times; a lost executor then costs a re-read only."""
    folders = _reused.get()
    location = f"{next(folders)}-{name}" if folders else new_workspace(df.sparkSession, name)
    df.write.mode("overwrite" if folders else "errorifexists").parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
