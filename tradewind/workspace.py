"""Where jobs keep the tables, checkpoints and side outputs they write.

Everything lives under the folder the session names in
``spark.checkpoint.dir``, which on a cluster is shared storage. A local
session without that setting gets a fresh temporary folder, set once.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        opt = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = opt.get() if opt.isDefined() else None
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a shared folder before running jobs that write tables")
        root = tempfile.mkdtemp(prefix="tradewind-")
        spark.conf.set(_CHECKPOINT_KEY, root)
        spark.sparkContext.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A folder for ``job`` over input ``source``; separate inputs never share outputs."""
    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), "tradewind", job, tag)


def run_folder(spark: SparkSession, job: str, source: str) -> str:
    """A fresh folder for one run's intermediate tables; earlier runs' folders are never touched."""
    import datetime as _dt
    import uuid as _uuid

    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(job_folder(spark, job, source), "runs", f"{stamp}-{_uuid.uuid4().hex[:8]}")


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the duration of a block."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
