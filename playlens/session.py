"""Session-level helpers: where shared intermediate output lives."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the cluster's shared checkpoint location.

    The location comes from the session (``spark.checkpoint.dir``, or the folder set with
    ``SparkContext.setCheckpointDir``); it must be reachable from every executor, so model
    files, stream checkpoints and written intermediate tables survive the loss of any one
    machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location every executor can reach"
        )
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts if p]])


def fingerprint(*values: object) -> str:
    """Short stable text key for a set of parameters, used to name shared folders."""
    text = "\x1f".join(repr(v) for v in values)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]
