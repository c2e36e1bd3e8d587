"""Path and directory utilities for any Hadoop-compatible file system the session uses."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, which all executors must be able to access.

    The directory is configured by ``spark.checkpoint.dir``. If none is set, only a local session
    falls back to a temporary directory, which is removed when Python exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        file_system, hadoop_path = _resolve_hadoop_path(spark, configured_dir)
        if not (current_dir or "").startswith(
            f"{file_system.makeQualified(hadoop_path)}".rstrip("/") + "/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="skylattice-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the existing paths that match a glob pattern."""
    return [status.getPath().toString() for status in _glob(spark, pattern)]


def has_match(spark: SparkSession, pattern: str) -> bool:
    """Check whether any existing path matches a glob pattern."""
    return len(_glob(spark, pattern)) > 0


def is_file(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` is an existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([][{}*?\\])", r"\\\1", path)


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read the first ``num_bytes`` bytes of a file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(num_bytes))


def remove_scratch(spark: SparkSession, scratch_dir: str) -> None:
    """Recursively delete a scratch directory under this application's checkpoint directory."""
    if not scratch_dir.startswith(f"{get_checkpoint_dir(spark)}/"):
        raise ValueError(f"{scratch_dir} is not a scratch folder of this application")
    file_system, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    file_system.delete(hadoop_path, True)


def _glob(spark: SparkSession, pattern: str):
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(hadoop_path) or ()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
