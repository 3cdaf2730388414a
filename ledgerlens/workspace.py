"""Where jobs keep intermediate tables, checkpoints and query outputs.

The shared folder is the one the cluster names in ``spark.checkpoint.dir``.
A session without that setting uses its warehouse folder, which all executors
share as well.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import SparkSession

from ledgerlens.streaming.store import input_files, path_exists, read_small_file, write_small_file

_CONF_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(_CONF_KEY, None) or sc.getConf().get(_CONF_KEY, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/ledgerlens/{name}/{uuid.uuid4().hex}"


def stable_dir(spark: SparkSession, name: str) -> str:
    """A folder that persists across runs (stored tables, saved models)."""
    return f"{shared_root(spark)}/ledgerlens/{name}"


def input_dir(spark: SparkSession, name: str, input_path: str) -> str:
    """A persistent folder for results that belong to exactly the present files of an input."""
    files = repr(input_files(spark, input_path)).encode()
    return f"{stable_dir(spark, name)}/{hashlib.sha256(files).hexdigest()[:16]}"


def input_store(spark: SparkSession, name: str, input_path: str) -> str:
    """A persistent folder for what a job derives from an input path while files keep arriving there.

    New files leave the folder as it is, and so does the removal of old ones.
    If a file known from an earlier call was rewritten, what was derived from
    it no longer holds, and the job starts in a fresh folder.
    """
    root = f"{stable_dir(spark, name)}/{hashlib.sha256(input_path.encode()).hexdigest()[:16]}"
    files = {path: [size, at] for path, size, at in input_files(spark, input_path)}
    number = 1
    while path_exists(spark, f"{root}/store-{number + 1}"):
        number += 1
    listing = f"{root}/store-{number}/input-files.json"
    known = json.loads(read_small_file(spark, listing)) if path_exists(spark, listing) else {}
    if any(files.get(path, seen) != seen for path, seen in known.items()):
        number, known = number + 1, {}
    if files.keys() - known.keys():
        write_small_file(spark, f"{root}/store-{number}/input-files.json", json.dumps(known | files))
    return f"{root}/store-{number}"
