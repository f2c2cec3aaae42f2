"""Small file-system helpers over the Hadoop FileSystem API.

Markers and manifests are tiny JSON files written through the same file
system Spark uses, so the code works on local disks, HDFS and object stores
alike.  A marker is created with ``overwrite=False``: if two writers race,
exactly one wins.
"""

from __future__ import annotations

import json
import tempfile
import uuid

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_json(spark: SparkSession, path: str, payload: dict) -> bool:
    """Create ``path`` holding ``payload``; False if it already exists."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        return False
    data = json.dumps(payload, sort_keys=True, default=str).encode("utf-8")
    try:
        out = fs.create(p, False)
    except Exception:  # lost the race to another writer
        return False
    try:
        out.write(bytearray(data))
    finally:
        out.close()
    return True


def read_json(spark: SparkSession, path: str) -> dict:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        text = _jvm(spark).org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text)


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def join(*parts: str) -> str:
    return "/".join(s.rstrip("/") for s in parts)


def work_root(spark: SparkSession) -> str:
    """The shared folder for persisted state: ``spark.checkpoint.dir``.

    Only a local session without that setting gets a private folder; on a
    cluster the setting must name storage every executor can reach.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        current = spark.sparkContext.getCheckpointDir()
        configured = current if current else None
    if not configured:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="vaultforge-")
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_id() -> str:
    return uuid.uuid4().hex[:12]


def run_concurrently(tasks, workers: int = 8) -> list:
    """Run independent Spark actions from several driver threads.

    Spark schedules jobs submitted from different threads side by side, so
    many small writes overlap instead of queueing behind each other.
    """
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the files' paths, sizes and modification times."""
    import hashlib

    parts = []
    for path in paths:
        fsys, p = _fs(spark, path)
        qualified = fsys.makeQualified(p)
        for status in fsys.listStatus(qualified) if fsys.getFileStatus(qualified).isDirectory() else [fsys.getFileStatus(qualified)]:
            parts.append(f"{status.getPath()}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]
