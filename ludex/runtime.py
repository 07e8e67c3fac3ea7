"""Session-level helpers: where outputs and checkpoints live, checked broadcasts."""

from __future__ import annotations

import hashlib
import os
import re
import threading
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Session setting naming the folder that holds published tables and marts.
OUTPUT_DIR_CONF = "ludex.output.dir"

# Largest number of rows a side may have to be broadcast to every executor.
# Feed-level tables (one row per delivered file, about a hundred bytes each
# once projected) stay far below it; anything larger is joined by shuffle.
BROADCAST_ROW_LIMIT = 200_000


def _is_shared(spark: SparkSession, folder: str) -> bool:
    """Whether the executors see a file that the driver creates in ``folder``, a path on a local file system."""
    sc = spark.sparkContext
    probe = sc._jvm.org.apache.hadoop.fs.Path(f"{folder}/_shared-{uuid.uuid4().hex}")
    fs = probe.getFileSystem(sc._jsc.hadoopConfiguration())
    fs.create(probe).close()
    try:
        name, tasks = probe.toUri().getPath(), sc.defaultParallelism
        return all(sc.parallelize(range(tasks), tasks).map(lambda _: os.path.exists(name)).collect())
    finally:
        fs.delete(probe, False)


_SHARED_FOLDERS: set = set()


def warehouse_folder(spark: SparkSession, setting: str) -> str:
    """The ``ludex`` folder of the session's warehouse, for when ``setting`` is unset.

    On a cluster, a warehouse with a ``file:`` path may be a mount that all
    machines share or one machine's own disk.  If the executors do not see what
    the driver writes there, the job stops and names the setting to use.
    """
    folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/ludex"
    sc = spark.sparkContext
    scheme = sc._jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(sc._jsc.hadoopConfiguration()).getUri().getScheme()
    key = (sc.applicationId, folder)
    if scheme == "file" and not sc.master.startswith("local") and key not in _SHARED_FOLDERS:
        if not _is_shared(spark, folder):
            raise ValueError(f"{folder} is not shared by the cluster: set {setting} to a folder that is")
        _SHARED_FOLDERS.add(key)
    return folder


def output_root(spark: SparkSession, tables_dir: str) -> str:
    """Folder for everything published from the tables in ``tables_dir``.

    ``ludex.output.dir`` if the session sets it, otherwise a ``ludex`` folder
    under the session's warehouse directory.  Each input folder gets its own
    sub-folder so runs over different inputs never mix.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not base:
        base = warehouse_folder(spark, OUTPUT_DIR_CONF)
    clean = tables_dir.rstrip("/")
    tag = re.sub(r"[^A-Za-z0-9._-]", "_", clean.rsplit("/", 1)[-1]) or "tables"
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    return f"{base.rstrip('/')}/{tag}-{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Checkpoint folder of the session.

    Uses ``spark.checkpoint.dir`` as the cluster sets it; only when nothing is
    set does it choose a folder under the warehouse directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = warehouse_folder(spark, "spark.checkpoint.dir") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it below ``max_rows``.

    Beyond the limit the frame is returned unchanged and the planner joins it
    by shuffle (sort-merge, or a broadcast chosen by adaptive execution from
    measured sizes).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrived in fewer splits than the cluster has cores.

    An input stored as a single row group would otherwise be cleaned by one
    task; it is redistributed round-robin so the per-record work uses every
    core.  Tables with a split for every core are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def input_signature(spark: SparkSession, paths: Sequence[str]) -> tuple:
    """Sizes and modification times of every file under ``paths``.

    Changes whenever an input is rewritten or a file is added, so it can key
    a cache of plans built over those inputs.
    """
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    sig = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(hconf)
        if not fs.exists(path):
            sig.append((p, None))
            continue
        files = fs.listFiles(path, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
        sig.append((p, tuple(sorted(entries))))
    return tuple(sig)


_SHARED: dict = {}
_SHARED_LOCK = threading.Lock()


def shared_frame(
    spark: SparkSession, name: str, inputs: Sequence[str], build: Callable[[], DataFrame], persist: bool = True
) -> DataFrame:
    """A frame shared by every job of this Spark application.

    ``build`` runs once per application and input signature, so its plan is
    built once.  With ``persist`` the result is also kept (memory, spilling to
    disk; lost blocks are recomputed from lineage), so jobs that all start
    from it (the clean catalogue feeds every mart) compute it once; frames as
    large as the raw input are shared as plans only.  A change to any input
    rebuilds it.
    """
    from pyspark import StorageLevel

    key = (spark.sparkContext.applicationId, name, tuple(inputs))
    sig = input_signature(spark, inputs)
    with _SHARED_LOCK:
        hit = _SHARED.get(key)
        if hit is not None and hit[0] == sig:
            return hit[1]
        if hit is not None:
            hit[1].unpersist()
        df = build()
        if persist:
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
        _SHARED[key] = (sig, df)
        return df
