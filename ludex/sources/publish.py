"""Publishing tables and marts so readers never see a half-written output.

Each output is a folder holding immutable versions and a pointer file:

    <target>/v-<utc time>-<id>/   one complete write (Spark's commit protocol)
    <target>/_LATEST              the name of the current version

A new version is written next to the old ones; only after Spark commits it
is the pointer replaced, by writing a new pointer file and renaming it over
the old one.  A failed or interrupted write leaves the pointer, and so the
published output, unchanged.  Old versions are kept (they are the history
and the fallback); retention is left to the storage's own policy.

Everything goes through Hadoop's FileSystem API, so the same code works on
local disks, HDFS and object stores.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINTER = "_LATEST"


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, p: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(p)


def _fs(spark: SparkSession, p: str):
    return _path(spark, p).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_version_name(tag: str | None = None) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"v-{tag}" if tag else f"v-{stamp}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, target: str) -> str | None:
    """Path of the current version of ``target``, or None if nothing is published."""
    pointer = f"{target.rstrip('/')}/{POINTER}"
    fs = _fs(spark, pointer)
    p = _path(spark, pointer)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        name = _jvm(spark).org.apache.commons.io.IOUtils.toString(stream, "UTF-8").strip()
    finally:
        stream.close()
    return f"{target.rstrip('/')}/{name}" if name else None


def _point_to(spark: SparkSession, target: str, version: str) -> None:
    jvm = _jvm(spark)
    base = target.rstrip("/")
    tmp = _path(spark, f"{base}/.{POINTER}.{uuid.uuid4().hex}")
    final = _path(spark, f"{base}/{POINTER}")
    fs = _fs(spark, base)
    out = fs.create(tmp, True)
    try:
        out.writeBytes(version)
    finally:
        out.close()
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(final.toUri(), hconf)
    gateway = spark.sparkContext._gateway
    opts = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(tmp, final, opts)


def csv_writer(df: DataFrame):
    """CSV exactly as the catalogue's consumers read it: header, comma,
    double-quote quoting with doubled inner quotes, values untrimmed, null as
    an empty field."""
    return (
        df.write.option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    )


def publish(
    df: DataFrame,
    target: str,
    fmt: str = "parquet",
    single_file: str | None = None,
    version_tag: str | None = None,
) -> str:
    """Write ``df`` as a new version of ``target`` and make it current.

    ``fmt`` is ``parquet`` or ``csv``.  With ``single_file`` the output is one
    file of that name inside the version (one writer task; use it only for
    outputs meant to be one file).  ``version_tag`` names the version
    deterministically: a rerun of the same step finds that version complete
    and only makes it current again.  Returns the version's path.
    """
    spark = df.sparkSession
    version = new_version_name(version_tag)
    path = f"{target.rstrip('/')}/{version}"
    if version_tag and is_complete(spark, path):
        # A rerun of the same step: its output is already complete and the
        # same, so it is only made current again.
        _point_to(spark, target, version)
        return path
    out = df.coalesce(1) if single_file else df
    writer = csv_writer(out) if fmt == "csv" else out.write
    writer.mode("overwrite").format(fmt).save(path)
    if single_file:
        fs = _fs(spark, path)
        parts = [s.getPath() for s in fs.listStatus(_path(spark, path)) if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file in {path}, found {len(parts)}")
        fs.rename(parts[0], _path(spark, f"{path}/{single_file}"))
    _point_to(spark, target, version)
    return path


def publish_together(outputs: dict[str, DataFrame], target: str) -> None:
    """Write several results as Parquet folders of one version of ``target``, made current together.

    A failure before the last one is complete leaves all previous results current.
    """
    spark = next(iter(outputs.values())).sparkSession
    version = new_version_name()
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda item: item[1].write.parquet(f"{target.rstrip('/')}/{version}/{item[0]}"), outputs.items()))
    _point_to(spark, target, version)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    marker = _path(spark, f"{path.rstrip('/')}/_SUCCESS")
    return bool(_fs(spark, path).exists(marker))


def write_once(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``path`` unless an earlier, complete write is there.

    For outputs that are a pure function of their step (a stream batch), a
    replay finds the committed output and leaves it as it is.
    """
    spark = df.sparkSession
    if is_complete(spark, path):
        return
    df.write.mode("overwrite").format(fmt).save(path)


def read_published(spark: SparkSession, target: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """Read the current version of ``target``; fails if nothing is published."""
    version = latest_version(spark, target)
    if version is None:
        raise FileNotFoundError(f"nothing published at {target}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"').option("multiLine", True)
    return reader.format(fmt).load(version)
