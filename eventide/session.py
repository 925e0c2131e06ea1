"""Session settings the jobs rely on, and where they keep durable state."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

#: Settings every job assumes: UTC session time, ANSI SQL, adaptive execution.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "eventide",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs need."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stream checkpoints, published tables and lineage cuts live under it, so
    they survive the loss of any executor.  There is no local fallback: a
    job that needs durable state refuses to run without this setting.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; durable state needs a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def state_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path under the checkpoint root; ``fresh`` adds a unique run folder."""
    segs = [checkpoint_root(spark), "eventide", *parts]
    if fresh:
        segs.append(uuid.uuid4().hex)
    return "/".join(s.strip("/") if i else s for i, s in enumerate(segs))


def table_path(spark: SparkSession, source: str, name: str) -> str:
    """The lasting place of a table made from the stored tables of one folder; the next run finds it there."""
    return state_path(spark, "tables", hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16], name)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local paths work with Python's os module."""
    return path[5:] if path.startswith("file:") else path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))




def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark context).

    Functions that run inside tasks (Arrow batches, keyed state) refer to
    this package's modules, so workers need it on their path whatever folder
    the application started in.  The package is zipped into a fresh folder
    under the shared checkpoint folder and added with ``addPyFile``.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_eventide_shipped", False):
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(pkg)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, base))
    target = state_path(spark, "pyfiles", fresh=True) + "/eventide.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    out.write(bytearray(buf.getvalue()))
    out.close()
    sc.addPyFile(target)
    sc._eventide_shipped = True


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_pointer(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a pointer to a table version) on the cluster file system.

    The new content is written beside the file and renamed over it, so a
    reader sees the old or the new pointer, never a partial one.
    """
    p, fs = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + "." + uuid.uuid4().hex + ".tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(tmp, p, how)


def read_pointer(spark: SparkSession, path: str) -> str | None:
    """The text of a pointer file, or None when it does not exist."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8").strip()
