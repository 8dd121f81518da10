"""Session helpers: shared scratch folders, shipping this package to executors, file checks."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()


def get_or_create_session(app_name: str = "vectag") -> SparkSession:
    """A session with settings that suit these jobs; existing settings are kept."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def scratch_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    This is ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only when
    neither is set and Spark runs in local mode is a fresh local folder created and set;
    on a cluster an unset folder is an error, because a machine-local folder is not
    shared by the executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="vectag-scratch-")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, under the scratch folder."""
    return f"{scratch_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the scratch folder and read it back.

    A table that several jobs need is then computed once, and a lost executor costs a reread
    rather than a recomputation.
    """
    path = new_scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store...)."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file through the Hadoop file system, failing if it exists."""
    fs, hpath = _hadoop_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file through the Hadoop file system; None when it is missing."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in a folder, hidden ones excepted; none if it is missing."""
    fs, hpath = _hadoop_path(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return [name for name in names if not name.startswith(".")]


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Give a file a new name, failing if that is taken."""
    fs, hpath = _hadoop_path(spark, path)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(new_path)
    if fs.exists(target) or not fs.rename(hpath, target):
        raise FileExistsError(f"could not rename {path} to {new_path}")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Python functions that run in tasks refer to this package's modules by name, so the
    executors need a copy: the package is zipped and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="vectag-pyfiles-")
    zpath = os.path.join(out_dir, "vectag.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in root:
                continue
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    # The file server reads the zip from this folder when executors fetch it, so it
    # stays for the life of the application.
    sc.addPyFile(zpath)
    _SHIPPED.add(app)
