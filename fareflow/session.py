"""Session helpers: where jobs keep their state, and how tables are read."""

from __future__ import annotations

import hashlib
import inspect
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
TABLE_SCOPE_CONF = "spark.fareflow.tableScope"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present: checkpoints, landed files, models
    and job tables go there so that they outlive any one executor. Only a local
    session without the setting gets a fresh temporary folder of its own.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="fareflow-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/fareflow/{name}-{uuid.uuid4().hex[:12]}"


def stable_work_dir(spark: SparkSession, name: str, key: str) -> str:
    """A folder path under the checkpoint root that is the same for the same ``key``,
    for state that later jobs reuse (a persisted model, a landing folder)."""
    return f"{checkpoint_root(spark)}/fareflow/{name}-{uuid.uuid5(uuid.NAMESPACE_URL, key).hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one Parquet table of the fare data set."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_files(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file pattern under which a stream finds the files of one Parquet table. A table
    is a folder of files or a single file; of a single file, a stream can only watch its folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    return (table_path(tables_dir, name), None) if status.isDirectory() else (tables_dir, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (any Hadoop URI)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Sub-folders of ``path`` (any Hadoop URI), as full paths."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [st.getPath().toString() for st in fs.listStatus(hpath) if st.isDirectory()]


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under ``path`` (any Hadoop URI). No data is read."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(hpath).getLength()


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Digest of the files under ``paths``: names, sizes and modification times.
    Listing is metadata only; no data is read."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode()).hexdigest()


def code_fingerprint(*modules) -> str:
    """Digest of the source of the modules that define a derived table."""
    return hashlib.sha1("".join(inspect.getsource(m) for m in modules).encode()).hexdigest()


def derived_table(spark: SparkSession, name: str, key: str, build: Callable[[], DataFrame]) -> DataFrame:
    """A table derived from inputs, written once to the shared checkpoint folder
    and read by every later job with the same ``key`` (fingerprint of inputs and
    code). Each build writes to a new folder and counts only once its commit
    marker exists, so a failed or concurrent build never exposes partial rows.
    Setting ``spark.fareflow.tableScope`` gives a run tables of its own."""
    root = stable_work_dir(spark, f"table-{name}", key + spark.conf.get(TABLE_SCOPE_CONF, ""))
    if path_exists(spark, root):
        done = sorted(p for p in list_folders(spark, root) if path_exists(spark, f"{p}/_SUCCESS"))
        if done:
            return spark.read.parquet(done[0])
    path = f"{root}/{uuid.uuid4().hex}"
    build().write.parquet(path)
    return spark.read.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the
    shared checkpoint folder, so later stages and retries read the saved rows."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


__all__ = [
    "checkpoint_root", "new_work_dir", "stable_work_dir", "table_path", "read_table",
    "path_exists", "list_folders", "materialize",
]
