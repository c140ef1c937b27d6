"""Session construction and the shared folder used for checkpoints."""

from __future__ import annotations


from pyspark.sql import SparkSession

#: Settings every job relies on: UTC times, adaptive execution with skew
#: splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (running totals, seen rows) lives in RocksDB on local
    # disk with its changes checkpointed, so it can outgrow executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the library's jobs.

    On a cluster pass ``master=None`` and let the launcher decide; the
    checkpoint folder comes from ``spark.checkpoint.dir`` set by the cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there and streaming jobs keep their
    progress and result tables there, so on a cluster it must be a folder
    every executor reaches; it is read from the session and a job fails if
    it is missing.  Only a local-mode session (one machine) without the
    setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = sc._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        import tempfile

        root = tempfile.mkdtemp(prefix="tessera-checkpoints-")
    sc.setCheckpointDir(root)
    return root.rstrip("/")


def stable_path(spark: SparkSession, purpose: str, *keys: str) -> str:
    """A folder under the checkpoint root that is the same for the same keys.

    Streaming jobs use it so that a restarted query finds its own progress.
    """
    import hashlib

    digest = hashlib.sha1("\x00".join(keys).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/{purpose}/{digest}"


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, asked of the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a folder on its file system; fails if the target exists."""
    jvm = spark.sparkContext._jvm
    spath = jvm.org.apache.hadoop.fs.Path(src)
    dpath = jvm.org.apache.hadoop.fs.Path(dst)
    fs = spath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(dpath):
        raise FileExistsError(dst)
    if not fs.rename(spath, dpath):
        raise OSError(f"could not rename {src} to {dst}")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


__all__ = ["build_session", "checkpoint_root", "stable_path", "is_directory", "rename_path", "path_exists"]
