"""Session helpers: the shared work folder, staged tables and the package for Python workers."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable
from functools import lru_cache
from importlib import resources

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from txnrisk.config import DEFAULT_CONFIG, RiskConfig


def work_dir(spark: SparkSession) -> str:
    """The shared folder for staged tables, stream checkpoints and outputs.

    It is the cluster's ``spark.checkpoint.dir``.  Only in local mode, when the setting is absent,
    a private folder is created and registered as the checkpoint folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path.rstrip("/")
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        path = current.get().rstrip("/")
        spark.conf.set("spark.checkpoint.dir", path)
        return path
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for staged tables")
    path = tempfile.mkdtemp(prefix="txnrisk-")
    sc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work folder for one run of one job."""
    return f"{work_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """The lasting folder of one job over one data folder: a later run finds what an earlier one left."""
    return f"{work_dir(spark)}/{name}/of-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


def keep(df: DataFrame) -> DataFrame:
    """Persist a table reused by several actions in the same job (memory, spilling to disk)."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _input_signature(spark: SparkSession, data_dir: str) -> str:
    """Paths, sizes and modification times of the files under ``data_dir``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(data_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = []
    it = fs.listFiles(path, True)
    while it.hasNext():
        st = it.next()
        parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return "|".join(sorted(parts))


@lru_cache(maxsize=None)
def _code_version() -> str:
    """Digest of the package's source files, also when it is imported from an archive."""
    digest, folders = hashlib.sha256(), [resources.files("txnrisk")]
    while folders:
        for entry in sorted(folders.pop().iterdir(), key=lambda e: e.name):
            if entry.is_dir():
                folders.append(entry)
            elif entry.name.endswith(".py"):
                digest.update(entry.name.encode() + b"\0" + entry.read_bytes())
    return digest.hexdigest()


def stage_key(spark: SparkSession, name: str, data_dir: str, cfg: RiskConfig = DEFAULT_CONFIG) -> str:
    h = hashlib.sha256(f"{name}|{_input_signature(spark, data_dir)}|{cfg!r}|{_code_version()}".encode()).hexdigest()[:20]
    return f"{work_dir(spark)}/stages/{name}-{h}"


def stage_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def staged_table(spark: SparkSession, name: str, data_dir: str, build, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The output of an expensive stage, computed once per input version and configuration.

    The table is written under the work folder with a key made of the stage name, the input files'
    sizes and modification times, the configuration and the package's code.  A later job (or a rerun after a failure)
    with the same inputs reads it instead of recomputing it.
    """
    path = stage_key(spark, name, data_dir, cfg)
    if not stage_exists(spark, path):
        df = build()
        tmp = f"{path}.part-{uuid.uuid4().hex[:8]}"
        df.write.parquet(tmp)
        jvm = spark.sparkContext._jvm
        src = jvm.org.apache.hadoop.fs.Path(tmp)
        fs = src.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.rename(src, jvm.org.apache.hadoop.fs.Path(path)):
            if not stage_exists(spark, path):
                raise RuntimeError(f"could not publish stage {path}")
    return spark.read.parquet(path)


def staged_folder(spark: SparkSession, name: str, data_dir: str, build: Callable[[str], object], cfg: RiskConfig = DEFAULT_CONFIG) -> str:
    """A folder of tables that ``build(folder)`` writes once per input version and configuration."""
    path = stage_key(spark, name, data_dir, cfg)
    if not stage_exists(spark, path):
        tmp = f"{path}.part-{uuid.uuid4().hex[:8]}"
        build(tmp)
        jvm = spark.sparkContext._jvm
        src = jvm.org.apache.hadoop.fs.Path(tmp)
        fs = src.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        fs.create(jvm.org.apache.hadoop.fs.Path(f"{tmp}/_SUCCESS"), True).close()
        if not fs.rename(src, jvm.org.apache.hadoop.fs.Path(path)) and not stage_exists(spark, path):
            raise RuntimeError(f"could not publish stage {path}")
    return path


def ship_package(spark: SparkSession) -> None:
    """Make ``txnrisk`` importable in Python workers (once per session).

    Arrow-batch functions refer to helpers of this package; when the package is not installed on
    the executors, a zip of it is added to the session's Python files.
    """
    sc = spark.sparkContext
    if sc.getConf().get("spark.txnrisk.shipped", "") == "1" or getattr(sc, "_txnrisk_shipped", False):
        return
    import io
    import os
    import zipfile

    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for folder, _, files in os.walk(root):
            for f in sorted(files):
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.join("txnrisk", os.path.relpath(full, root)))
    data = buf.getvalue()
    if sc.master.startswith("local"):
        target = os.path.join(tempfile.mkdtemp(prefix="txnrisk-py-"), "txnrisk.zip")
        with open(target, "wb") as fh:
            fh.write(data)
    else:
        # On a cluster the archive goes to the shared work folder, never a machine-local path.
        target = f"{work_dir(spark)}/pyfiles/txnrisk-{hashlib.sha256(data).hexdigest()[:16]}.zip"
        jvm = sc._jvm
        path = jvm.org.apache.hadoop.fs.Path(target)
        fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
        out = fs.create(path, True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
    sc.addPyFile(target)
    sc._txnrisk_shipped = True
