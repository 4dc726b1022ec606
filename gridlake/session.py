"""Session helpers: the shared work folder and small settings."""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by the whole cluster, taken from ``spark.checkpoint.dir``.

    Written tables that cut lineage, streaming checkpoints and job outputs
    live below it.  A cluster session must name it.  Only a single-machine
    session (``local`` master) without one gets a fresh temporary folder,
    since there every executor shares the local disk.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; configure a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="gridlake-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    return path.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """Path below the shared folder, e.g. ``work_path(spark, "lake", "silver")``."""
    return "/".join([shared_dir(spark), "gridlake", *parts])


#: Folders that this process wrote, the only ones it may delete, and whether they hold intermediate tables.
_made: dict[str, bool] = {}


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path below the shared folder for one run's intermediate table."""
    path = work_path(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}")
    _made[path] = True
    return path


def remove_made(spark: SparkSession, path: str) -> bool:
    """Delete a folder if this process wrote it, or the one around it; tell whether it did."""
    if not any(path == made or path.startswith(made + "/") for made in _made):
        return False
    p, fs = _fs(spark, path)
    fs.delete(p, True)
    return True


@contextmanager
def intermediates_removed(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables that the block made once it has ended.

    The block must write its result, since frames that read those tables can't
    be used after it.
    """
    before = set(_made)
    try:
        yield
    finally:
        for path in [p for p, intermediate in _made.items() if intermediate and p not in before]:
            remove_made(spark, path)
            del _made[path]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (survives lost executors)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialise(df: DataFrame, *parts: str) -> tuple[DataFrame, int]:
    """Write ``df`` to a new Parquet table in the shared folder; return it re-read and its row count.

    Used for small derived tables that are joined several times (weights,
    memberships): the lineage is cut at a durable copy, and the row count (read
    from Parquet footers) is the proven size bound that decides a broadcast.
    """
    path = fresh_path(df.sparkSession, *parts)
    df.write.mode("overwrite").parquet(path)
    stored = df.sparkSession.read.parquet(path)
    return stored, stored.count()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def fingerprint(spark: SparkSession, path: str) -> str:
    """Short digest of a table's files (names, sizes, modification times)."""
    p, fs = _fs(spark, path)
    entries = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode()).hexdigest()[:16]


#: Part of every derived table's place; raise it when a change of code changes such a table.
TABLE_VERSION = "3"


def folder_entries(spark: SparkSession, path: str) -> list[str]:
    """Paths right below a folder in order of their names; none if there is no such folder."""
    p, fs = _fs(spark, path)
    return sorted(st.getPath().toString() for st in fs.listStatus(p)) if fs.exists(p) else []


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible folders right below a folder."""
    names = [entry.rstrip("/").rpartition("/")[2] for entry in folder_entries(spark, path)]
    return [n for n in names if not n.startswith(("_", "."))]


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Versions of a table that were written to the end, oldest first."""
    done = []
    for child in folder_entries(spark, path):
        mark, fs = _fs(spark, child + "/_SUCCESS")
        if fs.exists(mark):
            done.append(child)
    return done


def new_version(path: str) -> str:
    """Place of the next version of the table at ``path``.

    Versions never overwrite each other: a failed write leaves the last
    complete one current, and frames that read an older one stay valid.
    """
    version = f"{path}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    _made[version] = False
    return version


def job_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """The one place of a job's table for an input folder, the same in every run."""
    source = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, *parts, f"{source}-v{TABLE_VERSION}")


def reusable(spark: SparkSession, name: str, key: str, build) -> tuple[DataFrame, int]:
    """A derived table stored once per ``key`` below the shared folder and re-read by later jobs.

    ``build()`` returns the DataFrame to store when no complete copy exists.
    Used for time-independent tables (region edges, weights, memberships)
    whose key fingerprints every input they depend on.  A failed build leaves
    nothing that later jobs would read, and of two jobs that build the same
    table at once both succeed.
    """
    path = work_path(spark, "reuse", name, f"{key}-v{TABLE_VERSION}")
    if not complete_versions(spark, path):
        build().write.parquet(new_version(path))
    stored = spark.read.parquet(complete_versions(spark, path)[0])
    return stored, stored.count()
