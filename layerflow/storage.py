"""Where jobs keep the files they make: the cluster's shared checkpoint folder.

Every executor must reach these paths, so they hang off ``spark.checkpoint.dir``
(the shared folder a cluster names for lineage cuts), never off a machine-local
temporary folder. Each call to :func:`scratch_dir` gives a fresh, unique folder, so
concurrent runs never share files and nothing ever has to be cleared.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


class StorageNotConfigured(RuntimeError):
    """Raised when the session names no shared folder for job files."""


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise StorageNotConfigured(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return configured.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/layerflow/{label}-{uuid.uuid4().hex[:16]}"


def file_system(spark: SparkSession, location: str):
    """``(files, path)``: the client of the file system that holds ``location``, and its path there."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location.rstrip("/"))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def move(files, source, target) -> None:
    """Rename a file or folder, whose new place must be free; most file systems would else move it inside."""
    files.mkdirs(target.getParent())
    if files.exists(target) or not files.rename(source, target):
        raise OSError(f"cannot rename {source} to {target}")


def files_below(files, folder) -> list:
    """Paths of all data files in a folder and its subfolders; names with a leading ``_`` or ``.`` are none."""
    found, listed = [], files.listFiles(folder, True) if files.exists(folder) else None
    while listed is not None and listed.hasNext():
        path = listed.next().getPath()
        if path.getName()[0] not in "_.":
            found.append(path)
    return found


def moved_under(path, folder, target, prefix: str = ""):
    """Where a file below ``folder`` lies if that is ``target``; ``prefix`` goes before its name."""
    inside = folder.toUri().getPath()
    relative = path.getParent().toUri().getPath()[len(inside):].strip("/")
    new = target.suffix(f"/{relative}") if relative else target
    return new.suffix(f"/{prefix}{path.getName()}")


def stopped_exchange(spark: SparkSession, location: str) -> str | None:
    """The folder with a table's rows, if an overwrite died after taking it away and before the new one came.

    An overwrite renames the table's folder to ``<location>.replaced-<id>`` and then the new one,
    ``<location>.staged-<id>``, to its place. If both are there and the table has no folder, it was stopped.
    """
    files, path = file_system(spark, location)
    if files.exists(path) or not files.exists(path.getParent()):
        return None
    beside = {x.getPath().getName() for x in files.listStatus(path.getParent())}
    for run in (x.removeprefix(f"{path.getName()}.staged-") for x in beside):
        if {f"{path.getName()}.staged-{run}", f"{path.getName()}.replaced-{run}"} <= beside:
            return f"{location.rstrip('/')}.replaced-{run}"
    return None


def copies_beside(spark: SparkSession, location: str) -> list[str]:
    """The folders with rows that writes have replaced, or never finished, beside a table's own folder."""
    files, path = file_system(spark, location)
    if not files.exists(path.getParent()):
        return []
    beside = [x.getPath() for x in files.listStatus(path.getParent())]
    kinds = tuple(f"{path.getName()}.{kind}-" for kind in ("staged", "replaced", "returned"))
    return sorted(x.toString() for x in beside if x.getName().startswith(kinds))


def finish_stopped_exchange(spark: SparkSession, location: str) -> None:
    """Give a table back the rows that it had before an exchange of folders or of files was stopped.

    Only for the table's single writer: a running exchange looks just like a stopped one.
    """
    files, path = file_system(spark, location)
    replaced = stopped_exchange(spark, location)
    if replaced:
        move(files, file_system(spark, replaced)[1], path)
    if not files.exists(path):
        return
    staged = f"{path.getName()}.staged-"
    for run in (x.getPath().getName()[len(staged):] for x in files.listStatus(path.getParent()) if x.getPath().getName().startswith(staged)):
        old = path.suffix(f"/_replaced-{run}")
        if files.exists(old):
            for new in [x for x in files_below(files, path) if x.getName().startswith(f"{run}-")]:
                move(files, new, moved_under(new, path, path.suffix(f".returned-{run}")))
            for file in files_below(files, old):
                move(files, file, moved_under(file, old, path))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably and return a plan that starts from the stored copy.

    Uses ``DataFrame.checkpoint`` so the copy lives in the shared checkpoint folder
    and survives the loss of the executors that computed it.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(df.sparkSession)}/layerflow/checkpoints")
    # Keep the rows while they are written, so the plan is computed once, not twice.
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def stored(df: DataFrame) -> DataFrame:
    """``df`` as read back from Parquet files in a new folder of the shared one.

    For steps that keep many rows: they are computed and written once, compressed and in as few
    partitions as they need, and later reads take only the columns they use.
    """
    folder = scratch_dir(df.sparkSession, "step")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
