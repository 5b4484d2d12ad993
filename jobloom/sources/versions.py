"""Stored tables that are replaced whole, and appended runs that are stored once.

Each version of a table has a numbered folder. Spark marks a folder as complete when all its files are in place, and the
newest complete one is the table. So a writer that stops at any point leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from jobloom.session import table_dir

COMPLETE = "_SUCCESS"


def _listed(spark: SparkSession, folder: str) -> dict[str, bool]:
    """The subfolders of ``folder``, on any file system that Spark reads, and whether each is complete."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return {}
    found = [status.getPath() for status in files.listStatus(path) if status.isDirectory()]
    mark = lambda p: spark._jvm.org.apache.hadoop.fs.Path(p, COMPLETE)
    return {p.getName(): files.exists(mark(p)) for p in found}


def current_folder(spark: SparkSession, name: str) -> str | None:
    """The folder of the newest complete version of table ``name``."""
    folder = table_dir(spark, name)
    versions = [v for v, complete in _listed(spark, folder).items() if complete and v.isdigit()]
    return f"{folder}/{max(versions, key=int)}" if versions else None


def next_folder(spark: SparkSession, name: str) -> str:
    """A folder for the next version. Two writers at once get the same one, and the second fails."""
    folder = table_dir(spark, name)
    return f"{folder}/{max((int(v) for v in _listed(spark, folder) if v.isdigit()), default=0) + 1:08}"


def stored_table(spark: SparkSession, name: str) -> DataFrame | None:
    """Table ``name`` as it is now; later versions don't change the result."""
    folder = current_folder(spark, name)
    return spark.read.parquet(folder) if folder else None


def append_run(spark: SparkSession, name: str, run_id: str, rows: Callable[[], DataFrame]) -> DataFrame:
    """Store the rows of run ``run_id`` in table ``name`` once, however often the run is repeated; return them.

    A run that was stopped is computed and written anew; for a complete one, ``rows`` isn't called. ``run_id`` names a folder.
    """
    folder = table_dir(spark, name)
    path = f"{folder}/run_id={run_id}"
    if not _listed(spark, folder).get(f"run_id={run_id}"):
        rows().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
