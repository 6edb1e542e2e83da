"""Written tables that are replaced by adding a version, never by deleting files.

A table is a folder. Each write adds a Parquet folder ``version=<stamp>`` and a
line naming it in ``_versions``; readers take the newest listed version. Older
versions stay in place for the owner of the storage to expire, so a crashed
write never leaves the table half-replaced.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _new_version() -> str:
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def write_table_version(df: DataFrame, table_root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the new current version of the table at ``table_root``.

    Returns the folder of the version written.
    """
    root = table_root.rstrip("/")
    version = _new_version()
    path = f"{root}/version={version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").text(
        f"{root}/_versions"
    )
    return path


def latest_version_path(spark: SparkSession, table_root: str) -> str | None:
    """Folder of the newest version of a table, or None if nothing was written."""
    root = table_root.rstrip("/")
    newest = _listed_versions(spark, root).agg(F.max("value").alias("v")).first()
    if newest is None or newest["v"] is None:
        return None
    return f"{root}/version={newest['v']}"


def all_version_paths(spark: SparkSession, table_root: str) -> list[str]:
    """Folders of all versions, oldest first, for tables whose versions add to one another."""
    root = table_root.rstrip("/")
    return [f"{root}/version={r['value']}" for r in _listed_versions(spark, root).distinct().orderBy("value").collect()]


def _listed_versions(spark: SparkSession, root: str) -> DataFrame:
    return read_if_written(spark, f"{root}/_versions", StructType().add("value", "string"), "text")


def read_if_written(spark: SparkSession, path: str, schema: StructType, form: str = "parquet") -> DataFrame:
    """The files at ``path``, or no rows if nothing was written there. Other read errors are raised."""
    try:
        return spark.read.schema(schema).format(form).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest version of a table written with ``write_table_version``."""
    path = latest_version_path(spark, table_root)
    if path is None:
        raise FileNotFoundError(f"no table version under {table_root}")
    return spark.read.parquet(path)
