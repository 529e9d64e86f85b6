"""Versioned Parquet snapshots: an updatable table on plain files.

A table is a folder of versions ``v=<n>``; each version is a complete copy
written once, and readers take the highest version that finished (its
``_SUCCESS`` marker exists). Writing version n again replaces only version n,
so a replayed streaming batch is idempotent. Paths go through Hadoop's
FileSystem API, so the folder may live on any shared file system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def versions(spark: SparkSession, path: str) -> list[int]:
    """Finished versions of the table at ``path``, in increasing order."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(_PREFIX) and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/{_PREFIX}{version:012d}"


def read_latest(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame | None:
    """The newest finished version (below ``before`` when given), or None."""
    vs = [v for v in versions(spark, path) if before is None or v < before]
    if not vs:
        return None
    return spark.read.schema(schema).parquet(version_path(path, vs[-1]))


def write_version(df: DataFrame, path: str, version: int) -> None:
    """Write ``df`` as version ``version``; rewriting a version replaces only it."""
    df.write.mode("overwrite").parquet(version_path(path, version))


def drop_version(spark: SparkSession, path: str, version: int) -> None:
    """Remove one version; for the writer that made it, once newer ones are complete."""
    fs, folder = _fs(spark, version_path(path, version))
    fs.delete(folder, True)


def upsert_version(batch: DataFrame, path: str, version: int, keys: list[str], schema: str) -> None:
    """New version = previous version with ``batch`` rows replacing rows of equal keys."""
    spark = batch.sparkSession
    previous = read_latest(spark, path, schema, before=version)
    merged = batch if previous is None else previous.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
    write_version(merged, path, version)


def write_table(df: DataFrame, path: str) -> None:
    """Write a new table snapshot to a fresh path; never over a path being read."""
    df.write.mode("errorifexists").parquet(path)
