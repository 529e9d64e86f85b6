"""Reading a table as a stream of its Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.sources.tables import SCHEMAS, table_path


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``root``.

    A table stored as one ``<name>.parquet`` file beside others is read from
    ``root`` with a file-name filter; a table folder is read as a whole. New
    files are picked up as they land.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(spark, root, name))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path.toString())
