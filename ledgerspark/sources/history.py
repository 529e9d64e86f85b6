"""Tables that keep their past: whole copies, change files beside them, and commits.

A store is a folder that holds several tables. A table begins as a whole copy, which may
lie anywhere. New rows and edits are written as small files beside it, and reading merges them
over the copy, so an edit of ten rows writes ten rows. Every write ends with a commit: a
list of all files that count, for all tables at once. Files without a commit do not
count, so a write that stops midway leaves every table as it was.

Versions are rising numbers. Any version stays readable, also after `compact`, which
writes a new whole copy for the versions to come. A store has one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.sources.snapshots import read_latest, versions, write_version

COMMIT = "name string, path string, kind string, version bigint"
WHOLE, NEW, EDITED = "whole", "new", "edited"  # what a file holds: a whole table, more rows of it, changed rows


def _files(spark: SparkSession, store: str) -> list:
    listed = read_latest(spark, f"{store}/commits", COMMIT)
    return [] if listed is None else listed.collect()


def _commit(spark: SparkSession, store: str, added: list[tuple]) -> None:
    done = versions(spark, f"{store}/commits")
    rows = [tuple(r) for r in _files(spark, store)] + added
    write_version(spark.createDataFrame(rows, COMMIT).coalesce(1), f"{store}/commits", done[-1] + 1 if done else 0)


def _written(rows: DataFrame, store: str, name: str) -> str:
    path = f"{store}/{name}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return path


def latest_version(spark: SparkSession, store: str) -> int:
    """The newest version of any table in the store, -1 if it is empty."""
    return max((f.version for f in _files(spark, store)), default=-1)


def replace_tables(spark: SparkSession, store: str, tables: dict[str, DataFrame | str], version: int | None = None) -> None:
    """Give several tables a new whole state at once, by default as the next version.

    A path in place of rows takes the Parquet files there as they are, without a copy.
    """
    version = latest_version(spark, store) + 1 if version is None else version
    paths = {name: rows if isinstance(rows, str) else _written(rows, store, name) for name, rows in tables.items()}
    _commit(spark, store, [(name, path, WHOLE, version) for name, path in paths.items()])


def append_rows(spark: SparkSession, store: str, tables: dict[str, DataFrame]) -> None:
    """Add rows with new ids to several tables at once, as the next version."""
    version = latest_version(spark, store) + 1
    _commit(spark, store, [(name, _written(rows, store, name), NEW, version) for name, rows in tables.items()])


def append_edits(spark: SparkSession, store: str, edits: dict[str, DataFrame]) -> None:
    """Add versions of several tables at once, storing only their changed rows.

    `edits` has, per table, its columns with the new values, `deleted` and `version`; an id
    stands once in a version. The versions must be newer than all that the store has.
    """
    before = latest_version(spark, store)
    added = []
    for name, rows in edits.items():
        path = _written(rows, store, name)
        first, last = spark.read.parquet(path).agg(F.min("version"), F.max("version")).first()
        if first is None:
            continue
        if first <= before:
            raise ValueError(f"{name}: version {first} is not newer than {before}")
        added.append((name, path, EDITED, last))
    if added:
        _commit(spark, store, added)


def read_edits(spark: SparkSession, store: str, name: str) -> DataFrame | None:
    """All stored changed rows of a table, None if there are none."""
    paths = [f.path for f in _files(spark, store) if f.name == name and f.kind == EDITED]
    return spark.read.parquet(*paths) if paths else None


def read_version(spark: SparkSession, store: str, name: str, version: int | None = None) -> DataFrame:
    """A table as of `version`, by default the newest. Its unchanged rows are read without a shuffle
    as long as the changed ids are few enough to broadcast."""
    files = [f for f in _files(spark, store) if f.name == name]
    wholes = [f for f in files if f.kind == WHOLE and (version is None or f.version <= version)]
    if not wholes:
        raise ValueError(f"{store} has no {name} as of version {version}")
    whole = max(wholes, key=lambda f: f.version)
    table = spark.read.parquet(whole.path)
    later = [f for f in files if f.version > whole.version]
    new = [f.path for f in later if f.kind == NEW and (version is None or f.version <= version)]
    if new:
        table = table.union(spark.read.parquet(*new).select(table.columns))
    # A file of edits may hold several versions; its own is the last of them.
    edited = [f.path for f in later if f.kind == EDITED]
    if not edited:
        return table
    edits = spark.read.parquet(*edited).where(F.col("version") > whole.version)
    if version is not None:
        edits = edits.where(F.col("version") <= version)
    last = edits.groupBy("id").agg(F.max_by(F.struct("deleted", *table.columns), "version").alias("row"))
    changed = last.where("not row.deleted").select("row.*").select(table.columns)
    return table.join(last.select("id"), "id", "left_anti").select(table.columns).union(changed)


def compact(spark: SparkSession, store: str, names: list[str] | None = None) -> None:
    """Merge new and edited rows of each table, or of `names`, into a new whole copy for later reads.

    Older versions keep their files.
    """
    files = [f for f in _files(spark, store) if names is None or f.name in names]
    merged = []
    for name in sorted({f.name for f in files}):
        newest = max((f.version for f in files if f.name == name))
        if newest > max(f.version for f in files if f.name == name and f.kind == WHOLE):
            merged.append((name, _written(read_version(spark, store, name), store, name), True, newest))
    if merged:
        _commit(spark, store, merged)
