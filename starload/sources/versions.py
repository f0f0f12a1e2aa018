"""Tables whose new versions replace old ones in one step.

A folder of numbered manifests says what readers see. A change writes its data
first and the next manifest last, so a run that stops half-way leaves readers
with everything as it was. One manifest can switch several tables together.
Manifests are never changed: two writers can't take the same number, and one
that was cut short is passed over.

Old versions stay where they are. Readers that opened them can go on, and a
clean-up by age can remove them later.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


def fs_path(spark: SparkSession, path: str):
    """A Hadoop path and its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = fs_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, in order; none if it is missing."""
    p, fs = fs_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def read_manifest(spark: SparkSession, folder: str) -> tuple[int, dict]:
    """Number and content of the newest whole manifest; ``(0, {})`` without one."""
    read = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString
    for name in reversed(list_names(spark, folder)):
        p, fs = fs_path(spark, f"{folder}/{name}")
        stream = fs.open(p)
        try:
            return int(name.removesuffix(".json")), json.loads(read(stream, "UTF-8"))
        except ValueError:  # cut short, or not a manifest
            continue
        finally:
            stream.close()
    return 0, {}


def write_manifest(spark: SparkSession, folder: str, after: int, content: dict) -> None:
    """Make ``content`` what readers see, given that they saw manifest ``after``.
    Fails if another change came first."""
    names = [n for n in list_names(spark, folder) if n.removesuffix(".json").isdigit()]
    newest = max((int(n.removesuffix(".json")) for n in names), default=0)
    if read_manifest(spark, folder)[0] != after:
        raise RuntimeError(f"another change was made in {folder}")
    p, fs = fs_path(spark, f"{folder}/{newest + 1:012d}.json")
    out = fs.create(p, False)
    out.write(bytearray(json.dumps(content).encode("utf-8")))
    out.close()


def current_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Path of each table's current version under ``root``."""
    return read_manifest(spark, f"{root}/_manifests")[1]


def switch_tables(spark: SparkSession, root: str, paths: dict[str, str]) -> None:
    """Make ``paths`` the current versions of their tables, all at once."""
    number, tables = read_manifest(spark, f"{root}/_manifests")
    write_manifest(spark, f"{root}/_manifests", number, tables | paths)


def write_versions(root: str, tables: dict[str, DataFrame]) -> dict[str, str]:
    """Write new versions of tables and return their paths. Readers don't see them yet."""
    paths = {name: f"{root}/{name}/{uuid.uuid4().hex}" for name in tables}
    for name, rows in tables.items():
        rows.write.parquet(paths[name])
    return paths


def publish_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> None:
    """Write new versions of tables and switch readers to all of them together."""
    switch_tables(spark, root, write_versions(root, tables))


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(current_tables(spark, root)[name])
