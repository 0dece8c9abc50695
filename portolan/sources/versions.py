"""Stored tables that change together.

New data is written beside the old.  One last step publishes it: a small list that says in
which folders the current data of every table lies.  A reader therefore sees either all of
a change or nothing of it, also when a job stops part-way, and older versions stay readable.
Nothing is ever overwritten or deleted; which versions to keep is for the owner to decide.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from portolan.sources.tables import SchemaError, TableSpec, conform, write_table

ENTRIES = "table string, partition string, generation string"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as that system takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def table_folder(root: str, table: TableSpec) -> str:
    """Folder of a stored table under a root (``fact.arrivals`` -> ``root/fact/arrivals``)."""
    return f"{root.rstrip('/')}/" + table.name.replace(".", "/")


def versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the published versions under a root, oldest first."""
    fs, pattern = file_system(spark, f"{root.rstrip('/')}/_versions/*/_SUCCESS")
    return sorted(int(status.getPath().getParent().getName()) for status in fs.globStatus(pattern) or [])


class StoredTables:
    """The tables under a root as one version has them, and a change of them.

    What ``write`` and ``replace`` store is seen by this object at once, and by others
    after ``publish``.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        known = versions(spark, self.root)
        if version is not None and version not in known:
            raise SchemaError(f"{root}: no version {version}")
        self.version = version or max(known, default=0)
        self.generation = f"{self.version + 1}-{uuid.uuid4().hex[:12]}"
        self.entries: dict[str, dict[str, str]] = {}
        if self.version:
            path = f"{self.root}/_versions/{self.version}"
            for row in spark.read.schema(ENTRIES).json(path).collect():  # a row for each table or partition
                parts = self.entries.setdefault(row["table"], {})
                if row["generation"]:
                    parts[row["partition"]] = row["generation"]

        self.published = dict(self.entries)

    def __contains__(self, table: TableSpec) -> bool:
        return table.name in self.entries

    def _new_folder(self, table: TableSpec) -> tuple[str, str]:
        """A generation may write one table several times, so each write gets a number."""
        generation = f"{self.generation}-{uuid.uuid4().hex[:4]}"
        return generation, f"{table_folder(self.root, table)}/generation={generation}"

    def read(self, table: TableSpec) -> DataFrame:
        """A table conformed to its spec; of a table with single partitions only the current ones are opened."""
        if table not in self:
            raise SchemaError(f"{self.root}: {table.name} is not stored")
        base, parts = table_folder(self.root, table), self.entries[table.name]
        reader = self.spark.read.schema(table.schema)
        if "" in parts:
            return conform(reader.parquet(f"{base}/generation={parts['']}"), table)
        if not parts:
            return self.spark.createDataFrame([], table.schema)
        paths = [f"{base}/generation={generation}/{partition}" for partition, generation in parts.items()]
        return conform(reader.option("basePath", base).parquet(*paths), table)

    def write(self, df: DataFrame, table: TableSpec) -> DataFrame:
        """Store a table whole and return it as stored."""
        generation, folder = self._new_folder(table)
        write_table(df, folder, table)
        self.entries[table.name] = {"": generation}
        return self.read(table)

    def drop(self, table: TableSpec) -> None:
        """Leave a table out of the next version; its data stays with the earlier ones."""
        self.entries.pop(table.name, None)

    def replace(self, df: DataFrame, table: TableSpec, values: Sequence) -> DataFrame:
        """Store new content for the partitions with the given values; the others stay as they are.

        ``df`` holds all rows of these partitions.  A partition without rows vanishes.
        """
        column = table.partition_cols[0]
        generation, folder = self._new_folder(table)
        write_table(df, folder, table)
        parts = dict(self.entries.get(table.name, {}))
        for value in values:
            parts.pop(f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}", None)
        fs, path = file_system(self.spark, folder)
        names = (status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory())
        parts |= {name: generation for name in names if name.startswith(f"{column}=")}
        self.entries[table.name] = parts
        return self.read(table)

    def publish(self) -> int:
        """Make the change, if there is one, the current version, and return its number.

        Fails if another change was published meanwhile: it would be lost.
        """
        if self.entries == self.published:
            return self.version
        rows = [(table, part, generation) for table, parts in self.entries.items() for part, generation in parts.items()]
        rows += [(table, None, None) for table, parts in self.entries.items() if not parts]
        number = max(versions(self.spark, self.root), default=0)
        if number > self.version:
            raise RuntimeError(f"{self.root}: version {number} was published since version {self.version} was read")
        entries = self.spark.createDataFrame(rows, ENTRIES).coalesce(1)
        # An unfinished list of a stopped job has no _SUCCESS file and is written anew.
        entries.write.mode("overwrite").json(f"{self.root}/_versions/{number + 1}")
        self.version, self.published = number + 1, dict(self.entries)
        self.generation = f"{self.version + 1}-{uuid.uuid4().hex[:12]}"
        return self.version
