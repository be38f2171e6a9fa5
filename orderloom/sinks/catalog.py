"""Published tables with atomic commits, built on Spark's catalog and Parquet writer.

Readers query a view. A load writes to a new folder, registers a new external table over that
folder and the unchanged partitions, and then repoints the view. Only the last step is visible, so
readers see either the old data and schema or the new, never a mix. The cost of a load scales with
the data it changes rather than the size of the table.

Each table supports one writer at a time. Table definitions live in the catalog, so jobs that
resume in a later session need a metastore.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from orderloom.filesystem import HadoopDirectory, generate_unique_id
from orderloom.functions.quoting import literal, quoted
from orderloom.operators.conform import select_ordered
from orderloom.scratch import new_scratch_folder
from orderloom.session import WIDE_ROW_SETTINGS, default_settings
from orderloom.sinks.partitioning import NULL_PARTITION, Partitioning

_LOAD_COLUMN = "load_folder"
_PROPERTY_PREFIX = "orderloom."
_VERSION_ID_PATTERN = re.compile(r"__([0-9]{14}_[0-9a-f]+)`\s*\Z")
# Limit each task to one input file, so its rows share a partition and are written without a sort.
_PER_FILE_SETTINGS = {
    **WIDE_ROW_SETTINGS,
    "spark.sql.files.openCostInBytes": "1g",
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}


class Database:
    """A catalog database and the root folder for its tables, exports, quarantine and job state.

    The database is created if it does not exist; existing data is never modified.
    """

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self.folder = HadoopDirectory(spark, location).absolute()
        if not spark.catalog.databaseExists(quoted(name)):
            if self.state_folder.exists():
                raise ValueError(
                    f"{location} holds the progress of jobs whose tables this catalog does not"
                    " know; use the metastore they ran with, or another location"
                )
            path = literal(self.folder.path)
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION {path}")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Database:
        """Create an empty database under the session's checkpoint directory."""
        return cls(
            spark,
            f"scratch_{generate_unique_id()}",
            new_scratch_folder(spark, "database").path,
        )

    @property
    def state_folder(self) -> HadoopDirectory:
        """The folder for streaming checkpoints and progress markers."""
        return self.folder / "state"

    def qualified(self, name: str) -> str:
        return f"{quoted(self.name)}.{quoted(name)}"

    def table(
        self,
        name: str,
        schema: StructType | str,
        partitioning: Partitioning | None = None,
    ) -> Table:
        """Open a table, creating an empty one with ``schema`` if it does not exist."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        nulls = [
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {quoted(f.name)}"
            for f in schema
        ]
        self.create_view(name, f"SELECT {', '.join(nulls)} WHERE false")
        return Table(self, name, partitioning)

    def existing_table(self, name: str) -> Table:
        """Open an existing table, inferring its partitioning from the stored partition paths."""
        table = Table(self, name, None)
        for partition_col in _parse_partition_columns(table.version().paths) - {""}:
            table.partitioning = Partitioning.named(partition_col, table.read().columns)
        return table

    def create_view(self, name: str, query: str) -> None:
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.qualified(name)} AS {query}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))


@dataclass(frozen=True)
class Version:
    """The external table backing a view: its load ID, partition paths and commit metadata."""

    id: str = ""
    paths: frozenset[str] = frozenset()
    notes: Mapping[str, str] = field(default_factory=dict)


class Table:
    """A published table. Write to it through :mod:`orderloom.sinks.loads`."""

    def __init__(
        self, database: Database, name: str, partitioning: Partitioning | None
    ):
        self.database = database
        self.spark = database.spark
        self.name = name
        self.qualified_name = database.qualified(name)
        self.partitioning = partitioning
        self.folder = database.folder / "tables" / name
        self._own_paths: set[str] = set()
        self._abandoned: HadoopDirectory | None = None

    def read(self) -> DataFrame:
        """Read the current version. The result stays readable through one more load."""
        return self.spark.table(self.qualified_name)

    def read_since(self, start: datetime) -> DataFrame:
        """Read a time-partitioned table from ``start`` onward, pruning older partitions."""
        return self._read_where(self.partitioning.since(start))

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given ``partitions``, pruning all others."""
        return self._read_where(self.partitioning.selects(partitions))

    def require_layout(self, version: Version | None = None) -> None:
        """Raise if the stored partitioning differs, e.g. because another job owns the table."""
        expected = self.partitioning.name if self.partitioning else ""
        for actual in _parse_partition_columns((version or self.version()).paths) - {
            expected
        }:
            raise ValueError(
                f"{self.qualified_name} is partitioned by {actual or None}"
            )

    def offer_labelled(self, labels: Mapping[str, str]) -> None:
        """Create the view ``<name>_labelled``, with columns aliased according to ``labels``."""
        columns = ", ".join(
            f"{quoted(name)} AS {quoted(label)}" for name, label in labels.items()
        )
        query = f"SELECT {columns} FROM {self.qualified_name}"
        self.database.create_view(f"{self.name}_labelled", query)

    def unused_folders(self) -> list[str]:
        """List orphaned load folders that neither the current nor the previous version references.

        The library only deletes files written in the same run, so these require external cleanup.
        Do not call this while a load is in progress.
        """
        current = self.version()
        paths = current.paths | self._version(current.notes.get("previous", "")).paths
        used = set(map(_parse_load_folder, paths))
        return [
            (self.folder / name).path
            for name in self.folder.subfolders()
            if name not in used
        ]

    def version(self) -> Version:
        return self._version(self._version_id())

    @contextmanager
    def load(self) -> Iterator[Load]:
        """Start a load. Its files are removed unless it is committed inside the block."""
        if self._abandoned:
            # Straggler tasks from a failed load may have recreated its folder after cleanup.
            self._abandoned.remove()
        load = Load(self)
        try:
            yield load
        finally:
            self._abandoned = None if load.may_be_visible else load.folder
            if self._abandoned:
                self._abandoned.remove()

    def _read_where(self, condition: Column) -> DataFrame:
        published_df = self.read()
        version_id = self._version_id()
        if not version_id:
            return published_df
        df = self.spark.table(self._version_name(version_id))
        return select_ordered(df.filter(condition), published_df.columns)

    def _version(self, version_id: str) -> Version:
        if not version_id:
            return Version()
        name = self._version_name(version_id)
        partitions = self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
        notes = {
            k.removeprefix(_PROPERTY_PREFIX): v
            for k, v in properties
            if _PROPERTY_PREFIX in k
        }
        return Version(version_id, frozenset(row[0] for row in partitions), notes)

    def _version_name(self, version_id: str) -> str:
        return self.database.qualified(f"{self.name}__{version_id}")

    def _version_id(self) -> str:
        view_ddl = self.spark.sql(f"SHOW CREATE TABLE {self.qualified_name}").collect()[
            0
        ][0]
        match = _VERSION_ID_PATTERN.search(view_ddl)
        if not match and not view_ddl.rstrip().endswith("WHERE false"):
            raise ValueError(
                f"{self.qualified_name} exists but was not created by this library"
            )
        return match[1] if match else ""

    def _retire(
        self, previous: Version, current_paths: set[str], written_paths: set[str]
    ) -> None:
        """Expire versions older than ``previous``, which is retained for in-flight readers.

        Only folders written by this instance are deleted; dropping an external table keeps its data.
        """
        if previous.notes.get("previous"):
            self.spark.sql(
                f"DROP TABLE IF EXISTS {self._version_name(previous.notes['previous'])}"
            )
        unused = self._own_paths - current_paths - previous.paths
        self._own_paths = (self._own_paths - unused) | written_paths
        emptied_loads = set(map(_parse_load_folder, unused)) - set(
            map(_parse_load_folder, self._own_paths)
        )
        for path in unused | emptied_loads:
            (self.folder / path).remove()


class Load:
    """An atomic table update: read existing partitions, stage their replacements, then commit."""

    def __init__(self, table: Table):
        self._table = table
        self._id = generate_unique_id()
        self.written: set[str] = set()
        self.base = table.version()
        self.schema = table.read().schema
        self.folder = table.folder / f"{_LOAD_COLUMN}={self._id}"
        self.may_be_visible = False

    def stored(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the load's base version, optionally restricted to ``partitions``."""
        if not self.base.paths or (
            partitions is not None and not self._paths_of(partitions)
        ):
            return self._table.read().filter("false")
        df = self._table.spark.table(self._table._version_name(self.base.id))
        if partitions is not None:
            df = df.filter(self._table.partitioning.selects(partitions))
        return select_ordered(df, self.schema.names)

    def stored_in(self, paths: Collection[str]) -> DataFrame:
        """Read the given partition ``paths`` from the load's base version."""
        partitioning = self._table.partitioning
        partitions_by_load = defaultdict(list)
        for path in paths:
            partitions_by_load[_parse_load_folder(path).partition("=")[2]].append(
                parse_partition(path)
            )
        predicates = [
            f"{_LOAD_COLUMN} = {literal(load_id)} AND ({partitioning.test(values) if partitioning else True})"
            for load_id, values in partitions_by_load.items()
        ]
        df = self._table.spark.table(self._table._version_name(self.base.id))
        return select_ordered(df.filter(" OR ".join(predicates)), self.schema.names)

    def write(
        self,
        rows: DataFrame,
        omit: Collection[str] = (),
        gather: bool = True,
        sort_by: Sequence[str] = (),
        **metrics: Column,
    ) -> dict:
        """Stage ``rows`` and return the observed ``metrics``, plus the row count as ``rows``.

        Columns in ``omit`` are available to the metrics but are not written. ``gather`` rebalances
        the data into few files per partition, splitting skewed partitions across tasks. Files are
        sorted by ``sort_by`` so that filters on those columns can skip most row groups.
        """
        self.schema = StructType([f for f in rows.schema if f.name not in omit])
        partitioning = self._table.partitioning
        partition_cols = [partitioning.name] if partitioning else []
        if partitioning:
            rows = rows.withColumn(partitioning.name, partitioning.value())
            rows = rows.hint("rebalance", *partition_cols) if gather else rows
        if sort_by:
            rows = rows.sortWithinPartitions(*partition_cols, *sort_by)
        observation = Observation()
        metrics = {"rows": count(lit(1)), **metrics}
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
        self.folder.write(rows.drop(*omit), *partition_cols)
        observed_metrics = observation.get
        if observed_metrics["rows"]:
            subdirs = (
                [f"/{name}" for name in self.folder.subfolders() if "=" in name]
                if partition_cols
                else [""]
            )
            self.written = {f"{_LOAD_COLUMN}={self._id}{path}" for path in subdirs}
        return observed_metrics

    def carry_over(self, rows: DataFrame) -> None:
        """Append filtered :meth:`stored` rows of a partitioned table. Call after :meth:`write`.

        The rows are already clustered and sorted, so each file is rewritten without a shuffle.
        """
        partitioning = self._table.partitioning
        rows = rows.withColumn(partitioning.name, partitioning.value())
        with default_settings(rows.sparkSession, _PER_FILE_SETTINGS):
            rows.write.mode("append").partitionBy(partitioning.name).parquet(
                self.folder.path
            )
        subdirs = [name for name in self.folder.subfolders() if "=" in name]
        self.written = {f"{_LOAD_COLUMN}={self._id}/{name}" for name in subdirs}

    def commit(
        self,
        replacing: Collection[str] | None = None,
        folders: Collection[str] = (),
        **notes: str,
    ) -> None:
        """Publish the staged rows, overwriting the partitions in ``replacing`` (default: all).

        Individual paths in ``folders`` are also replaced. ``notes`` holds commit metadata, such as
        a streaming batch ID, and is published atomically with the data.
        """
        table, spark = self._table, self._table.spark
        retained_paths = (
            set() if replacing is None else self.base.paths - self._paths_of(replacing)
        )
        paths = {*retained_paths.difference(folders), *self.written}
        name = table._version_name(self._id)
        self._register(
            name, paths, {**self.base.notes, **notes, "previous": self.base.id}
        )
        if table._version_id() != self.base.id:
            spark.sql(f"DROP TABLE {name}")
            raise RuntimeError(
                f"another writer changed {table.qualified_name} during this load"
            )
        self.may_be_visible = True
        columns = ", ".join(map(quoted, self.schema.names))
        spark.sql(f"ALTER VIEW {table.qualified_name} AS SELECT {columns} FROM {name}")
        table._retire(self.base, paths, self.written)

    def _paths_of(self, partitions: Collection[str]) -> set[str]:
        self._table.require_layout(self.base)
        return {path for path in self.base.paths if parse_partition(path) in partitions}

    def _register(
        self, name: str, paths: Collection[str], notes: Mapping[str, str]
    ) -> None:
        table = self._table
        partitioning = self._table.partitioning
        types = {f.name: f.dataType.simpleString() for f in self.schema} | {
            _LOAD_COLUMN: "string"
        }
        partition_cols = [_LOAD_COLUMN]
        if partitioning:
            types.setdefault(partitioning.name, "date")
            partition_cols.append(partitioning.name)
        properties = [
            f"{literal(_PROPERTY_PREFIX + k)} = {literal(v)}" for k, v in notes.items()
        ]
        table.spark.sql(
            f"CREATE TABLE {name} ({', '.join(f'{quoted(n)} {t}' for n, t in types.items())})"
            f" USING parquet PARTITIONED BY ({', '.join(map(quoted, partition_cols))})"
            f" LOCATION {literal(table.folder.path)} TBLPROPERTIES ({', '.join(properties)})"
        )
        if paths:
            table.spark.sql(
                f"ALTER TABLE {name} ADD {' '.join(map(_partition_clause, paths))}"
            )


def parse_partition(path: str) -> str:
    """Return the partition value of a table-relative path, or an empty string if unpartitioned."""
    return path.partition("/")[2].partition("=")[2]


def _parse_partition_columns(paths: Collection[str]) -> set[str]:
    return {path.partition("/")[2].partition("=")[0] for path in paths}


def _parse_load_folder(path: str) -> str:
    return path.partition("/")[0]


def _partition_clause(path: str) -> str:
    pairs = (segment.split("=") for segment in path.split("/"))
    values = (
        f"{quoted(k)} = {'NULL' if v == NULL_PARTITION else literal(v)}"
        for k, v in pairs
    )
    return f"PARTITION ({', '.join(values)})"
