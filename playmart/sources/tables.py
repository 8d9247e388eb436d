"""A versioned Parquet table in the Spark catalog that can be overwritten safely.

An in-place overwrite deletes the old data before the new data is written. Instead, each rewrite
goes to a new `version=N` directory and is committed with a marker file before the catalog location
is updated. A failed write leaves the previous version current, and a session without a metastore
resolves the current versions from the markers. Concurrent writers are not supported.
"""

import random
import re
from collections.abc import Collection
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from playmart.folders import Folder
from playmart.functions.instants import month_start
from playmart.schema import MONTH_COLUMN, Table, to_ddl

# Commit markers: a version replaces either the whole table or only the partitions it contains.
_WHOLE_TABLE_MARKER = "_WHOLE_TABLE"
_PARTIAL_TABLE_MARKER = "_SOME_MONTHS"


class StoredTable:
    """A table registered under the qualified `name`, with its versions stored in `folder`."""

    def __init__(self, definition: Table, name: str, folder: Folder):
        self._definition = definition
        self._name = name
        self._folder = folder
        self._spark = folder.spark
        self._own_versions: list[Folder] = []

    def create(self) -> None:
        """Register the table in the catalog over any existing data. Fails if already registered."""
        if not self._current_versions():
            self._next_version().mark(_WHOLE_TABLE_MARKER)
        self._spark.sql(
            f"CREATE TABLE {self._name} ({to_ddl(self._definition.columns)}) USING parquet "
            + (
                f"PARTITIONED BY ({MONTH_COLUMN}) "
                if self._definition.partitions
                else ""
            )
            + f"LOCATION {sql_literal(self._base().path)}"
        )
        self._add_partitions()

    def attach(self) -> None:
        """Create the catalog entry, or sync it in case an interrupted writer left it stale."""
        if self._spark.catalog.tableExists(self._name):
            self._repoint()
        else:
            self.create()

    def drop(self) -> None:
        """Drop the table if it exists. A recreated table starts empty."""
        self._spark.sql(f"DROP TABLE IF EXISTS {self._name}")
        if self._folder.exists():
            self._next_version().mark(_WHOLE_TABLE_MARKER)

    def read(self, months: Collection[date] | None = None) -> DataFrame:
        """Read the current rows, optionally only those whose `start_time` falls in `months`.

        Each month is identified by its first day. Other partitions are pruned before file listing.
        """
        reader = self._spark.read.schema(to_ddl(self._definition.columns))
        if not self._definition.partitions:
            df = reader.parquet(self._base().path)
            return (
                df
                if months is None
                else df.filter(month_start("start_time").isin(*months))
            )
        selected_months = (
            None if months is None else {month.isoformat() for month in months}
        )
        paths = [
            self._month_folder(version, month).path
            for month, version in self._month_versions().items()
            if selected_months is None or month in selected_months
        ]
        df = reader.option("basePath", self._folder.path).parquet(*paths)
        return df.select(*self._definition.columns)

    def append(self, df: DataFrame) -> int:
        """Append `df` and return the number of rows written."""
        metrics = Observation()
        df = conform_to_schema(df, self._definition).observe(
            metrics, count("*").alias("rows")
        )
        if self._definition.partitions:
            target = self._folder
            writer = self._with_versions(df).write.partitionBy("version", MONTH_COLUMN)
        else:
            target, writer = self._base(), df.write
        # With a shared attempt id, this job would also commit a killed job's pending output.
        attempt_id = random.SystemRandom().randrange(1, 2**31)
        writer = writer.option("mapreduce.job.application.attempt.id", attempt_id)
        writer.mode("append").parquet(target.path)
        self._add_partitions()
        self._spark.catalog.refreshTable(self._name)
        return metrics.get["rows"]

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table. `df` may be derived from the table itself.

        The previous version is retained for active readers. Older versions written by this
        instance are deleted so that they do not accumulate in a long-running stream.
        """
        self._own_versions.append(self._write_version(df, _WHOLE_TABLE_MARKER))
        if len(self._own_versions) > 2:
            self._own_versions.pop(0).remove()

    def replace_months(self, df: DataFrame, months: Collection[date]) -> None:
        """Atomically overwrite `months` with `df`, which must cover exactly those months."""
        if not months:
            return
        if self._definition.partitions:
            self._write_version(df, _PARTIAL_TABLE_MARKER)
        else:
            unchanged_df = self.read().filter(~month_start("start_time").isin(*months))
            self.replace(
                unchanged_df.unionByName(conform_to_schema(df, self._definition))
            )

    def file_sizes(
        self, months: Collection[date] | None = None
    ) -> dict[date | None, list[int]]:
        """Return current data file sizes in bytes, keyed by month (None if unpartitioned)."""
        if not self._definition.partitions:
            return {None: self._base().data_file_sizes()}
        return {
            date.fromisoformat(month): self._month_folder(
                version, month
            ).data_file_sizes()
            for month, version in sorted(self._month_versions().items())
            if months is None or date.fromisoformat(month) in months
        }

    def superseded(self) -> list[str]:
        """Return the paths of superseded versions and partitions, without deleting them."""
        current_versions = self._current_versions()
        month_versions = self._month_versions()
        unused = [
            self._version(number)
            for number in self._versions()
            if number not in current_versions
        ]
        unused += [
            self._month_folder(number, month)
            for number in current_versions
            for month in self._months_in(number)
            if month_versions[month] != number
        ]
        return [folder.path for folder in unused]

    def _write_version(self, df: DataFrame, marker: str) -> Folder:
        version = self._next_version()
        writer = conform_to_schema(df, self._definition).write.partitionBy(
            *self._definition.partitions
        )
        writer.parquet(version.path)
        version.mark(marker)
        self._repoint()
        return version

    def _with_versions(self, df: DataFrame) -> DataFrame:
        """Add a `version` column with the current version of each row's month partition."""
        base_version = self._current_versions()[0]
        version_overrides = [
            when(col(MONTH_COLUMN) == month, version)
            for month, version in self._month_versions().items()
            if version != base_version
        ]
        return df.withColumn("version", coalesce(*version_overrides, lit(base_version)))

    def _repoint(self) -> None:
        alter_sql = f"ALTER TABLE {self._name}"
        base_dir = self._base()
        if catalog_location(self._spark, f"TABLE EXTENDED {self._name}") != base_dir:
            if self._definition.partitions:
                self._spark.sql(f"DROP TABLE {self._name}")
                self.create()
            else:
                self._spark.sql(
                    f"{alter_sql} SET LOCATION {sql_literal(base_dir.path)}"
                )
        self._add_partitions()
        for latest_version in self._current_versions()[1:][-1:]:
            for month in self._months_in(latest_version):
                path = sql_literal(self._month_folder(latest_version, month).path)
                self._spark.sql(
                    f"{alter_sql} PARTITION ({MONTH_COLUMN} = '{month}') SET LOCATION {path}"
                )
        self._spark.catalog.refreshTable(self._name)

    def _add_partitions(self) -> None:
        partitions = [
            f"PARTITION ({MONTH_COLUMN} = '{month}') "
            f"LOCATION {sql_literal(self._month_folder(version, month).path)}"
            for month, version in self._month_versions().items()
        ]
        if partitions:
            self._spark.sql(
                f"ALTER TABLE {self._name} ADD IF NOT EXISTS {' '.join(partitions)}"
            )

    def _versions(self) -> list[int]:
        matches = (
            re.fullmatch(r"version=([0-9]+)", name) for name in self._folder.names()
        )
        return sorted(int(match[1]) for match in matches if match)

    def _current_versions(self) -> list[int]:
        """Return the latest whole-table version, followed by any later partial versions."""
        partial_versions = []
        for number in reversed(self._versions()):
            if (self._version(number) / _WHOLE_TABLE_MARKER).exists():
                return [number, *partial_versions]
            if (self._version(number) / _PARTIAL_TABLE_MARKER).exists():
                partial_versions.insert(0, number)
        return []

    def _month_versions(self) -> dict[str, int]:
        if not self._definition.partitions:
            return {}
        return {
            month: n for n in self._current_versions() for month in self._months_in(n)
        }

    def _months_in(self, version: int) -> list[str]:
        names = self._version(version).names()
        return [
            name.split("=")[1] for name in names if name.startswith(f"{MONTH_COLUMN}=")
        ]

    def _month_folder(self, version: int, month: str) -> Folder:
        return self._version(version) / f"{MONTH_COLUMN}={month}"

    def _version(self, number: int) -> Folder:
        return self._folder / f"version={number}"

    def _base(self) -> Folder:
        return self._version(self._current_versions()[0])

    def _next_version(self) -> Folder:
        return self._version(max(self._versions(), default=0) + 1)


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select, order and cast columns by name to match the table schema, dropping any extras."""
    exprs = {name: f"`{name}`" for name in table.columns}
    exprs |= {name: "NULL" for name in table.optional if name not in df.columns}
    if table.partitions and MONTH_COLUMN not in df.columns:
        exprs[MONTH_COLUMN] = "trunc(to_date(start_time), 'month')"
    return df.selectExpr(
        *(
            f"CAST({exprs[name]} AS {dtype}) AS `{name}`"
            for name, dtype in table.columns.items()
        )
    )


def catalog_location(spark: SparkSession, target: str) -> Folder:
    """Return the location reported by `DESCRIBE <target>`."""
    details = {row[0]: row[1] for row in spark.sql(f"DESCRIBE {target}").collect()}
    return Folder(spark, unquote(details["Location"])).absolute()


def sql_literal(text: str) -> str:
    """Quote `text` as a SQL string literal, for clauses that do not support parameter binding."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
