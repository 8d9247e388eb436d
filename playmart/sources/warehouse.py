"""The warehouse: a catalog database of Parquet tables that Spark SQL can query by name.

Tables are stored under `<location>/<name>/<generation>`. Every reset starts a new generation, so
the database never reuses a directory that contains other data.
"""

import re
from collections.abc import Collection, Mapping
from dataclasses import asdict, fields
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from playmart.folders import Folder
from playmart.operators.joins import union_all
from playmart.schema import LOADED_FILES, QUARANTINE, Layout
from playmart.scratch import new_database
from playmart.session import run_concurrently
from playmart.sources.tables import StoredTable, catalog_location, sql_literal

_READY_MARKER = "_READY"


class UnusableName(ValueError):
    """A database name is malformed, or belongs to a database elsewhere."""


class Warehouse:
    """The five star-schema tables, plus quarantine and loaded-files tables created on demand.

    Use `open`, `reset` or `scratch` to get an instance.
    """

    def __init__(self, name: str, home: Folder, layout: Layout):
        self.spark = home.spark
        self.name = name
        self.home = home
        self.layout = layout
        self.star = layout.star
        self._tables = {
            table.name: StoredTable(
                table, self.qualified(table.name), home / table.name
            )
            for table in (*self.star.values(), QUARANTINE, LOADED_FILES)
        }
        self._attached: set[str] = set()

    @classmethod
    def open(
        cls, spark: SparkSession, name: str, location: str, create: bool = False
    ) -> "Warehouse":
        """Open the warehouse at `location`. If it is missing and `create` is set, create it empty."""
        root_dir = _generations_root(spark, name, location)
        generation_dir = _latest_generation(root_dir)
        if generation_dir is None and not create:
            raise FileNotFoundError(f"There is no warehouse {name} at {location}")
        generation_dir = generation_dir or _start_generation(root_dir, Layout())
        entries = generation_dir.names()
        layout = Layout(
            **{option.name: f"_{option.name}" in entries for option in fields(Layout)}
        )
        warehouse = cls(name, generation_dir, layout)
        warehouse._create_database()
        for table in warehouse._tables:
            if table in warehouse.star or table in entries:
                warehouse.table(table)
        return warehouse

    @classmethod
    def reset(
        cls, spark: SparkSession, name: str, location: str, layout: Layout = Layout()
    ) -> "Warehouse":
        """Drop the database with its tables and data, if present, and recreate it empty.

        The drop goes through the catalog and deletes only the database's own directory. Other files
        in `location` are preserved, as are earlier generations not registered in the catalog.
        """
        root_dir = _generations_root(spark, name, location)
        warehouse = cls(name, _start_generation(root_dir, layout), layout)
        spark.sql(f"DROP DATABASE IF EXISTS `{name}` CASCADE")
        warehouse._create_database()
        warehouse.create_tables()
        return warehouse

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        seed_data: Mapping[str, DataFrame] | None = None,
        layout: Layout = Layout(),
    ) -> "Warehouse":
        """Create a scratch warehouse for trial loads, populated with a copy of `seed_data`."""
        warehouse = cls.reset(spark, *new_database(spark), layout)
        warehouse.append_all(seed_data or {})
        return warehouse

    def create_tables(self) -> None:
        """Create the five star-schema tables, parent tables first. Fails if any already exists."""
        for table in self.star:
            self._tables[table].create()
            self._attached.add(table)

    def drop_tables(self) -> None:
        """Drop all existing tables, child tables first. Recreated tables start empty."""
        for table in reversed(self._tables):
            self._tables[table].drop()
            self._attached.discard(table)

    def qualified(self, table: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"`{self.name}`.`{table}`"

    def table(self, table: str) -> StoredTable:
        """Return a table, registering it in the catalog on first use."""
        if table not in self._attached:
            self._tables[table].attach()
            self._attached.add(table)
        return self._tables[table]

    def read(self, table: str, months: Collection[date] | None = None) -> DataFrame:
        """Read a table's current rows. The time and fact tables can be filtered by `months`."""
        return self.table(table).read(months)

    def read_star(self, months: Collection[date] | None = None) -> dict[str, DataFrame]:
        """Return the star-schema tables by name. `months` filters the time and fact tables."""
        return {
            name: self.read(name, months if "start_time" in table.columns else None)
            for name, table in self.star.items()
        }

    def append(self, table: str, df: DataFrame) -> int:
        """Append `df` to a table and return the number of rows written.

        Columns are matched by name and cast to the table's types; extra columns are ignored.
        """
        return self.table(table).append(df)

    def append_all(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Append to tables concurrently, e.g. to copy a warehouse. Return rows written per table."""
        tasks = (partial(self.append, table, df) for table, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *tasks)))

    def superseded(self) -> list[str]:
        """Return the paths of superseded data, which can be deleted once no query is reading it."""
        generation_dirs = _all_generations(self.home.parent)
        paths = [
            folder.path
            for folder in generation_dirs[: generation_dirs.index(self.home)]
        ]
        for table in sorted(self._attached):
            paths += self.table(table).superseded()
        return paths

    def describe(self) -> DataFrame:
        """Return one row per column of each table in the database, with the table's row count."""
        tables = (
            self.spark.sql(f"SHOW TABLES IN `{self.name}`")
            .filter("NOT isTemporary")
            .collect()
        )
        return union_all(self._describe(row.tableName) for row in tables)

    def _describe(self, table: str) -> DataFrame:
        df = self.spark.table(self.qualified(table))
        required = self.star[table].required if table in self.star else ()
        columns = ", ".join(
            f"struct({position}, {sql_literal(name)}, {sql_literal(dtype)}, {name in required})"
            for position, (name, dtype) in enumerate(df.dtypes, start=1)
        )
        return df.agg(count("*").alias("row_count")).selectExpr(
            f"{sql_literal(table)} AS table_name",
            f"inline(array({columns})) AS (position, column_name, data_type, required)",
            "row_count",
        )

    def _create_database(self) -> None:
        location = sql_literal(self.home.path)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION {location}"
        )
        actual_dir = catalog_location(self.spark, f"DATABASE `{self.name}`")
        if actual_dir != self.home:
            raise UnusableName(
                f"Database {self.name} already exists at {actual_dir.path}"
            )


def _generations_root(spark: SparkSession, name: str, location: str) -> Folder:
    if not re.fullmatch(r"[a-z0-9_]+", name):
        raise UnusableName(
            f"Use lower-case letters, digits and _ in a database name: {name!r}"
        )
    return Folder(spark, str(location)).absolute() / name


def _generation_numbers(root_dir: Folder) -> list[int]:
    matches = (re.fullmatch(r"generation-([0-9]+)", name) for name in root_dir.names())
    return sorted(int(match[1]) for match in matches if match)


def _all_generations(root_dir: Folder) -> list[Folder]:
    return [
        root_dir / f"generation-{number}" for number in _generation_numbers(root_dir)
    ]


def _latest_generation(root_dir: Folder) -> Folder | None:
    newest_first = reversed(_all_generations(root_dir))
    return next(
        (folder for folder in newest_first if (folder / _READY_MARKER).exists()), None
    )


def _start_generation(root_dir: Folder, layout: Layout) -> Folder:
    generation_dir = (
        root_dir / f"generation-{max(_generation_numbers(root_dir), default=0) + 1}"
    )
    for option, enabled in asdict(layout).items():
        if enabled:
            generation_dir.mark(f"_{option}")
    generation_dir.mark(_READY_MARKER)
    return generation_dir
