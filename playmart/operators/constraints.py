"""Not-null, check, unique and foreign-key constraints, evaluated as queries."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    shiftright,
    struct,
    when,
)

from playmart.functions.values import key_to_string
from playmart.operators.joins import union_all
from playmart.schema import Table

_VIOLATION_SCHEMA = (
    "struct<rule: string, kind: string, value: string, row_count: bigint>"
)


class Rule(NamedTuple):
    """A row-level constraint."""

    table: str
    column: str
    kind: str
    broken: Column

    @property
    def name(self) -> str:
        """The constrained column, as `table.column`."""
        return f"{self.table}.{self.column}"


def not_null_rules(table: Table, available_cols: Iterable[str]) -> list[Rule]:
    """Return the table's not-null rules for the columns in `available_cols`."""
    return [
        Rule(table.name, column, "missing", isnull(column))
        for column in table.required
        if column in available_cols
    ]


def check_rules(table: Table) -> list[Rule]:
    """Return the table's check constraints as rules. Nulls do not violate them."""
    return [
        Rule(table.name, column, "out_of_range", expr(f"({condition}) IS FALSE"))
        for column, condition in table.checks.items()
    ]


def row_rules(tables: Iterable[Table], available_cols: Sequence[str]) -> list[Rule]:
    """Return the rules for a row with `available_cols` that is loaded into all of `tables`."""
    return [
        rule
        for table in tables
        for rule in not_null_rules(table, available_cols) + check_rules(table)
    ]


def first_violated_rule(rules: Sequence[Rule]) -> Column:
    """Return the first rule a row violates, as `table.column:kind`, or null for a valid row."""
    return coalesce(*(when(rule.broken, f"{rule.name}:{rule.kind}") for rule in rules))


def find_row_violations(
    df: DataFrame,
    rules: Sequence[Rule],
    passthrough_cols: Sequence[str],
    value_type: str,
) -> DataFrame:
    """Return `passthrough_cols`, `rule` and `bad_value` for each row and rule it violates."""

    def build_violation(rule: Rule) -> Column:
        value = col(rule.column).cast(value_type).alias("bad_value")
        return when(rule.broken, struct(lit(rule.name).alias("rule"), value))

    invalid_rows = df.filter(first_violated_rule(rules).isNotNull())
    return invalid_rows.select(
        *passthrough_cols, inline(array_compact(array(*map(build_violation, rules))))
    )


def find_orphan_keys(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return each non-null `foreign_key` value with no parent, and its row count (`child_rows`)."""
    key_counts = (
        child_df.dropna(subset=[foreign_key])
        .groupBy(foreign_key)
        .agg(count("*").alias("child_rows"))
    )
    return key_counts.join(
        parent_df.select(col(parent_key).alias(foreign_key)), foreign_key, "left_anti"
    )


def file_sizes(df: DataFrame) -> DataFrame:
    """Return each `src_file` with its `row_count` and a duplicate `src_seq` flag (`repeats`).

    Line positions are packed into bitmaps, so only one row per 64 lines is shuffled.
    """
    bitmaps = df.groupBy("src_file", shiftright("src_seq", 6)).agg(
        count("*").alias("rows"),
        bit_or(expr("shiftleft(1L, CAST(src_seq & 63 AS INT))")).alias("lines"),
    )
    has_duplicates = bool_or(bit_count("lines") < col("rows"))
    return bitmaps.groupBy("src_file").agg(
        F.sum("rows").alias("row_count"), has_duplicates.alias("repeats")
    )


def find_files_with_duplicate_positions(df: DataFrame) -> DataFrame:
    """Return each `src_file` that contains duplicate `src_seq` values."""
    return file_sizes(df).filter("repeats").select("src_file")


def declared_rules(tables: Mapping[str, Table]) -> Column:
    """Return an array of every (`rule`, `kind`) that `find_constraint_violations` can report."""
    declared = set()
    for table in tables.values():
        declared |= {
            (rule.name, rule.kind) for rule in row_rules([table], list(table.columns))
        }
        declared |= {(f"{table.name}.{key}", "duplicate") for key in table.unique}
    declared |= {(name, "missing_parent") for name in _foreign_keys(tables)}
    pairs = (struct(lit(rule), lit(kind)) for rule, kind in sorted(declared))
    return array(*pairs).cast("array<struct<rule: string, kind: string>>")


def find_constraint_violations(
    tables: Mapping[str, Table],
    dfs: Mapping[str, DataFrame],
    stored_dfs: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Validate all constraints on the tables in `dfs` in a single shuffle.

    Rows in `stored_dfs` are assumed valid, but their keys are included in foreign-key and
    uniqueness checks. Each validated row emits entries for the key values it holds and references,
    and for any row-level rules it violates. Every key value must be held by exactly one row.

    Returns:
        One row per violation: `rule` as `table.column`, its `kind`, the `value` as a string, and
        `row_count`. A missing parent is reported under each column that references it.
    """
    entry_dfs = []
    for name, df in dfs.items():
        table = tables[name]
        entries = _unique_key_entries(table, table.unique) + _requirement_entries(
            table, tables
        )
        entry_dfs.append(_explode_constraint_entries(df, entries, checked=True))
    for name, df in (stored_dfs or {}).items():
        table = tables[name]
        entries = _unique_key_entries(
            table, table.unique if name in dfs else [table.key]
        )
        entry_dfs.append(_explode_constraint_entries(df, entries, checked=False))
    foreign_keys = _foreign_keys(tables)
    value_counts = (
        union_all(entry_dfs)
        .groupBy("rule", "kind", "value")
        .agg(
            count_if(isnull("referrer")).alias("rows"),
            array(*(count_if(col("referrer") == name) for name in foreign_keys)).alias(
                "needs"
            ),
            bool_or("checked").alias("checked"),
        )
    )
    row_count = col("rows")
    direct_violation = struct(
        "rule", coalesce("kind", lit("duplicate")), "value", row_count
    )
    violations = [when(isnotnull("kind") | (row_count > 1), direct_violation)]
    for index, name in enumerate(foreign_keys):
        fk_violation = struct(
            lit(name), lit("missing_parent"), "value", col("needs")[index]
        )
        violations.append(when(row_count == 0, fk_violation))
    exploded_violations = inline(
        array(*(violation.cast(_VIOLATION_SCHEMA) for violation in violations))
    )
    invalid_values = value_counts.filter("checked AND (rows <> 1 OR kind IS NOT NULL)")
    return invalid_values.select(exploded_violations).filter("row_count > 0")


def _foreign_keys(tables: Mapping[str, Table]) -> list[str]:
    return [
        f"{table.name}.{column}"
        for table in tables.values()
        for column in table.parents
    ]


def _constraint_entry(
    rule: str, value: Column, kind: str | None = None, referrer: str | None = None
) -> Column:
    """Build an entry for a unique key, a row violation (`kind`) or a foreign key (`referrer`)."""
    metadata = {"rule": rule, "kind": kind, "referrer": referrer}
    fields = (lit(text).cast("string").alias(name) for name, text in metadata.items())
    return struct(*fields, value.alias("value"))


def _key_entry(
    table: Table, column: str, rule: str, referrer: str | None = None
) -> Column:
    value = key_to_string(column, table.columns[column])
    return when(isnotnull(column), _constraint_entry(rule, value, referrer=referrer))


def _unique_key_entries(table: Table, columns: Sequence[str]) -> list[Column]:
    return [_key_entry(table, column, f"{table.name}.{column}") for column in columns]


def _requirement_entries(table: Table, tables: Mapping[str, Table]) -> list[Column]:
    """Build entries for foreign keys, which need a parent, and row violations, which always fail."""
    foreign_key_entries = [
        _key_entry(
            table, column, f"{parent}.{tables[parent].key}", f"{table.name}.{column}"
        )
        for column, parent in table.parents.items()
    ]
    violation_entries = [
        when(
            rule.broken,
            _constraint_entry(rule.name, col(rule.column).cast("string"), rule.kind),
        )
        for rule in row_rules([table], list(table.columns))
    ]
    return foreign_key_entries + violation_entries


def _explode_constraint_entries(
    df: DataFrame, entries: Sequence[Column], checked: bool
) -> DataFrame:
    exploded = df.select(inline(array(*entries)), lit(checked).alias("checked"))
    return exploded.filter(isnotnull("rule"))
