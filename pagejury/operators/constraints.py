"""Check integrity constraints that a database would enforce but file-based tables do not."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Loads a table by name.
Reader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class NotNull:
    """Requires non-null values. All columns are checked in one scan and reported separately."""

    table: str
    columns: Sequence[str]

    def check(self, read_table: Reader) -> DataFrame:
        null_counts = {name: f"count_if(`{name}` IS NULL)" for name in self.columns}
        return _build_violation_report(
            read_table(self.table), self.table, "not_null", null_counts, "count(*)"
        )


@dataclass(frozen=True)
class Unique:
    """Requires the columns to form a unique key. As in SQL, keys with a null never conflict."""

    table: str
    columns: Sequence[str]

    def check(self, read_table: Reader) -> DataFrame:
        key_counts = (
            read_table(self.table)
            .groupBy(*self.columns)
            .agg(F.count("*").alias("_rows"))
        )
        all_not_null = " AND ".join(f"`{name}` IS NOT NULL" for name in self.columns)
        duplicate_counts = {
            ",".join(self.columns): f"sum(_rows - 1) FILTER (WHERE {all_not_null})"
        }
        return _build_violation_report(
            key_counts, self.table, "unique", duplicate_counts, "sum(_rows)"
        )


@dataclass(frozen=True)
class ForeignKey:
    """Requires every non-null value of the column to exist in the parent column."""

    table: str
    column: str
    parent: str
    parent_column: str

    def check(self, read_table: Reader) -> DataFrame:
        # Union and aggregate instead of joining, so hot keys are pre-aggregated before the shuffle.
        child_keys = read_table(self.table).selectExpr(
            f"`{self.column}` AS key", "1 AS use"
        )
        parent_keys = read_table(self.parent).selectExpr(f"`{self.parent_column}`", "0")
        key_counts = (
            child_keys.union(parent_keys)
            .groupBy("key")
            .agg(F.expr("sum(use) AS _rows"), F.expr("min(use) > 0 AS is_orphan"))
        )
        orphan_counts = {
            self.column: "sum(_rows) FILTER (WHERE is_orphan AND key IS NOT NULL)"
        }
        return _build_violation_report(
            key_counts, self.table, "foreign_key", orphan_counts, "sum(_rows)"
        )


Rule = NotNull | Unique | ForeignKey


def check_constraints(read_table: Reader, rules: Sequence[Rule]) -> DataFrame:
    """Count the rows that violate each rule, including rules with no violations."""
    if not rules:
        raise ValueError("No rules were given")
    return reduce(DataFrame.unionByName, (rule.check(read_table) for rule in rules))


def _build_violation_report(
    df: DataFrame,
    table: str,
    rule_kind: str,
    violation_exprs: Mapping[str, str],
    row_count_expr: str,
) -> DataFrame:
    """Build one report row per entry of ``violation_exprs``.

    Its values and ``row_count_expr`` are SQL aggregate expressions.
    """
    count_exprs = [
        f"coalesce({expr}, 0) AS `{name}`" for name, expr in violation_exprs.items()
    ]
    totals = df.selectExpr(f"coalesce({row_count_expr}, 0) AS row_count", *count_exprs)
    return totals.unpivot("row_count", None, "column_name", "violations").select(
        F.lit(table).alias("table_name"),
        "column_name",
        F.lit(rule_kind).alias("rule_kind"),
        "violations",
        "row_count",
    )
