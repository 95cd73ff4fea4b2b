"""Validate primary key, unique, not-null and foreign key constraints, which Parquet does not enforce."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from clinmart.operators.frames import create_local_df, union_all
from clinmart.schema import TableSpec


class ConstraintViolation(ValueError):
    """Raised when rows about to be written violate a table constraint."""


def _iter_constraints(
    table: str, specs: Mapping[str, TableSpec]
) -> Iterator[tuple[str, str, str]]:
    """Yield each constraint's column, type and domain. A foreign key shares the domain of the key it references."""
    spec = specs[table]
    for rule, columns in (
        ("primary_key", [spec.key]),
        ("unique", spec.unique),
        ("not_null", spec.not_null),
    ):
        for column in columns:
            yield column, rule, f"{table}.{column}"
    for column, parent in spec.foreign_keys.items():
        yield column, "foreign_key", f"{parent}.{specs[parent].key}"


def _checked_cells(df: DataFrame, constraints: list[tuple[str, str, int]]) -> DataFrame:
    """Unpivot the constrained columns to one row per cell, with its domain, a foreign key flag and its value."""
    cell_exprs = {}
    for column, rule, domain in constraints:
        if rule == "not_null":
            number_sql = f"nvl2(`{column}`, 0L, NULL)"
            text_sql = "NULL"
        elif isinstance(df.schema[column].dataType, IntegralType):
            number_sql, text_sql = f"`{column}`", "NULL"
        else:
            number_sql, text_sql = "NULL", f"`{column}`"
        is_fk = rule == "foreign_key"
        cell_exprs.setdefault(
            (domain, is_fk),
            f"{domain}, {is_fk}, bigint({number_sql}), string({text_sql})",
        )
    return df.selectExpr(
        f"stack({len(cell_exprs)}, {', '.join(cell_exprs.values())}) AS (domain, points, number, text)"
    )


def audit_constraints(
    tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]
) -> DataFrame:
    """Return one row per constraint on the given tables, with its `rows_checked` and `violations` counts.

    Each table is scanned once. Keys and the foreign keys that reference them are counted per value
    in the same aggregation, which avoids a join that a hot key could skew.
    """
    spark = next(iter(tables.values())).sparkSession
    domain_ids: dict[str, int] = {}
    constraints = {
        table: [
            (column, rule, domain_ids.setdefault(name, len(domain_ids)))
            for column, rule, name in _iter_constraints(table, specs)
        ]
        for table in tables
    }
    value_counts_df = (
        union_all(
            _checked_cells(df, constraints[table]) for table, df in tables.items()
        )
        .groupBy("domain", "number", "text")
        .agg(
            F.expr("count_if(NOT points) AS holders"),
            F.expr("count_if(points) AS pointers"),
        )
        .withColumn("is_null", F.expr("number IS NULL AND text IS NULL"))
    )
    domain_counts_df = value_counts_df.groupBy("domain").agg(
        F.sum("holders").alias("holders"),
        F.sum("pointers").alias("pointers"),
        F.expr("sum(holders) FILTER (WHERE is_null) AS nulls"),
        F.expr(
            "sum(holders - 1) FILTER (WHERE NOT is_null AND holders > 1) AS repeats"
        ),
        F.expr("sum(pointers) FILTER (WHERE NOT is_null AND holders = 0) AS orphans"),
    )
    constraint_rows = [
        (table, *constraint) for table in tables for constraint in constraints[table]
    ]
    return (
        create_local_df(
            spark,
            constraint_rows,
            "table_name string, column_name string, rule string, domain int",
        )
        .join(domain_counts_df, "domain", "left")
        .fillna(0)
        .selectExpr(
            "table_name",
            "column_name",
            "rule",
            "IF(rule = 'foreign_key', pointers, holders) AS rows_checked",
            """CASE rule WHEN 'primary_key' THEN nulls + repeats WHEN 'unique' THEN repeats
                         WHEN 'not_null' THEN nulls ELSE orphans END AS violations""",
        )
    )


def enforce(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> None:
    """Raise `ConstraintViolation` if any table violates one of its constraints."""
    violations = audit_constraints(tables, specs).filter("violations > 0").collect()
    if violations:
        raise ConstraintViolation(
            "; ".join(
                f"{row.table_name}.{row.column_name}: {row.violations} rows break {row.rule}"
                for row in violations
            )
        )
