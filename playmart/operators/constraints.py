"""Validate declared table constraints. Checks count violations without modifying the data."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.aggregates import total
from playmart.functions.text import string_length
from playmart.operators.profiling import profile_columns
from playmart.operators.relational import count_by, union_batches, union_labelled
from playmart.tables import Field, TableSpec

Tables = Mapping[TableSpec, DataFrame]


def _column_rules(fields: Sequence[Field]) -> Iterator[tuple[str, str, Column]]:
    """Yield (column, rule, violation predicate) for each not-null or width rule."""
    for field in fields:
        if field.required:
            yield field.name, "not_null", F.isnull(field.name)
        if field.width is not None:
            yield field.name, "width", string_length(field.name) > field.width


def _rule_label_columns(spec: TableSpec, column: str, rule: str) -> list[Column]:
    return [
        F.lit(spec.name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(rule).alias("rule"),
    ]


def first_invalid_column(fields: Sequence[Field]) -> Column:
    """Return the name of the first column that violates a rule, or null if the row is valid."""
    violations = (
        F.when(is_violation, column)
        for column, _, is_violation in _column_rules(fields)
    )
    return F.coalesce(*violations, F.lit(None).cast("string"))


def check_column_rules(tables: Tables) -> DataFrame:
    """Return the violation count for each not-null or width rule, scanning each table once."""

    def check_table(spec: TableSpec, df: DataFrame) -> DataFrame:
        results = [
            F.struct(
                *_rule_label_columns(spec, column, rule),
                F.count("*").alias("checked_rows"),
                F.count_if(is_violation).alias("violations"),
            )
            for column, rule, is_violation in _column_rules(spec.fields)
        ]
        return df.agg(F.array(*results).alias("results")).select(F.inline("results"))

    return union_batches(
        check_table(spec, df)
        for spec, df in tables.items()
        if any(_column_rules(spec.fields))
    )


def check_keys(tables: Tables) -> DataFrame:
    """Count the violating values, violating rows and null rows for each primary or foreign key.

    Rows are pre-aggregated by value, so a hot key reaches the join as a single row.
    """
    specs_by_name = {spec.name: spec for spec in tables}

    def count_values(
        spec: TableSpec, column: str, count_col: str = "holders"
    ) -> DataFrame:
        return count_by(tables[spec], [F.col(column).alias("value")], count_col)

    def summarize(
        value_counts: DataFrame, is_violation: Column, labels: list[Column]
    ) -> DataFrame:
        is_bad_value = F.isnotnull("value") & is_violation
        return value_counts.agg(
            *labels,
            F.count_if(is_bad_value).alias("bad_values"),
            total("holders", is_bad_value).alias("bad_rows"),
            total("holders", F.isnull("value")).alias("null_rows"),
        )

    def check_table(spec: TableSpec) -> Iterator[DataFrame]:
        if spec.primary_key:
            labels = _rule_label_columns(spec, spec.primary_key, "primary_key")
            yield summarize(
                count_values(spec, spec.primary_key), F.col("holders") > 1, labels
            )
        for field in spec.fields:
            if field.foreign_table:
                parent = specs_by_name[field.foreign_table]
                parent_keys = count_values(parent, parent.primary_key, "parents")
                joined = count_values(spec, field.name).join(
                    parent_keys, "value", "left"
                )
                yield summarize(
                    joined,
                    F.isnull("parents"),
                    _rule_label_columns(spec, field.name, "foreign_key"),
                )

    return union_batches(result for spec in tables for result in check_table(spec))


def check_constraints(tables: Tables) -> DataFrame:
    """Return the number of violating rows for every declared column and key constraint."""
    key_results = check_keys(tables).withColumnRenamed("bad_rows", "violations")
    return union_batches([check_column_rules(tables), key_results]).select(
        "table_name", "column_name", "rule", "violations"
    )


def suggest_column_rules(tables: Tables) -> DataFrame:
    """Return each column's declared rules and the strictest rules that the current data satisfies.

    Suggested widths are rounded up to a power of two to leave headroom for future rows.
    """

    def suggest_for_table(spec: TableSpec, df: DataFrame) -> DataFrame:
        declared = {field.name: field for field in spec.fields}

        def suggest_width(name: str) -> Column:
            if declared[name].data_type != "string":
                return F.lit(None).cast("bigint")
            max_length = F.greatest(F.max(string_length(name)), F.lit(1))
            return F.pow(2, F.ceil(F.log2(max_length))).cast("bigint")

        return profile_columns(
            df,
            spec.columns,
            declared_required=lambda name: F.lit(declared[name].required),
            suggested_required=lambda name: F.count_if(F.isnull(name)) == 0,
            declared_width=lambda name: F.lit(declared[name].width).cast("bigint"),
            suggested_width=suggest_width,
        )

    suggestions = {
        spec.name: suggest_for_table(spec, df) for spec, df in tables.items()
    }
    return union_labelled(suggestions, "table_name")
