"""Table definitions: columns, constraints and physical layout."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    """A column definition. Constraints are validated on demand and never enforced on write.

    `width` is in code points. `foreign_table` names the table whose primary key it references.
    `json_key` is the source JSON key for a column added to a staging table by schema evolution.
    """

    name: str
    data_type: str
    required: bool = False
    width: int | None = None
    foreign_table: str | None = None
    json_key: str | None = None


def fields(**data_types: str) -> tuple[Field, ...]:
    """Build unconstrained fields from name=type keyword arguments."""
    return tuple(Field(name, data_type) for name, data_type in data_types.items())


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column: either a declared column or one derived from an expression.

    Derived values are computed on every write, so jobs only handle the declared columns.
    """

    name: str
    data_type: str
    expression: str | None = None

    @classmethod
    def by_day(cls, time_col: str) -> Partitioning:
        return cls("day", "date", f"to_date({time_col})")

    @classmethod
    def by_week(cls, time_col: str) -> Partitioning:
        return cls("week_start", "date", f"trunc(to_date({time_col}), 'week')")

    @property
    def value(self) -> Column:
        return F.expr(self.expression or self.name)


# Merge-on-read: each partition holds one update's changed rows; reads take the latest row per key.
BY_VERSION = Partitioning("version", "bigint", "0L")


@dataclass(frozen=True)
class TableSpec:
    """A table definition. The distribution and sort keys only apply when `buckets` is set."""

    name: str
    fields: tuple[Field, ...]
    primary_key: str | None = None
    distribution_key: str | None = None
    sort_keys: tuple[str, ...] = ()
    buckets: int | None = None
    partitioning: Partitioning | None = None

    @classmethod
    def of(cls, spec_dict: dict) -> TableSpec:
        """Deserialize a spec from the output of `dataclasses.asdict`."""
        nested = {
            "fields": tuple(Field(**field) for field in spec_dict["fields"]),
            "sort_keys": tuple(spec_dict["sort_keys"]),
            "partitioning": spec_dict["partitioning"]
            and Partitioning(**spec_dict["partitioning"]),
        }
        return cls(**spec_dict | nested)

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"`{field.name}` {field.data_type}" for field in self.fields)
