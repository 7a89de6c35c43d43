"""A warehouse: one database of Parquet tables that can be reopened by any later process."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import asdict, dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.ordered import add_surrogate_key
from playmart.paths import exists, hadoop_path, has_content
from playmart.scratch import new_folder, temporary_results
from playmart.session import TABLE_COMPRESSION
from playmart.sources.layout import grouped_for_writing
from playmart.sources.notes import MetadataStore
from playmart.tables import BY_VERSION, Field, TableSpec


def insert_select(df: DataFrame, table: str, columns: Sequence[str]) -> None:
    """Append `df` to a catalog table, mapping its columns to `columns` by position.

    Table columns that are not listed are filled with null.
    """
    table_columns = df.sparkSession.table(table).columns
    if unknown_columns := sorted(set(columns) - set(table_columns)):
        raise ValueError(f"{table} has no column {', '.join(unknown_columns)}")
    select_exprs = (
        f"`{name}`" if name in columns else "NULL" for name in table_columns
    )
    df.toDF(*columns).selectExpr(*select_exprs).write.insertInto(table)


@dataclass(frozen=True)
class _TableMetadata:
    """Persisted metadata for a table created by this library.

    `spec` is the table definition, or None if the table was dropped but its directory remains.
    `next_id` is greater than every existing id. For a view, `shows` names the underlying table.
    `is_replaced` means a replacement table is fully written and waiting to be swapped in.
    """

    spec: TableSpec | None
    next_id: int | None = None
    shows: str | None = None
    is_replaced: bool = False


class Warehouse:
    """The tables under `location`, which Spark SQL can query as `database.table`.

    Tables are created on first use and their metadata is stored in the warehouse itself, so no
    persistent metastore is needed: later sessions register the tables they find. A directory
    without metadata is externally owned and can be read, but not written or dropped. Rows are only
    deleted through Spark's own table statements. Each table supports one writer at a time.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.location = hadoop_path(spark, location)[1].toString()
        digest = hashlib.sha256(self.location.encode()).hexdigest()
        self.database = database or f"playmart_{digest[:16]}"
        self._records = MetadataStore(spark, f"{self.location}/_notes/tables")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_text(self.location)}"
        )
        db_uri = unquote(spark.catalog.getDatabase(self.database).locationUri)
        if db_uri.rstrip("/") != self.location:
            raise ValueError(
                f"database {self.database} lies at {db_uri}, not at {self.location}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory."""
        return cls(spark, new_folder(spark, "warehouse"))

    def name(self, spec: TableSpec) -> str:
        return f"`{self.database}`.`{spec.name}`"

    def folder(self, spec: TableSpec) -> str:
        return f"{self.location}/{spec.name}"

    def exists(self, spec: TableSpec) -> bool:
        """Return whether the table is registered in the session catalog."""
        return self.spark.catalog.tableExists(self.name(spec))

    def definition(self, name: str) -> TableSpec | None:
        """Return the stored spec for table `name`, or None if no process has created it here."""
        metadata = self._record(name)
        return metadata and metadata.spec

    def tables(self, views: bool = False) -> list[TableSpec]:
        """List the tables created here by any process, including views if `views` is set."""
        entries = filter(None, map(self._record, self._records.keys()))
        return [
            entry.spec for entry in entries if entry.spec and (views or not entry.shows)
        ]

    def create(self, spec: TableSpec) -> None:
        """Ensure the table exists and is writable, preserving any existing rows."""
        self._writable(spec)

    def drop(self, *specs: TableSpec) -> None:
        """Drop the tables and their data in the given order, ignoring missing tables."""
        for spec in specs:
            self._require_own(spec, self._record(spec.name))
        for spec in specs:
            self._drop(spec.name)
            self._drop(_replacement_spec(spec).name)

    def read(
        self,
        spec: TableSpec,
        partitions: Collection | None = None,
        since: object = None,
    ) -> DataFrame:
        """Read the current rows, optionally limited to `partitions` or to partitions >= `since`."""
        self._open(spec)
        self.spark.catalog.refreshTable(self.name(spec))
        df = self.spark.table(self.name(spec))
        if spec.partitioning == BY_VERSION:
            latest_record = F.max_by(F.struct(*spec.columns), BY_VERSION.name).alias(
                "newest"
            )
            return df.groupBy(spec.primary_key).agg(latest_record).select("newest.*")
        if partitions is not None or since is not None:
            df = df.filter(_partition_predicate(spec, df, partitions, since))
        return _select_declared_columns(spec, df)

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        self._insert(self._note(self._writable(spec), next_id=None).spec, df)

    def append_numbered(self, spec: TableSpec, df: DataFrame) -> int:
        """Append `df` with sequential surrogate keys and return the first key assigned.

        Keys are reserved before the write, so they are never reused. The table is only scanned
        for its maximum key if rows have been written to it by another method.
        """
        meta = self._writable(spec)
        start = meta.next_id or 1 + (
            self.read(spec).agg(F.max(spec.primary_key)).first()[0] or 0
        )
        with temporary_results(self.spark):
            keyed_df, row_count = add_surrogate_key(df, spec.primary_key, start=start)
            self._note(meta, next_id=start + row_count)
            self._insert(meta.spec, keyed_df)
        return start

    def append_row(self, spec: TableSpec, **values: object) -> None:
        literals = [
            F.lit(values[f.name]).cast(f.data_type).alias(f.name) for f in spec.fields
        ]
        self.append(spec, self.spark.range(1, numPartitions=1).select(*literals))

    def overwrite(
        self, spec: TableSpec, df: DataFrame, max_files: Mapping | None = None
    ) -> None:
        """Overwrite the table or, if it is partitioned, only the partitions present in `df`.

        `max_files` optionally maps each of those partitions to its maximum file count.
        """
        stored_spec = self._note(self._writable(spec), next_id=None).spec
        with _prepare_for_write(stored_spec, df, max_files) as output_df:
            output_df.write.insertInto(self.name(spec), overwrite=True)

    def overwrite_partition(
        self, spec: TableSpec, value: object, df: DataFrame
    ) -> None:
        """Overwrite a single partition with `df`, which may be empty."""
        self._note(self._writable(spec), next_id=None)
        partition_col = spec.partitioning.name
        df.sparkSession.sql(
            f"INSERT OVERWRITE {self.name(spec)} PARTITION (`{partition_col}` = {_text(value)})"
            " SELECT /*+ REBALANCE */ * FROM {rows}",
            rows=df.select(*(name for name in spec.columns if name != partition_col)),
        )

    def clear_partition(self, spec: TableSpec, value: object) -> None:
        empty_df = self.spark.createDataFrame([], spec.schema).limit(0)
        self.overwrite_partition(spec, value, empty_df)

    def add_columns(self, spec: TableSpec, *new_fields: Field) -> None:
        """Add columns without rewriting the table. They read as null for rows that lack them."""
        meta = self._writable(spec)
        if new_fields:
            self._note(
                meta, spec=replace(meta.spec, fields=meta.spec.fields + new_fields)
            )
            columns_ddl = replace(spec, fields=new_fields).schema
            self.spark.sql(f"ALTER TABLE {self.name(spec)} ADD COLUMNS ({columns_ddl})")

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        self.overwrite(spec, df)
        return self.read(spec)

    def swap_in(self, spec: TableSpec, df: DataFrame) -> None:
        """Replace the table with `df`, which may be derived from it but must not add new ids.

        The old data is only deleted once the replacement is fully written. If the job stops after
        that, the next access to the table, from any process, completes the swap.
        """
        metadata = self._writable(spec)
        self._drop(_replacement_spec(spec).name)
        self.overwrite(_replacement_spec(metadata.spec), df)
        self._note(metadata, is_replaced=True)
        self._open(spec)

    def show_as(self, view: TableSpec, table: TableSpec) -> None:
        """Atomically create or repoint `view` so that it selects from `table`."""
        self._require_own(view, self._record(view.name))
        self._records.put(view.name, asdict(_TableMetadata(view, shows=table.name)))
        self._open(view)

    def _record(self, name: str) -> _TableMetadata | None:
        raw = self._records.get(name)
        return raw and _TableMetadata(
            **raw | {"spec": raw["spec"] and TableSpec.of(raw["spec"])}
        )

    def _note(self, metadata: _TableMetadata, **changes: object) -> _TableMetadata:
        updated = replace(metadata, **changes)
        if updated != metadata:
            self._records.put(metadata.spec.name, asdict(updated))
        return updated

    def _require_own(self, spec: TableSpec, metadata: _TableMetadata | None) -> None:
        if metadata is None and has_content(self.spark, self.folder(spec)):
            raise PermissionError(
                f"playmart did not create {self.folder(spec)}; it stays as it is"
            )

    def _writable(self, spec: TableSpec) -> _TableMetadata:
        metadata = self._open(spec)
        self._require_own(spec, metadata)
        return metadata

    def _open(self, spec: TableSpec) -> _TableMetadata | None:
        """Sync the catalog with storage and return the metadata, or None if externally owned."""
        metadata = self._record(spec.name)
        if metadata is None and has_content(self.spark, self.folder(spec)):
            self._register(spec)
            return None
        if metadata is None or metadata.spec is None:
            metadata = _TableMetadata(spec, next_id=1 if spec.primary_key else None)
            self._records.put(spec.name, asdict(metadata))
        if metadata.shows:
            table = replace(metadata.spec, name=metadata.shows)
            self._open(table)
            action = "ALTER" if self.exists(spec) else "CREATE"
            self.spark.sql(
                f"{action} VIEW {self.name(spec)} AS SELECT * FROM {self.name(table)}"
            )
            return metadata
        self._register(metadata.spec)
        return self._finish_swap(metadata) if metadata.is_replaced else metadata

    def _register(self, spec: TableSpec, overwrite_mode: str = "dynamic") -> None:
        if self.exists(spec):
            return
        ddl = (
            f"CREATE TABLE {self.name(spec)} {_table_ddl_clauses(spec, overwrite_mode)}"
        )
        if not has_content(self.spark, self.folder(spec)):
            self.spark.sql(ddl)
            return
        self.spark.sql(f"{ddl} LOCATION {_text(self.folder(spec))}")
        if spec.partitioning:
            self.spark.catalog.recoverPartitions(self.name(spec))

    def _is_managed(self, spec: TableSpec) -> bool:
        """Return whether the table is managed, so Spark moves or drops its directory with it."""
        return self.spark.catalog.getTable(self.name(spec)).tableType == "MANAGED"

    def _drop(self, name: str) -> None:
        metadata = self._record(name)
        if metadata is None or metadata.spec is None:
            return
        spec = self._note(metadata, is_replaced=False).spec
        if metadata.shows:
            self.spark.sql(f"DROP VIEW IF EXISTS {self.name(spec)}")
        else:
            self._drop_rows(spec)
        has_leftover_files = has_content(self.spark, self.folder(spec))
        self._records.put(
            name, asdict(_TableMetadata(None)) if has_leftover_files else None
        )

    def _drop_rows(self, spec: TableSpec) -> None:
        """Drop the table and its data. DROP keeps external data, so an empty overwrite clears it."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(spec)} PURGE")
        if has_content(self.spark, self.folder(spec)):
            self._register(spec, overwrite_mode="static")
            nulls = ", ".join("NULL" for _ in self.spark.table(self.name(spec)).columns)
            self.spark.sql(
                f"INSERT OVERWRITE {self.name(spec)} SELECT {nulls} WHERE false"
            )
            self.spark.sql(f"DROP TABLE {self.name(spec)}")

    def _finish_swap(self, metadata: _TableMetadata) -> _TableMetadata:
        spec = metadata.spec
        new_spec = _replacement_spec(metadata.spec)
        if exists(self.spark, self.folder(new_spec)):
            self._register(new_spec)
            can_rename = self._is_managed(spec) and self._is_managed(new_spec)
            self._drop_rows(spec)
            if can_rename:
                self.spark.sql(
                    f"ALTER TABLE {self.name(new_spec)} RENAME TO {self.name(spec)}"
                )
            else:
                self._register(spec)
                self._insert(spec, self.spark.table(self.name(new_spec)))
        metadata = self._note(metadata, is_replaced=False)
        self._drop(new_spec.name)
        return metadata

    def _insert(self, stored_spec: TableSpec, df: DataFrame) -> None:
        with _prepare_for_write(stored_spec, df) as output_df:
            insert_select(output_df, self.name(stored_spec), output_df.columns)


def reset_tables(warehouse: Warehouse, specs: Sequence[TableSpec]) -> None:
    """Drop the tables and recreate them empty. Fact tables are dropped first and created last."""
    create_order = sorted(
        specs, key=lambda spec: any(field.foreign_table for field in spec.fields)
    )
    warehouse.drop(*reversed(create_order))
    for spec in create_order:
        warehouse.create(spec)


def get_partition_values(spec: TableSpec, df: DataFrame) -> list[str | None]:
    """Collect the distinct partition values in `df`, at most one per calendar day.

    Values are returned as strings because Python's date range is narrower than Spark's.
    """
    partitions_df = df.select(spec.partitioning.value.cast("string")).distinct()
    return [value for (value,) in partitions_df.collect()]


def _replacement_spec(spec: TableSpec) -> TableSpec:
    return replace(spec, name=f"{spec.name}_next")


def _text(value: object) -> str:
    """Format `value` as a SQL string literal."""
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _table_ddl_clauses(spec: TableSpec, overwrite_mode: str) -> str:
    schema = spec.schema
    options = f"compression '{TABLE_COMPRESSION}'"
    layout = []
    if partitioning := spec.partitioning:
        if partitioning.name not in spec.columns:
            schema += f", `{partitioning.name}` {partitioning.data_type}"
        options += f", partitionOverwriteMode '{overwrite_mode}'"
        layout.append(f"PARTITIONED BY (`{partitioning.name}`)")
    if spec.buckets:
        layout.append(f"CLUSTERED BY ({spec.distribution_key})")
        if spec.sort_keys:
            layout.append(f"SORTED BY ({', '.join(spec.sort_keys)})")
        layout.append(f"INTO {spec.buckets} BUCKETS")
    return f"({schema}) USING parquet OPTIONS ({options}) {' '.join(layout)}"


def _partition_predicate(
    spec: TableSpec, df: DataFrame, partitions: Collection | None, since: object
) -> str:
    """Build a SQL predicate on the partition column, or on its expression if `df` lacks it."""
    name = spec.partitioning.name
    data_type = spec.partitioning.data_type
    column = f"`{name}`" if name in df.columns else spec.partitioning.expression
    if partitions is None:
        return f"{column} >= CAST({_text(since)} AS {data_type})"
    in_list = ", ".join(
        f"CAST({_text(value)} AS {data_type})" for value in partitions or [None]
    )
    return f"{column} IN ({in_list})" + (
        f" OR {column} IS NULL" if None in partitions else ""
    )


def _select_declared_columns(spec: TableSpec, df: DataFrame) -> DataFrame:
    return df if df.columns == spec.columns else df.select(*spec.columns)


def _prepare_for_write(
    spec: TableSpec, df: DataFrame, max_files: Mapping | None = None
) -> AbstractContextManager[DataFrame]:
    """Align `df` with the table's column order and cluster it to write few, evenly sized files.

    Unlike `repartition`, rebalancing lets several tasks write a skewed partition or bucket.
    """
    evolved_columns = [
        field.name for field in spec.fields if field.json_key is not None
    ]
    if missing_columns := [name for name in evolved_columns if name not in df.columns]:
        df = df.withColumns(
            {name: F.lit(None).cast("string") for name in missing_columns}
        )
    df = _select_declared_columns(spec, df)
    if partitioning := spec.partitioning:
        data_columns = [name for name in spec.columns if name != partitioning.name]
        df = df.select(*data_columns, partitioning.value.alias(partitioning.name))
        return grouped_for_writing(df, partitioning.name, max_files)
    if spec.buckets:
        bucket_id = F.pmod(F.hash(spec.distribution_key), F.lit(spec.buckets))
        df = (
            df.withColumn("_bucket", bucket_id)
            .hint("rebalance", "_bucket")
            .drop("_bucket")
        )
    return nullcontext(df)
