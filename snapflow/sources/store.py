"""Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, but a history table must be committed with its cursors and a
stream must not apply a batch twice. Each write therefore creates a *load*: a new folder,
`TABLE/load_id=ID`, that becomes visible once a manifest in `_commits` references it. Nothing is
overwritten or deleted. An interrupted job leaves orphaned folders, and readers continue to see the
last commit. A store supports one writer at a time.
"""

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from snapflow.operators.rows import join_null_safe
from snapflow.session import scratch_folder, run_concurrently
from snapflow.sources.manifests import Manifests
from snapflow.sources.views import create_view, alter_view_query, build_folder_scan_sql

logger = logging.getLogger(__name__)

# Optional flag marking provisional rows, which expire on the table's next append.
IS_OPEN = "is_open"
# Optional flag marking an upserted row as a tombstone that deletes its key.
IS_DELETED = "is_deleted"

_LOAD_ID = "load_id"
# Key in `Store.notes` that maps each table to the catalog view updated on its commits.
_VIEWS = "views"
# One day of ten-second batches. Auto-compaction skips loads this large to avoid stalling a stream.
_WRITES_IN_FULL_LOAD = 8_640
# Disable variant shredding: payloads are read whole, and shredding makes writes many times slower.
_WRITE_OPTIONS = {"spark.sql.variant.inferShreddingSchema": "false"}


@dataclass(frozen=True)
class Write:
    """A pending write to one table in a commit. Created by `append`, `replace` or `upsert`."""

    table: str
    rows: DataFrame
    partition_by: Sequence[str] = ()
    replaces: bool = False
    key: Sequence[str] = ()


def append(table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> Write:
    """Build a write that appends rows, creating the table with `partition_by` if needed."""
    return Write(table, df, partition_by)


def replace(table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> Write:
    """Build a write that replaces the table's contents with `df`."""
    return Write(table, df, partition_by, replaces=True)


def upsert(table: str, df: DataFrame, key_columns: Sequence[str]) -> Write:
    """Build a write that upserts `df`, which must be unique on `key_columns`.

    Only the new rows are written. Superseded rows are filtered on read until `Store.compact` runs.
    """
    return Write(table, df, key=key_columns)


class _Load(NamedTuple):
    """Metadata for one load folder: its write types and write count. Ids sort in commit order."""

    id: str
    appends: bool
    upserts: bool
    writes: int = 1


class _TableMetadata(NamedTuple):
    """A table's entry in a manifest."""

    schema: dict
    partition_by: list[str]
    key: list[str]
    loads: list[_Load]

    def stored_schema(self) -> StructType:
        """Return the table schema plus the internal columns that determine row visibility."""
        return (
            StructType.fromJson(self.schema)
            .add(IS_DELETED, "boolean")
            .add(_LOAD_ID, "string")
        )

    def piled_up(self) -> int:
        """Count the trailing loads with the same write count, or return 0 if they are full."""
        num_writes, trailing_loads = next(
            groupby(load.writes for load in reversed(self.loads))
        )
        return len(list(trailing_loads)) if num_writes < _WRITES_IN_FULL_LOAD else 0


class Store:
    """The tables under `root`, as of the latest commit seen on opening or made by this instance.

    Attributes:
        commits: The current commit number; 0 for a new store.
        notes: Small JSON metadata, such as the last applied batch, saved with the next commit.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._manifests = Manifests(spark, f"{self.root}/_commits")
        manifest = self._manifests.latest() or {"commits": 0, "tables": {}, "notes": {}}
        self.commits: int = manifest["commits"]
        self.notes: dict = manifest["notes"]
        self._tables = {
            name: _TableMetadata(
                **entry | {"loads": [_Load(*load) for load in entry["loads"]]}
            )
            for name, entry in manifest["tables"].items()
        }

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Self:
        """Create an empty store in the session's shared scratch space."""
        return cls(spark, scratch_folder(spark, label))

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    @property
    def tables(self) -> list[str]:
        """The sorted table names."""
        return sorted(self._tables)

    def folders(self, table: str) -> list[str]:
        """Return the table's active load folders. Other folders under its path are not read."""
        return [self._folder(table, load.id) for load in self._table(table).loads]

    def read(self, table: str, after: int = 0) -> DataFrame:
        """Read the table as of the current commit. Later commits do not affect the result.

        With `after`, read only loads written after that commit number. Compaction counts as a
        write, so the result may include older rows.
        """
        loads = [
            load
            for load in self._table(table).loads
            if int(load.id.split("-")[0]) > after
        ]
        return self._visible(table, loads).drop(IS_OPEN)

    def read_open(self, table: str) -> DataFrame:
        """Read the provisional rows without listing or scanning loads before the last append."""
        loads = self._table(table).loads
        last_append_id = max(load.id for load in loads if load.appends)
        df = self._visible(table, [load for load in loads if load.id >= last_append_id])
        return df.where(IS_OPEN).drop(IS_OPEN)

    def create_views(self) -> None:
        """Register each table as a temporary view with the same name."""
        for table in self.tables:
            self.read(table).createOrReplaceTempView(table)

    def name_table(
        self,
        table: str,
        name: str,
        comment: str,
        column_comments: Mapping[str, str] | None = None,
    ) -> None:
        """Register a catalog view, `name`, that exposes the table's latest commit to all sessions.

        This also creates the helper view `NAME_committed` in the catalog.
        """
        base_view = f"{name}_committed"
        registered_views = self.notes.get(_VIEWS, {})
        alter_view_query(self.spark, base_view, self._visible_sql(table))
        create_view(
            self.spark,
            name,
            f"SELECT * FROM {base_view}",
            comment,
            column_comments or {},
        )
        if registered_views.get(table) != base_view:
            self.notes[_VIEWS] = registered_views | {table: base_view}
            self.commit()

    def commit(self, *writes: Write) -> None:
        """Run the writes concurrently, then commit them atomically along with `notes`."""
        if len({write.table for write in writes}) < len(writes):
            raise ValueError("A commit can write to each table only once.")
        self._publish(
            {write.table: (self._table_after(write), write.rows) for write in writes}
        )

    def compact(self, table: str, newest: int = 0, sort_by: Sequence[str] = ()) -> None:
        """Rewrite a table, or only its `newest` loads, as one load without superseded rows.

        With `sort_by`, files are range-partitioned on those columns to enable data skipping.
        """
        metadata = self._table(table)
        retained = metadata.loads[:-newest]
        to_compact = metadata.loads[-newest:]
        # Tombstones must be kept as long as there are older loads they could apply to.
        df = (
            self._newest_rows(table, to_compact)
            if retained
            else self._visible(table, to_compact)
        )
        new_load = _Load(
            self._new_load_id(),
            appends=any(load.appends for load in to_compact),
            upserts=bool(retained) and any(load.upserts for load in to_compact),
            writes=sum(load.writes for load in to_compact),
        )
        partition_by = metadata.partition_by
        df = (
            df.sort(*partition_by, *sort_by)
            if sort_by
            else df.hint("rebalance", *partition_by)
        )
        self._publish({table: (metadata._replace(loads=[*retained, new_load]), df)})

    def tidy(self, at_most: int = 32) -> None:
        """Compact each table's trailing loads when more than `at_most` have the same write count.

        When called after every micro-batch, this leaves one folder per few days of streaming.
        """
        for name in self.tables:
            while (num_small_loads := self._table(name).piled_up()) > at_most:
                self.compact(name, num_small_loads)

    def _table(self, name: str) -> _TableMetadata:
        if name not in self:
            raise KeyError(f"No table {name!r} in {self.root}. It holds {self.tables}.")
        return self._tables[name]

    def _table_after(self, write: Write) -> _TableMetadata:
        schema = write.rows.drop(IS_DELETED).schema
        if write.replaces or write.table not in self:
            flags = [IS_OPEN] if IS_OPEN in schema.names else []
            metadata = _TableMetadata(
                schema.jsonValue(), [*flags, *write.partition_by], key=[], loads=[]
            )
        else:
            metadata = self._tables[write.table]
            expected = {
                field.simpleString() for field in StructType.fromJson(metadata.schema)
            }
            if schema_diff := expected ^ {field.simpleString() for field in schema}:
                raise ValueError(
                    f"Rows don't fit table {write.table!r}: {sorted(schema_diff)}."
                )
        load = _Load(
            self._new_load_id(), appends=not write.key, upserts=bool(write.key)
        )
        return metadata._replace(
            key=list(write.key or metadata.key), loads=[*metadata.loads, load]
        )

    def _publish(self, changes: dict[str, tuple[_TableMetadata, DataFrame]]) -> None:
        """Write the new load for each changed table, then publish the manifest."""

        def write_load(name: str) -> None:
            metadata, df = changes[name]
            writer = df.write.options(**_WRITE_OPTIONS).partitionBy(
                metadata.partition_by
            )
            writer.parquet(self._folder(name, metadata.loads[-1].id))

        run_concurrently(self.spark, write_load, changes)
        version = self.commits + 1
        tables = self._tables | {
            name: metadata for name, (metadata, _) in changes.items()
        }
        entries = {name: metadata._asdict() for name, metadata in tables.items()}
        self._manifests.publish(
            version, {"commits": version, "tables": entries, "notes": self.notes}
        )
        self.commits, self._tables = version, tables
        logger.info("Commit %d of %s wrote %s.", version, self.root, ", ".join(changes))
        for table, view in self.notes.get(_VIEWS, {}).items():
            if table in changes:
                alter_view_query(self.spark, view, self._visible_sql(table))

    def _visible_sql(self, name: str) -> str:
        """Build the SQL query equivalent to `read`."""
        metadata = self._table(name)
        columns = [
            f"`{column}`" for column in StructType.fromJson(metadata.schema).names
        ]

        def scan(upserts: bool) -> str:
            folders = [
                f"{_LOAD_ID}={load.id}"
                for load in metadata.loads
                if load.upserts == upserts
            ]
            layout = metadata.stored_schema(), metadata.partition_by
            return build_folder_scan_sql(
                self.spark, f"{self.root}/{name}", folders, *layout, upserts
            )

        relation = f"({scan(False)})"
        exclude_condition = f"{IS_DELETED} IS TRUE"
        if any(load.upserts for load in metadata.loads):
            join_condition = " AND ".join(
                f"own.`{key}` <=> later.`{key}`" for key in metadata.key
            )
            relation = f"""({scan(False)} UNION ALL {scan(True)}) own ANTI JOIN ({scan(True)}) later
                ON {join_condition} AND own.{_LOAD_ID} < later.{_LOAD_ID}"""
        if IS_OPEN in metadata.partition_by:
            last_append_id = max(
                (load.id for load in metadata.loads if load.appends), default=""
            )
            exclude_condition += f" OR {IS_OPEN} AND {_LOAD_ID} < '{last_append_id}'"
            columns.remove(f"`{IS_OPEN}`")
        return f"SELECT {', '.join(columns)} FROM {relation} WHERE NOT ({exclude_condition})"

    def _visible(self, name: str, loads: Sequence[_Load]) -> DataFrame:
        df = self._newest_rows(name, loads)
        return df.where(~F.col(IS_DELETED).eqNullSafe(True)).drop(IS_DELETED)

    def _newest_rows(self, name: str, loads: Sequence[_Load]) -> DataFrame:
        """Return the rows and tombstones not expired or superseded by a later load in `loads`."""
        metadata = self._table(name)
        df = self._scan(name, loads)
        append_ids = [load.id for load in loads[1:] if load.appends]
        if append_ids and IS_OPEN in metadata.partition_by:
            is_expired = F.col(IS_OPEN) & (F.col(_LOAD_ID) < append_ids[-1])
            # Keep expired upserts as tombstones so the rows they replaced do not reappear.
            was_upserted = F.col(_LOAD_ID).isin(
                [load.id for load in loads if load.upserts]
            )
            df = df.where(~is_expired | was_upserted)
            df = df.withColumn(IS_DELETED, F.col(IS_DELETED) | is_expired)
        if upserts := [load for load in loads[1:] if load.upserts]:
            latest_df = (
                self._scan(name, upserts)
                .groupBy(metadata.key)
                .agg(F.max(_LOAD_ID).alias("_latest"))
            )
            is_superseded = F.col(_LOAD_ID) < F.col("_latest")
            df = join_null_safe(df, latest_df, metadata.key, "left_anti", is_superseded)
        return df.drop(_LOAD_ID)

    def _scan(self, name: str, loads: Sequence[_Load]) -> DataFrame:
        metadata = self._table(name)
        schema = metadata.stored_schema()
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{name}"
        )
        df = reader.parquet(*(self._folder(name, load.id) for load in loads)).select(
            schema.names
        )
        # Spark reads empty-string partition values back as null.
        string_columns = [
            col for col in metadata.partition_by if schema[col].dataType == StringType()
        ]
        return df.fillna("", string_columns) if string_columns else df

    def _new_load_id(self) -> str:
        return f"{self.commits + 1:010d}-{uuid.uuid4().hex[:12]}"

    def _folder(self, table: str, load_id: str) -> str:
        return f"{self.root}/{table}/{_LOAD_ID}={load_id}"
