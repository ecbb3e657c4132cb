"""Atomic commits across multiple Parquet tables.

Spark writes one table at a time, but related tables, such as a ledger and its balances, must stay consistent.
Each write is therefore staged in a new folder, and a small commit file, created last, lists the folders that
make up each table. Readers use the latest commit, so they never see uncommitted output from an interrupted
run, and input data is never overwritten.
"""

from __future__ import annotations

import json
import posixpath
import threading
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from concurrent.futures import Future, wait
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tablekeeper.operators.joins import null_safe_join, union_all
from tablekeeper.operators.ranking import last_per_key
from tablekeeper.operators.skew import repartition_for_write, is_broadcastable
from tablekeeper.session import (
    run_concurrently,
    run_in_background,
    materialize,
    new_temp_path,
)
from tablekeeper.sources import files
from tablekeeper.sources.schemas import SCHEMAS, validate_schema, get_schema

# Above these thresholds a table is fully rewritten, which limits how much readers have to merge or skip.
MAX_UPSERTS = 16
MAX_REPLACED_FILES = 2_000
_FILE_NAME_COLUMN = "_metadata.file_name"
_COMMIT_LOCK = threading.Lock()


class JobFailed(RuntimeError):
    """Raised when a transaction fails. The tables remain at the last commit."""


@dataclass(frozen=True)
class Part:
    """An immutable folder of Parquet files and the schema used to read it.

    ``replaces`` lists the files in the table's earlier parts that this part supersedes.
    """

    folder: str
    schema: str
    split_by: str | None = None
    replaces: list[str] = field(default_factory=list)
    condition: str | None = None

    def only(self, schema: str) -> Part:
        """Return a part that reads only the columns in ``schema`` from the same files."""
        return replace(self, schema=schema)

    def where(self, condition: str) -> Part:
        """Return a part that reads the same files, filtered by a SQL predicate."""
        return replace(self, condition=condition)


@dataclass(frozen=True)
class TableSlice:
    """All ``rows`` in a subset of a table's ``files``, or in the whole table if ``files`` is None."""

    table: str
    rows: DataFrame
    files: list[str] | None


class TableStore:
    """A transactional store for the tables under ``root``. Tables not yet written are read from ``source``.

    If the source is another store, this store starts as a shallow clone that shares its data files.
    Jobs use optimistic concurrency: a commit fails if another job has since modified a table it read or wrote.
    """

    def __init__(self, spark: SparkSession, root: str, source: str | None = None):
        self.spark = spark
        self.root = files.qualified(spark, root)
        self.source = source and files.qualified(spark, source)
        self.checked: set[str] = set()
        self._versions: dict[str, int] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, source: str | None = None) -> TableStore:
        """Create an empty store in the shared temporary folder for a dry run against ``source``."""
        return cls(spark, new_temp_path(spark, "tables"), source)

    def latest_commit(self, root: str) -> dict:
        """Return the latest commit under ``root`` (this store's root or source), or an empty dict if there is none."""
        commits_dir = f"{root}/_commits"
        version = self._versions[root] = files.last_number(
            self.spark, commits_dir, self._versions.get(root, 0)
        )
        return (
            json.loads(
                files.read_text(self.spark, f"{commits_dir}/{files.numbered(version)}")
            )
            if version
            else {}
        )

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables as of the latest commit."""
        return Snapshot(self)

    def read(self, table: str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(table)

    def begin(self) -> Transaction:
        """Begin a transaction. Its writes are not visible until it commits."""
        return Transaction(self)

    @contextmanager
    def change(self, job: str) -> Iterator[Transaction]:
        """Yield a transaction that commits when the block exits, or aborts if the block raises."""
        transaction = self.begin()
        try:
            yield transaction
            transaction.commit()
        except Exception as error:
            transaction.wait()
            raise JobFailed(
                f"{job} failed, and {self.root} stays at commit {transaction.version}: {error}"
            ) from error

    def stage(self, table: str, rows: DataFrame, split_by: str | None = None) -> Part:
        """Write rows to a new folder without committing them, optionally partitioned by ``split_by``."""
        part = Part(
            f"{self.root}/{table}/part=p{uuid.uuid4().hex}",
            rows.schema.toDDL(),
            split_by,
        )
        writer = (
            repartition_for_write(rows, split_by).write.partitionBy(split_by)
            if split_by
            else rows.write
        )
        writer.parquet(part.folder)
        return part

    def scan(self, *parts: Part, file_column: str | None = None) -> DataFrame:
        """Read parts using the first part's schema, optionally adding each row's file name as ``file_column``."""
        schema = parts[0].schema
        folders_by_layout = defaultdict(list)
        for part in parts:
            folders_by_layout[
                part.split_by,
                part.split_by and posixpath.dirname(part.folder),
                part.condition,
            ].append(part.folder)
        columns = StructType.fromDDL(schema).names + (
            [f"{_FILE_NAME_COLUMN} AS {file_column}"] if file_column else []
        )
        replaced_files = [name for part in parts for name in part.replaces]

        def read_folders(
            base_path: str | None, condition: str | None, folders: list[str]
        ) -> DataFrame:
            df = (
                self.spark.read.schema(schema)
                .options(**({"basePath": base_path} if base_path else {}))
                .parquet(*folders)
            )
            df = df.filter(condition) if condition else df
            return (
                df.filter(~col(_FILE_NAME_COLUMN).isin(replaced_files))
                if replaced_files
                else df
            ).selectExpr(*columns)

        return union_all(
            *(
                read_folders(base_path, condition, folders)
                for (_, base_path, condition), folders in folders_by_layout.items()
            )
        )


class Snapshot:
    """A store's tables as of one commit, along with the job progress checkpoints in ``marks``."""

    def __init__(self, store: TableStore):
        source_commit = store.source and store.latest_commit(store.source)
        commit = store.latest_commit(store.root) or source_commit or {}
        self.store = store
        self._source: str | None = (
            commit.get("source") if source_commit or not store.source else store.source
        )
        self.version: int = commit.get("version", 0)
        self.marks: dict = commit.get("marks", {})
        self.keys: dict[str, list[str]] = commit.get("keys", {})
        self._tables = {
            table: [Part(**part) for part in parts]
            for table, parts in commit.get("tables", {}).items()
        }

    def parts(self, table: str) -> list[Part]:
        """Return a table's parts, oldest first, or an empty list if it does not exist."""
        if table not in self._tables and self._source and table in SCHEMAS:
            return [Part(f"{self._source}/{table}.parquet", SCHEMAS[table])]
        return self._tables.get(table, [])

    def written_tables(self) -> list[str]:
        """Return the sorted names of the tables that jobs have written."""
        return sorted(self._tables)

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return bool(self.parts(table))

    def check(self, *tables: str) -> None:
        """Validate the schemas of any given tables that are still read from the source folder."""
        spark = self.store.spark

        def validate_table(table: str) -> None:
            validate_schema(
                table,
                spark.read.parquet(self.parts(table)[0].folder).schema,
                get_schema(table),
            )

        unchecked_tables = (
            sorted(set(tables) - set(self._tables) - self.store.checked)
            if self._source
            else []
        )
        run_concurrently(
            spark, *(partial(validate_table, table) for table in unchecked_tables)
        )
        self.store.checked.update(unchecked_tables)

    def read(self, table: str) -> DataFrame:
        """Read a table, merging in the latest upserted row for each key."""
        if not self.has(table):
            raise LookupError(f"{self.store.root} has no table {table}")
        parts = self.parts(table)
        if table not in self.keys or len(parts) == 1:
            return self.store.scan(*parts)
        base_df, *upsert_dfs = (self.store.scan(part) for part in parts)
        versioned_df = union_all(
            *(
                df.withColumn("_age", lit(version))
                for version, df in enumerate(upsert_dfs)
            )
        )
        return _upsert_rows(
            base_df,
            last_per_key(versioned_df, self.keys[table], ["_age"]).drop("_age"),
            self.keys[table],
        )

    def read_all(self, *tables: str) -> list[DataFrame]:
        """Read multiple tables and return them in the order given."""
        return [self.read(table) for table in tables]

    def excerpt(self, table: str, keys: DataFrame) -> TableSlice:
        """Return a slice of the files containing rows that match ``keys``, so an update rewrites only those files.

        Falls back to the whole table if it has an upsert key, is broadcastable or would exceed ``MAX_REPLACED_FILES``.
        """
        parts = self.parts(table)
        table_df = self.read(table)
        if table not in self.keys and not is_broadcastable(table_df):
            df = self.store.scan(*parts, file_column="_file")
            file_limit = MAX_REPLACED_FILES - sum(len(part.replaces) for part in parts)
            matched_files = (
                null_safe_join(df, keys, keys.columns, "left_semi")
                .select("_file")
                .distinct()
                .take(file_limit + 1)
            )
            if len(matched_files) <= file_limit:
                file_names = [name for (name,) in matched_files]
                return TableSlice(
                    table,
                    df.filter(col("_file").isin(file_names)).drop("_file"),
                    file_names,
                )
        return TableSlice(table, table_df, None)


class Transaction(Snapshot):
    """A set of writes committed atomically. Reads see the snapshot taken when the transaction began.

    Writes start immediately and run concurrently. Each table can be written only once per transaction.
    """

    def __init__(self, store: TableStore):
        super().__init__(store)
        self._marks_before = dict(self.marks)
        self._used: set[str] = set()
        self._writes: dict[str, list[Part | Future[Part]]] = {}
        self._upsert_keys: dict[str, list[str]] = {}

    def parts(self, table: str) -> list[Part]:
        """Return a table's parts as of the start of the transaction, and track the table for conflict detection."""
        self._used.add(table)
        return super().parts(table)

    def replace(
        self, table: str, *content: DataFrame | Part, split_by: str | None = None
    ) -> None:
        """Overwrite a table with the given DataFrames or staged parts."""
        self._write(table, content, split_by)

    def replace_excerpt(self, table_slice: TableSlice, *rows: DataFrame) -> None:
        """Replace a table slice with ``rows``, writing each DataFrame to its own folder. Other files are unchanged."""
        if table_slice.files is None:
            self.replace(table_slice.table, *rows)
        else:
            self._write(
                table_slice.table,
                [*self.parts(table_slice.table), *rows],
                replaces=table_slice.files,
            )

    def append(
        self, table: str, content: DataFrame | Part, split_by: str | None = None
    ) -> None:
        """Append rows to a table, creating it if needed. Existing rows are not rewritten."""
        if table in self.keys:
            raise ValueError(
                f"table {table} is kept by key, so rows are upserted rather than appended"
            )
        existing_parts = self.parts(table)
        if existing_parts:
            schema = (
                StructType.fromDDL(content.schema)
                if isinstance(content, Part)
                else content.schema
            )
            validate_schema(table, schema, StructType.fromDDL(existing_parts[0].schema))
        self._write(table, [*existing_parts, content], split_by)

    def upsert(self, table: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Upsert whole rows by key. Usually only the incoming rows are written, to be merged on read."""
        existing_parts = self.parts(table)
        merge_on_read = len(existing_parts) <= (
            MAX_UPSERTS if self.keys.get(table) == list(key) else 1
        )
        self._write(
            table,
            (
                [*existing_parts, rows]
                if merge_on_read
                else [_upsert_rows(self.read(table), materialize(rows), key)]
            ),
        )
        self._upsert_keys[table] = list(key)

    def written(self, table: str) -> DataFrame:
        """Read back the last part that this transaction wrote to a table."""
        return self.store.scan(_resolve_part(self._writes[table][-1]))

    def wait(self) -> None:
        """Wait for all in-flight writes to finish, whether they succeed or fail."""
        wait(
            [
                part
                for parts in self._writes.values()
                for part in parts
                if isinstance(part, Future)
            ]
        )

    def commit(self) -> None:
        """Commit all writes and updated ``marks``. Does nothing if there are none."""
        updated_marks = {
            name: mark
            for name, mark in self.marks.items()
            if mark != self._marks_before.get(name)
        }
        written_parts = {
            table: [_resolve_part(part) for part in parts]
            for table, parts in self._writes.items()
        }
        while updated_marks or written_parts:
            with _COMMIT_LOCK, suppress(FileExistsError):
                return self._commit_after(
                    self.store.snapshot(), written_parts, updated_marks
                )

    def _commit_after(
        self, latest: Snapshot, written_parts: dict[str, list[Part]], marks: dict
    ) -> None:
        conflicts = [
            table
            for table in sorted({*self._used, *written_parts})
            if latest.parts(table) != self.parts(table)
        ]
        if conflicts:
            raise RuntimeError(
                f"another job has meanwhile changed {', '.join(conflicts)}"
            )
        commit = {
            "version": latest.version + 1,
            "source": self._source,
            "marks": latest.marks | marks,
            "keys": {
                table: key
                for table, key in latest.keys.items()
                if table not in written_parts
            }
            | self._upsert_keys,
            "tables": {
                table: [asdict(part) for part in parts]
                for table, parts in (latest._tables | written_parts).items()
            },
        }
        file_name = files.numbered(commit["version"])
        files.create_file_atomically(
            self.store.spark,
            f"{self.store.root}/_commits",
            file_name,
            json.dumps(commit, indent=1),
        )

    def _write(
        self,
        table: str,
        content: Sequence[DataFrame | Part],
        split_by: str | None = None,
        replaces: Sequence[str] = (),
    ) -> None:
        def stage(rows: DataFrame) -> Part:
            part = self.store.stage(table, rows, split_by)
            return (
                replace(part, replaces=list(replaces)) if rows is content[-1] else part
            )

        def stage_async(rows: DataFrame) -> Future[Part]:
            return run_in_background(self.store.spark, partial(stage, rows))

        if table in self._writes:
            raise ValueError(f"this change has already written table {table}")
        self._writes[table] = [
            item if isinstance(item, Part) else stage_async(item) for item in content
        ]


def _resolve_part(part: Part | Future[Part]) -> Part:
    return part.result() if isinstance(part, Future) else part


def _upsert_rows(base_df: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return null_safe_join(base_df, rows.select(*key), key, "left_anti").unionByName(
        rows
    )
