"""Batch and streaming Spark data sources for a folder of uploaded ``.xlsx`` files.

Spark's built-in file sources skip empty files and names starting with ``_`` or ``.``, but every upload must be loaded
or reported regardless of its name. The ``uploads`` format returns raw file contents. The ``workbooks`` format parses
each file in the task that reads it, so its bytes never pass through the JVM. The ``upload_listing`` format returns only
metadata, so a batch job can select files with any filter or join before opening them. Options:

``tasks``
    Minimum number of tasks to distribute the files across, provided there are enough files.
``bytesPerTask``
    Approximate maximum bytes read per task, so the task count scales with the input size.
``journal``
    Streaming only: a dedicated folder for the file log, which must be retained as long as the checkpoint.
``maxFilesPerTrigger``
    Streaming only: maximum number of files admitted per trigger, oldest first.
``watch``
    Streaming only: whether to poll for files that arrive after the stream starts.

This module is pickled by value and sent with each task, so its only import from this package is the XLSX parser.
"""

from __future__ import annotations

import math
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablekeeper.sources.xlsx import BLOCK_COLUMNS, unpack

Batches = Iterator[pa.RecordBatch]

_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "modified_at": pa.timestamp("us"), "size": pa.int64()}
)
_LISTING_THREADS = 16
# Parsing zipped XML costs far more per byte than reading Parquet, and opening each file adds overhead.
_BYTES_PER_TASK = 16 * 2**20
_FILE_OPEN_COST_BYTES = 16 * 2**10


class Folder:
    """A folder on any file system supported by PyArrow. Paths without a scheme are treated as local."""

    def __init__(self, uri: str):
        uri = (
            re.sub("^s3a:", "s3:", uri)
            if re.match(r"\w+:/", uri)
            else f"file:{posixpath.abspath(uri)}"
        )
        self.system, self._base = FileSystem.from_uri(quote(uri, safe=":/@"))

    def locate(self, path: str) -> str:
        """Resolve a path relative to this folder to a full file system path."""
        return posixpath.join(self._base, path)

    def uploads(self, subfolders: Sequence[str] = ("",)) -> pa.Table:
        """Recursively list ``.xlsx`` files with their ``path``, ``modified_at`` (UTC) and ``size``."""
        return self.descend(subfolders)[0]

    def descend(
        self, folders: Sequence[str], folder_threshold: float = math.inf
    ) -> tuple[pa.Table, Sequence[str]]:
        """List breadth-first until a level has at least ``folder_threshold`` folders or none remain.

        Returns the files found so far and the folders not yet listed.
        """
        file_tables = [_LISTING_SCHEMA.empty_table()]
        with ThreadPoolExecutor(_LISTING_THREADS) as pool:
            while 0 < len(folders) < folder_threshold:
                listings = list(pool.map(self._list, folders))
                file_tables += [files for files, _ in listings]
                folders = [
                    folder for _, subfolders in listings for folder in subfolders
                ]
        return pa.concat_tables(file_tables).combine_chunks(), folders

    def _list(self, folder: str) -> tuple[pa.Table, list[str]]:
        entries = self.system.get_file_info(
            FileSelector(self.locate(folder), allow_not_found=bool(folder))
        )
        entries_with_paths = [
            (posixpath.join(folder, entry.base_name), entry) for entry in entries
        ]
        files = [
            {"path": path, "modified_at": entry.mtime, "size": entry.size}
            for path, entry in entries_with_paths
            if entry.is_file and path.lower().endswith(".xlsx")
        ]
        subfolders = [
            path
            for path, entry in entries_with_paths
            if entry.type == FileType.Directory
        ]
        return pa.Table.from_pylist(files, _LISTING_SCHEMA), subfolders

    def content(self, path: str) -> bytes:
        """Read a file's bytes. A file deleted since it was listed is treated as empty."""
        try:
            with self.system.open_input_file(self.locate(path)) as file:
                return file.read()
        except FileNotFoundError:
            return b""


def compute_task_count(
    num_files: int, size: int, min_tasks: int, bytes_per_task: int = _BYTES_PER_TASK
) -> int:
    """Return the number of tasks to use for ``num_files`` files with a total of ``size`` bytes."""
    return max(
        min(
            max(
                min_tasks,
                (size + num_files * _FILE_OPEN_COST_BYTES) // bytes_per_task + 1,
            ),
            num_files,
        ),
        1,
    )


def read_listed(
    listed: Iterable[pa.RecordBatch], uri: str, decode: Callable[[Batches], Batches]
) -> Batches:
    """Read each listed file into a ``content`` column and apply ``decode``, holding one file in memory at a time."""
    folder = Folder(uri)
    yield from decode(
        batch.slice(row_index, 1).append_column(
            "content", pa.array([folder.content(path)], pa.binary())
        )
        for batch in listed
        for row_index, path in enumerate(batch["path"].to_pylist())
    )


class Journal:
    """A log of the files admitted to a stream, with entries numbered from 1 to ``length``.

    Files can arrive with any modification time, so a timestamp watermark cannot identify new ones. Entry numbers
    serve as the stream's offsets instead, so a replayed micro-batch reads the same files.
    """

    def __init__(self, uri: str):
        self._folder = Folder(uri)
        self._folder.system.create_dir(self._folder.locate(""))
        entries = self._folder.system.get_file_info(
            FileSelector(self._folder.locate(""))
        )
        self.length = sum(entry.extension == "parquet" for entry in entries)
        self._paths = self.between(0, self.length)["path"].chunks

    def between(self, after: int, last: int) -> pa.Table:
        """Return the files logged in entries ``after`` (exclusive) to ``last`` (inclusive)."""
        read_entry = partial(
            pq.read_table, filesystem=self._folder.system, partitioning=None
        )
        return pa.concat_tables(
            [
                _LISTING_SCHEMA.empty_table(),
                *map(read_entry, map(self._entry, range(after + 1, last + 1))),
            ]
        )

    def unseen(self, files: pa.Table) -> pa.Table:
        """Return the files whose paths are not yet in the journal."""
        return files.filter(
            pc.invert(
                pc.is_in(files["path"], pa.chunked_array(self._paths, pa.string()))
            )
        )

    def add(self, files: pa.Table) -> None:
        """Write the next journal entry atomically."""
        temp_path = self._folder.locate(f"{uuid.uuid4().hex}.unfinished")
        pq.write_table(files, temp_path, filesystem=self._folder.system)
        self._folder.system.move(temp_path, self._entry(self.length + 1))
        self.length += 1
        self._paths += files["path"].chunks

    def _entry(self, number: int) -> str:
        return self._folder.locate(f"{number:012d}.parquet")


class _BaseFileReader:
    """Partition planning and file reading shared by the batch and streaming readers."""

    def __init__(
        self, options: Mapping[str, str], decode: Callable[[Batches], Batches]
    ):
        self._uri, self._decode = options["path"], decode
        self._tasks = int(options.get("tasks", 1))
        self._task_bytes = int(options.get("bytesPerTask", _BYTES_PER_TASK))

    def _dealt(self, files: pa.Table) -> list[InputPartition]:
        """Assign files to partitions round-robin, largest first, to balance partition sizes."""
        num_tasks = compute_task_count(
            len(files),
            pc.sum(files["size"]).as_py() or 0,
            self._tasks,
            self._task_bytes,
        )
        sorted_indices = np.argsort(-files["size"].to_numpy(), kind="stable")
        return [
            InputPartition(
                files.drop_columns("size").take(sorted_indices[task::num_tasks])
            )
            for task in range(num_tasks)
        ]

    def read(self, partition: InputPartition) -> Batches:
        """Read and decode the files in one partition."""
        yield from read_listed(partition.value.to_batches(), self._uri, self._decode)


class FolderReader(_BaseFileReader, DataSourceReader):
    """Batch reader for the files present in a folder at query planning time."""

    def partitions(self) -> list[InputPartition]:
        return self._dealt(Folder(self._uri).uploads())


class FolderStreamReader(_BaseFileReader, DataSourceStreamReader):
    """Streaming reader that processes each path once, even across restarts.

    The folder is listed again only when no files are pending.
    """

    def __init__(
        self, options: Mapping[str, str], decode: Callable[[Batches], Batches]
    ):
        super().__init__(options, decode)
        if "journal" not in options:
            raise ValueError(
                "a stream of uploads needs the option journal, a folder in which to note the files read"
            )
        self._journal_uri = options["journal"]
        self._batch_files = int(options.get("maxFilesPerTrigger", 1000))
        self._watch = options.get("watch", "true").lower() == "true"
        self._opened: Journal | None = None
        self._waiting: pa.Table | None = None

    @property
    def _journal(self) -> Journal:
        self._opened = self._opened or Journal(self._journal_uri)
        return self._opened

    def initialOffset(self) -> dict:
        return {"entry": 0}

    def latestOffset(self) -> dict:
        if self._waiting is None or (self._watch and not len(self._waiting)):
            new_files = self._journal.unseen(Folder(self._uri).uploads())
            self._waiting = new_files.sort_by(
                [("modified_at", "ascending"), ("path", "ascending")]
            )
        if len(self._waiting):
            self._journal.add(self._waiting[: self._batch_files])
            self._waiting = self._waiting[self._batch_files :]
        return {"entry": self._journal.length}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return self._dealt(self._journal.between(start["entry"], end["entry"]))


class ListingReader(DataSourceReader):
    """Batch reader that lists a folder in parallel.

    Planning traverses the tree only until there is a subfolder for every task. The tasks list the rest.
    """

    def __init__(self, options: Mapping[str, str]):
        self._uri = options["path"]
        self._tasks = int(options.get("tasks", 1))

    def partitions(self) -> list[InputPartition]:
        files, subfolders = Folder(self._uri).descend([""], self._tasks)
        splits = enumerate(np.array_split(np.arange(len(files)), self._tasks))
        return [
            InputPartition((files.take(indices), subfolders[task :: self._tasks]))
            for task, indices in splits
        ]

    def read(self, partition: InputPartition) -> Batches:
        files, subfolders = partition.value
        yield from pa.concat_tables(
            [files, Folder(self._uri).uploads(subfolders)]
        ).to_batches()


class ListingSource(DataSource):
    """Data source with one row per file: its relative ``path``, ``modified_at`` and ``size``."""

    @classmethod
    def name(cls) -> str:
        return "upload_listing"

    def schema(self) -> str:
        return "path string, modified_at timestamp_ntz, size bigint"

    def reader(self, schema: StructType) -> ListingReader:
        return ListingReader(self.options)


class UploadSource(DataSource):
    """Data source with one row per file: its relative ``path``, ``modified_at`` and ``content``."""

    @classmethod
    def name(cls) -> str:
        return "uploads"

    def schema(self) -> str:
        return "path string, modified_at timestamp_ntz, content binary"

    def reader(self, schema: StructType) -> FolderReader:
        return FolderReader(self.options, self._decoder(schema))

    def streamReader(self, schema: StructType) -> FolderStreamReader:
        return FolderStreamReader(self.options, self._decoder(schema))

    def _decoder(self, schema: StructType) -> Callable[[Batches], Batches]:
        return iter


class WorkbookSource(UploadSource):
    """Data source that parses workbooks into row blocks. The ``sheet`` option is a zero-based tab index or ``all``."""

    @classmethod
    def name(cls) -> str:
        return "workbooks"

    def schema(self) -> str:
        return f"path string, modified_at timestamp_ntz, {BLOCK_COLUMNS}"

    def _decoder(self, schema: StructType) -> Callable[[Batches], Batches]:
        sheet = self.options.get("sheet", "0")
        return partial(
            unpack,
            schema=to_arrow_schema(schema),
            sheet=None if sheet == "all" else int(sheet),
        )
