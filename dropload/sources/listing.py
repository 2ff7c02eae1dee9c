"""Every file below a live drop folder, listed and read in parallel.

Spark's own file sources leave out empty files and names that start with '_' or
'.', because their own side files look like that.  A delivery may look like that
too, so these readers ask the storage itself and leave out nothing.

The folder tree is walked a few levels deep until there are enough folders to
keep all tasks busy; each task then lists the folders it was given, one at a
time.  Storage is reached with pyarrow's file systems: local and mounted
folders, HDFS, S3 and Google Cloud Storage.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

LISTED = pa.schema([("rel_path", pa.string()), ("bytes", pa.int64()), ("modified", pa.timestamp("us", "UTC"))])
#: Folders that the walk looks for before it hands them out, unless the reader's option ``folders`` says otherwise.
FOLDERS = 256
#: Rows, and payload bytes, that a task hands on at once.
ROWS_AT_ONCE, BYTES_AT_ONCE = 10_000, 32 * 1024 * 1024


def storage(root: str) -> tuple[fs.FileSystem, str]:
    """The file system that serves ``root`` and the path of ``root`` on it, without a slash at its end."""
    if root.startswith("file:"):
        root = "/" + root.removeprefix("file:").lstrip("/")
    if root.startswith("/"):  # not a URI: '%' and blanks stand for themselves
        return fs.LocalFileSystem(), root.rstrip("/")
    system, path = fs.FileSystem.from_uri(root)
    return system, path.rstrip("/")


@dataclass
class FolderShare(InputPartition):
    """Folders for one task, with whether the folders below them are its task too."""

    folders: list[tuple[str, bool]]


class FolderReader(DataSourceReader):
    def __init__(self, root: str, folders: int):
        self.root, self.folders = root, folders

    def _children(self, system: fs.FileSystem, folder: str) -> list[fs.FileInfo]:
        # a folder of a live drop area may vanish after its parent was listed; the root may not
        return system.get_file_info(fs.FileSelector(folder, allow_not_found=folder != storage(self.root)[1]))

    def partitions(self) -> list[FolderShare]:
        system, root = storage(self.root)
        todo, opened = deque([root]), []
        while todo and len(todo) < self.folders:
            folder = todo.popleft()
            opened.append((folder, False))
            todo.extend(sorted(i.path for i in self._children(system, folder) if i.type == fs.FileType.Directory))
        return [FolderShare([share]) for share in [*opened, *((folder, True) for folder in todo)]]

    def read(self, partition: FolderShare) -> Iterator[pa.RecordBatch]:
        system, root = storage(self.root)
        todo = list(partition.folders)
        while todo:
            folder, deep = todo.pop()
            children = self._children(system, folder)
            if deep:
                todo.extend((i.path, True) for i in children if i.type == fs.FileType.Directory)
            files = [i for i in children if i.type == fs.FileType.File]
            for at in range(0, len(files), ROWS_AT_ONCE):
                some = files[at:at + ROWS_AT_ONCE]
                yield pa.record_batch([
                    pa.array([i.path[len(root):] for i in some], pa.string()), pa.array([i.size for i in some], pa.int64()),
                    pa.array([i.mtime for i in some], LISTED.field("modified").type)], schema=LISTED)


class DropFolder(DataSource):
    """``spark.read.format("drop_folder").load(root)``: rel_path (with a leading '/'), bytes and modified of each file."""

    @classmethod
    def name(cls) -> str:
        return "drop_folder"

    def schema(self) -> str:
        return "rel_path string, bytes bigint, modified timestamp"

    def reader(self, schema) -> FolderReader:
        return FolderReader(self.options["path"], int(self.options.get("folders", FOLDERS)))


def list_folder(spark: SparkSession, root: str, folders: int = FOLDERS) -> DataFrame:
    """One row for each file below ``root``, at any depth: rel_path, bytes and modified.

    Nothing is left out: empty files, hidden names and names with any signs are
    listed like others.  A missing ``root`` is an error.
    """
    spark.dataSource.register(DropFolder)
    return spark.read.format("drop_folder").option("folders", folders).load(root)


def with_content(listed: DataFrame, root: str) -> DataFrame:
    """``listed`` files of ``root`` with their bytes in ``content``, read where the rows are.

    A file that vanished since it was listed is an error.
    """
    names = listed.schema.names

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = storage(root)
        for batch in batches:
            start, held, contents = 0, 0, []
            for at, path in enumerate(batch.column("rel_path").to_pylist(), 1):
                with system.open_input_stream(base + path) as file:
                    contents.append(file.read())
                held += len(contents[-1])
                if held >= BYTES_AT_ONCE or at == batch.num_rows:
                    yield pa.record_batch([*batch.slice(start, at - start).columns, pa.array(contents, pa.binary())], [*names, "content"])
                    start, held, contents = at, 0, []

    schema = listed.withColumn("content", F.lit(None).cast("binary")).schema
    return listed.mapInArrow(read, schema)
