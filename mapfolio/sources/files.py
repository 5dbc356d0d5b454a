"""List, read and write individual files on the executors, on any file system PyArrow supports.

Spark's binary file source builds the full listing on the driver and skips names that start with an
underscore or a dot, and Spark's sinks do not support custom file names.
"""

import os
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapfolio.operators.pages import FILE_KEY, with_perimeter_id
from mapfolio.operators.skew import repartition_by_hash
from mapfolio.sources.listing import (
    NAMES_PER_BATCH,
    Pager,
    default_pager,
    list_in_ranges,
)
from mapfolio.sources.store import hadoop_path, qualify_path

BYTES_PER_BATCH = 32 << 20
# Map Hadoop URI schemes to their PyArrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


class BufferedRangeReader:
    """A reader that supports bytes-style slicing without loading the whole file.

    Each read buffers ``read_ahead`` extra bytes to serve subsequent nearby slices.
    """

    def __init__(self, file: pa.NativeFile, read_ahead: int = 0):
        self._file = file
        self._size = file.size()
        self._ahead = read_ahead
        self._start, self._held = 0, b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, byte_range: slice) -> bytes:
        start, stop, _ = byte_range.indices(self._size)
        if start < self._start or stop > self._start + len(self._held):
            size = max(min(stop + self._ahead, self._size) - start, 0)
            self._start, self._held = start, self._file.read_at(size, start)
        return self._held[start - self._start : stop - self._start]


class Folder:
    """File access scoped to a root URI, including its scheme. Path traversal is rejected.

    Temporary files go under the ``staging`` subdirectory if given, otherwise next to their final
    path. Each writer gets its own staging directory to avoid lock contention between tasks.
    """

    def __init__(self, root: str, staging: str | None = None):
        scheme, _, rest = root.partition(":")
        if scheme == "file":
            self._store = fs.LocalFileSystem()
            self._root = "/" + rest.lstrip("/")
        else:
            uri = f"{_SCHEME_ALIASES.get(scheme, scheme)}:{rest}"
            self._store, self._root = fs.FileSystem.from_uri(uri)
        self._made = set()
        self._staging = staging and f"{staging}/{uuid.uuid4().hex}"

    def _locate(self, path: str) -> str:
        if ".." in path.split("/"):
            raise ValueError(f"the path {path!r} leads out of its folder")
        return posixpath.join(self._root, path.lstrip("/"))

    def _prepare(self, path: str) -> str:
        full_path = self._locate(path)
        if (parent := posixpath.dirname(full_path)) not in self._made:
            self._store.create_dir(parent)
            self._made.add(parent)
        return full_path

    def names(self, folder: str) -> Iterator[str]:
        """Yield the file names directly in ``folder``, or nothing if it does not exist."""
        full_path = self._locate(folder)
        if not isinstance(self._store, fs.LocalFileSystem):
            entries = self._store.get_file_info(
                fs.FileSelector(full_path, allow_not_found=True)
            )
            yield from (entry.base_name for entry in entries if entry.is_file)
        elif os.path.isdir(full_path):
            with os.scandir(full_path) as entries:
                yield from (entry.name for entry in entries if entry.is_file())

    def exists(self, path: str) -> bool:
        return self._store.get_file_info(self._locate(path)).is_file

    def sizes(self, paths: Iterable[str]) -> list[int | None]:
        """Return each file's size in bytes, or None for missing files."""
        return [
            info.size
            for info in self._store.get_file_info(list(map(self._locate, paths)))
        ]

    def read(self, path: str, max_bytes: int | None = None) -> bytes:
        with self._store.open_input_file(self._locate(path)) as file:
            return file.read(max_bytes)

    def chunks(self, path: str) -> Iterator[bytes]:
        with self._store.open_input_file(self._locate(path)) as file:
            while chunk := file.read(min(BYTES_PER_BATCH, file.size())):
                yield chunk

    @contextmanager
    def sliceable(
        self, path: str, max_bytes: int = BYTES_PER_BATCH, read_ahead: int = 0
    ) -> Iterator[bytes | BufferedRangeReader]:
        """Yield the file's bytes, or a :class:`BufferedRangeReader` if it exceeds ``max_bytes``."""
        with self._store.open_input_file(self._locate(path)) as file:
            yield (
                file.read()
                if file.size() <= max_bytes
                else BufferedRangeReader(file, read_ahead)
            )

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it on success, so ``path`` is never partial."""
        final_path = self._prepare(path)
        temp_dir = self._staging or posixpath.dirname(path)
        temp_path = self._prepare(f"{temp_dir}/.{uuid.uuid4().hex}.part")
        try:
            with self._store.open_output_stream(temp_path, buffer_size=1 << 16) as out:
                yield out
            self._put_in_place(temp_path, final_path)
        except BaseException:
            with suppress(OSError):
                self._store.delete_file(temp_path)
            raise

    def _put_in_place(self, temp_path: str, final_path: str) -> None:
        """Commit a file, preferring a hard link since mounts serialize cross-directory renames."""
        if self._staging and isinstance(self._store, fs.LocalFileSystem):
            # Fall back to a move if the destination exists or hard links are unsupported.
            with suppress(OSError):
                os.link(temp_path, final_path)
                return os.unlink(temp_path)
        self._store.move(temp_path, final_path)

    def archive(self, path: str, archive_dir: "Folder") -> None:
        """Move a file, if it exists, to the same path under ``archive_dir`` on this file system."""
        if self.exists(path):
            self._store.move(self._locate(path), archive_dir._prepare(path))


class Destination(NamedTuple):
    """An output root and its hidden staging subdirectory for in-progress files."""

    root: str
    staging: str

    def folder(self) -> Folder:
        return Folder(self.root, self.staging)


@contextmanager
def staged(spark: SparkSession, root: str) -> Iterator[Destination]:
    """Yield a destination at ``root`` with a new staging directory that is deleted on exit.

    This also removes partial files from failed tasks, keeping them out of the final output.
    """
    destination = Destination(qualify_path(spark, root), f".staging-{uuid.uuid4().hex}")
    try:
        yield destination
    finally:
        hadoop_fs, staging_path = hadoop_path(
            spark, f"{destination.root}/{destination.staging}"
        )
        hadoop_fs.delete(staging_path, True)


def archive_files(paths_df: DataFrame, root: str, archive_root: str) -> None:
    """Move existing files in the single-column ``paths_df`` from ``root`` to ``archive_root``."""
    root, archive_root = (
        qualify_path(paths_df.sparkSession, p) for p in (root, archive_root)
    )

    def archive_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        root_dir = Folder(root)
        archive_dir = Folder(archive_root)
        for batch in batches:
            for path in batch[0].to_pylist():
                root_dir.archive(path, archive_dir)
            yield batch

    paths_df.mapInArrow(archive_partition, paths_df.schema).write.format("noop").mode(
        "append"
    ).save()


def write_files(df: DataFrame, root: str, staging: str | None = None) -> DataFrame:
    """Lazily write each row's ``file_bytes`` to its ``path`` under ``root``.

    The result replaces ``file_bytes`` with ``size_bytes``. Writes are idempotent. Pass the
    ``staging`` directory from :func:`staged` to speed up concurrent writes to one directory.
    """
    root, metadata_df = qualify_path(df.sparkSession, root), df.drop(
        "file_bytes", "size_bytes"
    )
    metadata_cols = metadata_df.columns

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root_dir = Folder(root, staging)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["file_bytes"]):
                with root_dir.create(path) as out:
                    out.write(content.as_buffer())
            sizes = pc.binary_length(batch["file_bytes"]).cast(pa.int64())
            yield batch.select(metadata_cols).append_column("size_bytes", sizes)

    return df.mapInArrow(
        write_partition, f"{metadata_df.schema.toDDL()}, size_bytes bigint"
    )


def list_files(
    folders_df: DataFrame, root: str, pager: Pager | None = None
) -> DataFrame:
    """Expand each input row into one row per ``file_name`` in its ``folder`` under ``root``.

    With a ``pager`` (the default on S3), large directories are listed in parallel. Otherwise one
    task lists each directory: incrementally on a mounted file system, or in a single call.
    """
    root = qualify_path(folders_df.sparkSession, root)
    if pager := pager or default_pager(root):
        return list_in_ranges(folders_df, pager)

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root_dir = Folder(root)
        for batch in batches:
            for idx, folder in enumerate(batch["folder"].to_pylist()):
                listing = root_dir.names(folder)
                while names := list(islice(listing, NAMES_PER_BATCH)):
                    yield batch.take([idx] * len(names)).append_column(
                        "file_name", pa.array(names)
                    )

    schema = f"{folders_df.schema.toDDL()}, file_name string"
    return repartition_by_hash(folders_df, "folder").mapInArrow(list_partition, schema)


def list_pages(
    folders_df: DataFrame, root: str, pager: Pager | None = None
) -> DataFrame:
    """List the page files directly in each ``folder`` under ``root``.

    ``folders_df`` must also have ``theme`` and ``id_length`` columns.
    """
    return with_perimeter_id(
        list_files(folders_df.select("folder", "theme", "id_length"), root, pager)
    )


def read_pages(
    folders_df: DataFrame, root: str, pager: Pager | None = None
) -> DataFrame:
    """Return the pages from :func:`list_pages` with their size and content."""
    return with_content(list_pages(folders_df, root, pager), root)


def with_sizes(df: DataFrame, root: str) -> DataFrame:
    """Add ``size_bytes`` without opening the files, distributing each directory across tasks."""
    root = qualify_path(df.sparkSession, root)

    @F.arrow_udf("bigint")
    def get_file_sizes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        root_dir = Folder(root)
        yield from (
            pa.array(root_dir.sizes(paths.to_pylist()), pa.int64()) for paths in batches
        )

    size_col = get_file_sizes.asNondeterministic()(F.concat_ws("/", *FILE_KEY))
    return repartition_by_hash(df, *FILE_KEY).withColumn("size_bytes", size_col)


def with_content(df: DataFrame, root: str) -> DataFrame:
    """Read the listed files, shuffling only the listing to spread a directory across tasks."""
    root = qualify_path(df.sparkSession, root)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root_dir = Folder(root)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for files_read, path in enumerate(batch["path"].to_pylist(), 1):
                contents.append(root_dir.read(path))
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= BYTES_PER_BATCH or files_read == len(batch):
                    batch_slice = batch.slice(files_read - len(contents), len(contents))
                    yield batch_slice.append_column("file_bytes", pa.array(contents))
                    contents, buffered_bytes = [], 0

    paths_df = repartition_by_hash(
        df.withColumn("path", F.concat_ws("/", "folder", "file_name")), "path"
    )
    pages_df = paths_df.mapInArrow(
        read_partition, f"{paths_df.schema.toDDL()}, file_bytes binary"
    )
    return pages_df.withColumn("size_bytes", F.length("file_bytes").cast("long"))
