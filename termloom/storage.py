"""Listings, renames and small control files on any file system that Spark can access."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import SparkSession

# Prefixes of the folders in which this library and Spark keep uncommitted files.
_TEMP_PATH_PREFIXES = ("_staging-", "_temporary")


def is_hidden(path: str) -> bool:
    """Return whether Spark's readers skip `path` because a segment starts with `.` or `_`."""
    return any(segment.startswith((".", "_")) for segment in path.split("/"))


def is_safe_relative_path(path: str) -> bool:
    """Return whether a relative path is normalized and stays inside its base folder."""
    return all(segment not in ("", ".", "..") for segment in path.split("/"))


class FileState(NamedTuple):
    """A file's size in bytes and its modification time in milliseconds since the epoch."""

    size: int
    modified: int


class Folder:
    """A folder accessed through Hadoop's FileSystem API. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        root = self._new_path(str(path))
        fs = root.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        self.uri = fs.makeQualified(root).toString().rstrip("/")
        self._verifying_system = fs
        # Use the raw local file system to avoid writing checksum files next to published files.
        self._system = fs.getRawFileSystem() if self.uri.startswith("file:") else fs

    def __truediv__(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def child(self, name: str) -> Folder:
        return Folder(self.spark, self / name)

    def create(self) -> None:
        self._system.mkdirs(self._new_path(self.uri))

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._new_path(self / name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted non-hidden entry names of this folder, or of its subfolder `name`."""
        return sorted(entry for entry, _ in self._entries(name) if not is_hidden(entry))

    def files(self, name: str = "", hidden: bool = False) -> dict[str, FileState]:
        """Recursively list committed files in this folder or at `name`, optionally `hidden` too."""
        file_states = {}
        for entry, status in self._entries(name):
            if hidden or not is_hidden(entry):
                path = f"{name}/{entry}" if name else entry
                if not status.isDirectory():
                    is_requested_file = (
                        name.endswith(entry)
                        and status.getPath().toString() == self / name
                    )
                    state = FileState(status.getLen(), status.getModificationTime())
                    file_states[name if is_requested_file else path] = state
                elif not entry.startswith(_TEMP_PATH_PREFIXES):
                    file_states.update(self.files(path, hidden))
        return file_states

    def _entries(self, name: str) -> Iterator[tuple]:
        path = self._new_path(self / name)
        for status in (
            self._system.listStatus(path) if self._system.exists(path) else ()
        ):
            yield status.getPath().getName(), status

    def read_text(self, name: str) -> str:
        """Return the content of a small UTF-8 file."""
        with closing(self._system.open(self._new_path(self / name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def read_start(self, name: str, size: int) -> bytes:
        """Read up to `size` bytes from the start of a file, decompressing by file extension."""
        path = self._new_path(self / name)
        codec = self._codecs.getCodec(path)
        with ExitStack() as stack:
            stream = stack.enter_context(closing(self._verifying_system.open(path)))
            if codec:
                stream = stack.enter_context(closing(codec.createInputStream(stream)))
            return bytes(stream.readNBytes(size))

    @cached_property
    def _codecs(self):
        compress = self.spark._jvm.org.apache.hadoop.io.compress
        return compress.CompressionCodecFactory(self._system.getConf())

    def mirror(self, name: str, target_folder: Folder, target_name: str) -> None:
        """Symlink a file into `target_folder` if both folders are mounted, otherwise copy it."""
        source = self._new_path(self / name)
        target = self._new_path(target_folder / target_name)
        target_folder._system.mkdirs(target.getParent())
        if self.is_mounted and target_folder.is_mounted:
            os.symlink(source.toUri().getPath(), target.toUri().getPath())
        else:
            conf = self._system.getConf()
            self._hadoop.FileUtil.copy(
                self._system, source, target_folder._system, target, False, conf
            )

    def write_text(self, name: str, text: str) -> None:
        """Write a small file atomically."""
        temp_uri = self / f"_pending-{uuid.uuid4().hex}"
        with closing(self._system.create(self._new_path(temp_uri))) as stream:
            stream.write(text.encode())
        self.move_in(temp_uri, name)

    def move_in(self, source_uri: str, name: str) -> None:
        """Rename a fully written file to `name`, overwriting any existing file."""
        source = self._new_path(source_uri)
        target = self._new_path(self / name)
        if self._system.isDirectory(target):
            raise IsADirectoryError(f"{self / name} is a folder")
        self._system.mkdirs(target.getParent())
        if not self._system.rename(source, target):
            rename_enum = getattr(self._hadoop, "Options$Rename")
            context = self._hadoop.FileContext.getFileContext(
                target.toUri(), self._system.getConf()
            )
            context.rename(
                source, target, self._java_array(rename_enum, [rename_enum.OVERWRITE])
            )

    @property
    def is_mounted(self) -> bool:
        """Whether tasks can open this folder's files as local files."""
        return self.uri.startswith("file:")

    @property
    def can_concat(self) -> bool:
        """Whether the file system supports native file concatenation."""
        return self._system.hasPathCapability(
            self._new_path(self.uri), "fs.capability.paths.concat"
        )

    def concat(self, parts: Sequence[str], name: str) -> None:
        """Concatenate `parts` into the new file `name`, natively if supported or by streaming."""
        target = self._new_path(self / name)
        sources = [self._new_path(self / part) for part in parts]
        with closing(self._system.create(target)) as output_stream:
            for source in () if self.can_concat else sources:
                with closing(self._system.open(source)) as input_stream:
                    input_stream.transferTo(output_stream)
        if self.can_concat:
            self._system.concat(target, self._java_array(self._new_path, sources))

    def _java_array(self, java_class, items: Sequence):
        array = self.spark.sparkContext._gateway.new_array(java_class, len(items))
        for index, item in enumerate(items):
            array[index] = item
        return array

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a new hidden subfolder for uncommitted files, and delete it on exit."""
        folder = self.child(f"_staging-{uuid.uuid4().hex}")
        try:
            yield folder
        finally:
            folder.discard()

    def discard(self) -> None:
        """Recursively delete this folder. Use only on folders created by the running job."""
        self._system.delete(self._new_path(self.uri), True)
