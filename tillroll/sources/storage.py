"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop configuration, so they work on any path that Spark can read
(``hdfs://``, ``s3a://``, ``file:``). They handle only file names and headers, never data rows.
"""

import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import cached_property
from pathlib import Path

from pyspark.sql import SparkSession

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


class TemporaryFolder(AbstractContextManager):
    """A new, randomly named folder, deleted when its ``with`` block or the application exits.

    The library never deletes anything other than these folders.
    """

    def __init__(self, file_system, path_factory, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._fs, self._made = file_system, path_factory(self.path)
        self._fs.mkdirs(self._made)
        self._fs.deleteOnExit(self._made)

    def __exit__(self, *_exc_info) -> None:
        self._fs.delete(self._made, True)
        self._fs.cancelDeleteOnExit(self._made)


class Storage:
    """A wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._gateway = spark.sparkContext._gateway
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(root).getFileSystem(self._conf)

    def _java(self, class_name: str):
        return getattr(self._gateway.jvm, class_name)

    def _java_array(self, java_class, items: Sequence):
        array = self._gateway.new_array(java_class, len(items))
        for index, item in enumerate(items):
            array[index] = item
        return array

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.getFileStatus(self._path(path)).isDirectory()

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, as Spark reports it in ``_metadata.file_path``."""
        qualified = self._fs.makeQualified(self._path(path)).toString()
        return self._path(qualified).toUri().toString()

    def mounted_path(self, path: str) -> Path | None:
        """Return the local OS path for a ``file:`` path, or None for any other scheme."""
        uri = self._fs.makeQualified(self._path(path)).toUri()
        return Path(uri.getPath()) if uri.getScheme() == "file" else None

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists(folder):
            return []
        statuses = self._fs.listStatus(self._path(folder))
        # Fetch all paths as one string, because a JVM call per entry is slow.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        path_seq = self._java("scala.collection.immutable.ArraySeq").unsafeWrapArray(
            paths
        )
        names = (
            path.rpartition("/")[2]
            for path in path_seq.mkString("\0").split("\0")
            if path
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def first_line(self, path: str) -> str:
        """Return a text file's first line as Spark reads it, or "" if the file is empty."""
        stream = self._fs.open(self._path(path))
        try:
            reader = self._java("java.io.InputStreamReader")(stream, "UTF-8")
            line = self._java("java.io.BufferedReader")(reader).readLine()
        finally:
            stream.close()
        return (line or "").removeprefix(_BYTE_ORDER_MARK)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def temporary_folder(self, parent: str, prefix: str) -> TemporaryFolder:
        return TemporaryFolder(self._fs, self._path, parent, prefix)

    def create(self, path: str, content: str | bytes = "") -> None:
        """Create a small file; fail if the path already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder; fail if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def move_over(self, source: str, target: str) -> None:
        """Rename a completed file in a single operation, overwriting any existing target."""
        local_source = self.mounted_path(source)
        local_target = self.mounted_path(target)
        if (
            local_target
            and local_target.with_name(f".{local_target.name}.crc").exists()
        ):
            # A concatenated file has no checksums and must not be verified against stale ones.
            local_source.with_name(f".{local_source.name}.crc").touch()
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self._java_array(rename_enum, [rename_enum.OVERWRITE])
        self._context.rename(self._path(source), self._path(target), options)

    @cached_property
    def _context(self):
        context_class = self._java("org.apache.hadoop.fs.FileContext")
        return context_class.getFileContext(self._fs.getUri(), self._conf)

    def can_splice(self, folder: str) -> bool:
        """Check if parts can be concatenated without a single writer (HDFS or a mounted disk)."""
        if self.mounted_path(folder):
            return True
        return self._fs.hasPathCapability(
            self._path(folder), "fs.capability.paths.concat"
        )

    def splice(self, parts: list[str], target: str) -> None:
        """Natively concatenate files from one folder, in order, into a new file in that folder."""
        self.create(target)
        sources = self._java_array(self._path, [self._path(part) for part in parts])
        self._fs.concat(self._path(target), sources)
