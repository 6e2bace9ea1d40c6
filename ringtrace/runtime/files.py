"""I/O for small files, such as commit logs and training checkpoints, on any Hadoop file system."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class DamagedFileError(OSError):
    """Raised when a file fails the file system's checksum verification."""


class SharedPath:
    """A Hadoop path, resolved the same way as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: object):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._text = self._path.toString()
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._made_here = False

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._text}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def nearest_folder(self) -> str:
        """Return the absolute path of this directory, or of the one containing the file or glob."""
        path = self._system.makeQualified(self._path)
        while not (path.isRoot() or self._system.isDirectory(path)):
            path = path.getParent()
        return path.toUri().getPath()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def read_bytes(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        except Py4JJavaError as error:
            if "ChecksumException" in error.java_exception.getClass().getName():
                raise DamagedFileError(self._text) from error
            raise
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Write a new file, failing if the path already exists."""
        stream = self._system.create(self._path, False)
        self._made_here = True
        try:
            stream.write(content)
        finally:
            stream.close()

    def overwrite_with(self, parts: Sequence[SharedPath], trim: int = 0) -> None:
        """Overwrite this file with the concatenated ``parts``, dropping the last ``trim`` bytes."""
        copy = getattr(self._spark._jvm, "org.apache.commons.io.IOUtils").copyLarge
        remaining = (
            sum(part._system.getFileStatus(part._path).getLen() for part in parts)
            - trim
        )
        with closing(self._system.create(self._path, True)) as target:
            for part in parts:
                with closing(part._system.open(part._path)) as source:
                    remaining -= copy(source, target, 0, remaining)

    def rename(self, target: SharedPath) -> None:
        """Move this file to ``target``, which must not already exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(str(target))

    def make_temporary_folder(self) -> None:
        """Create a directory that is deleted on application exit, failing if it already exists."""
        if self.exists():
            raise FileExistsError(self._text)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
        self._made_here = True

    def remove(self) -> None:
        """Delete this file or directory, failing unless this instance created it."""
        if not self._made_here:
            raise PermissionError(f"{self._text} was not made by this run")
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
