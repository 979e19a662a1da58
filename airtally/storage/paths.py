"""Path operations for any file system that Spark can read and write."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class HadoopPath:
    """A file or folder accessed through the Hadoop FileSystem API, using the Spark session's configuration."""

    _uri: str
    _file_system: JavaObject
    _java_path: JavaClass

    @classmethod
    def of(cls, spark: SparkSession, uri: str) -> HadoopPath:
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = path_class(str(uri))
        file_system = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        return cls(file_system.makeQualified(path).toString(), file_system, path_class)

    def __truediv__(self, name: str) -> HadoopPath:
        return replace(self, _uri=f"{self._uri.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self._uri

    @property
    def name(self) -> str:
        return self._uri.rpartition("/")[2]

    @property
    def parent(self) -> HadoopPath:
        return replace(self, _uri=self._uri.rpartition("/")[0])

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def child_names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def files_and_bytes(self) -> tuple[int, int]:
        """Return the file count and total bytes of this folder, including subfolders."""
        summary = self._file_system.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def make_folder(self) -> None:
        if not self._file_system.mkdirs(self._path):
            raise OSError(f"cannot create {self}")

    def move_to(self, target: HadoopPath) -> None:
        """Rename to `target`. The target must not exist, but its parent folder must."""
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def read_bytes(self) -> bytes:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write `content` to a new file, failing if the file already exists."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def delete(self) -> None:
        self._file_system.delete(self._path, True)

    def delete_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)

    @cached_property
    def _path(self) -> JavaObject:
        return self._java_path(self._uri)
