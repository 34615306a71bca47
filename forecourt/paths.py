"""Path helpers backed by the Hadoop FileSystem API, so paths resolve as they do in Spark."""

from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ClusterPath:
    spark: SparkSession
    location: str

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, child: str) -> "ClusterPath":
        return ClusterPath(self.spark, f"{self.location.rstrip('/')}/{child}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.location)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the absolute URI, using the default file system's scheme if the path has none."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def qualified(self) -> str:
        """Return the fully qualified path without percent-encoding, as Spark readers expect."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def folder_names(self) -> list[str]:
        """Return the sorted names of direct subfolders, or an empty list if the path is missing."""
        entries = self._file_system.listStatus(self._path) if self.exists() else []
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def touch(self) -> None:
        self._file_system.createNewFile(self._path)

    def rename(self, target: "ClusterPath") -> None:
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def new_subfolder(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subfolder that cannot collide with other runs."""
        folder = OwnFolder(self.spark, str(self / f"{prefix}-{uuid4().hex}"))
        folder.make_folder()
        return folder


class OwnFolder(ClusterPath):
    """A folder created by the current run. This is the only path type that supports deletion."""

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)
