"""File operations on any file system that Spark can reach: local, HDFS or an object store."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._to_path = self._hadoop.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._location = self._to_path(str(path))
        self._system = self._location.getFileSystem(self._settings)
        self._created: set[str] = set()

    def child(self, name: str) -> str:
        """Return the path of an entry in this directory."""
        return f"{self.path}/{name}"

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._location)

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._location)

    def names(self, subdir: str = ".") -> list[str]:
        """Return the sorted entry names, excluding hidden entries that Spark's readers skip."""
        location = self._to_path(self._location, subdir)
        if not self._system.exists(location):
            return []
        names = (
            entry.getPath().getName() for entry in self._system.listStatus(location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def adopt(self, source: str, name: str, replace: bool = False) -> None:
        """Move a completed file or directory into this directory as `name` with a single rename.

        Raises `FileExistsError` if the target exists, unless `replace` is set, which allows a file
        to overwrite an existing file.
        """
        source_path = self._to_path(source)
        target_path = self._to_path(self.child(name))
        if not self._system.exists(target_path):
            self.create()
            if not self._system.rename(source_path, target_path):
                raise OSError(f"Could not move {source} to {self.child(name)}")
            self._created.add(name)
        elif replace:
            options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            options[0] = self._hadoop.Options.Rename.OVERWRITE
            context = self._hadoop.FileContext.getFileContext(
                self._system.getUri(), self._settings
            )
            context.rename(source_path, target_path, options)
        else:
            raise FileExistsError(self.child(name))

    def discard_own(self, name: str) -> None:
        """Delete an entry only if this instance created it."""
        if name in self._created:
            self._created.remove(name)
            self._system.delete(self._to_path(self.child(name)), True)

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a unique hidden staging path in this directory and delete it on exit."""
        path = self.child(f"_staging-{uuid4().hex}")
        try:
            yield path
        finally:
            self._system.delete(self._to_path(path), True)

    def temporary(self, prefix: str) -> str:
        """Create a temporary subdirectory that is deleted when the application exits."""
        path = self.child(f"{prefix}-{uuid4().hex}")
        self._system.mkdirs(self._to_path(path))
        self._system.deleteOnExit(self._to_path(path))
        return path
