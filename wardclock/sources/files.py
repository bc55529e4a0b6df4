"""Directory and small-file operations on the cluster's configured file system."""

import hashlib

from pyspark import SparkContext
from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, context: SparkContext, location: str):
        self._path = getattr(context._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            context._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, with scheme and host, so that other tools resolve the same location."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        )

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write a UTF-8 file, failing if it already exists."""
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Write a file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def create_temporary_folder(self, folder: str) -> None:
        """Create a new folder that is deleted when the application exits."""
        if self.exists(folder):
            raise FileExistsError(folder)
        self.create_folder(folder)
        self._system.deleteOnExit(self._path(folder))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(target)

    def rename_once(self, source: str, target: str) -> None:
        """Rename idempotently, creating missing parent folders. A no-op if another attempt already created the target."""
        target_path = self._path(target)
        if not self._system.exists(target_path):
            self._system.mkdirs(target_path.getParent())
            if not self._system.rename(
                self._path(source), target_path
            ) and not self._system.exists(target_path):
                raise OSError(f"Could not rename {source} to {target}")

    def stamp(self, path: str) -> str:
        """Return a metadata fingerprint that changes when a file at or under `path` is added, removed, renamed or modified."""
        digest = hashlib.sha256(self.uri(path).encode())
        pending_paths = [self._path(path)]
        while pending_paths:
            statuses = {
                status.getPath().getName(): status
                for status in self._system.listStatus(pending_paths.pop())
            }
            for name, status in sorted(statuses.items()):
                digest.update(
                    f"{name}/{status.getLen()}/{status.getModificationTime()}/".encode()
                )
                if status.isDirectory():
                    pending_paths.append(status.getPath())
        return digest.hexdigest()

    def remove(self, path: str) -> None:
        """Recursively delete a file or folder. Use only on paths generated and written by the current run."""
        self._system.delete(self._path(path), True)


def require_exists(spark: SparkSession, path: str) -> str:
    """Validate that an input path exists and return it."""
    if not HadoopFileSystem(spark.sparkContext, path).exists(path):
        raise FileNotFoundError(f"Input not found: {path}")
    return path


def require_not_exists(spark: SparkSession, path: str) -> str:
    """Validate that an output path does not exist, to prevent overwrites, and return it."""
    if HadoopFileSystem(spark.sparkContext, path).exists(path):
        raise FileExistsError(f"Output exists already: {path}")
    return path
