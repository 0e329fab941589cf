"""Marker files and directory listings on any file system that Spark can write to."""

import uuid
from itertools import accumulate

from pyspark.sql import SparkSession

# Directories created by this process. remove_if_own never deletes anything outside them.
_own_folders: set[str] = set()


class HadoopPath:
    """A path on local disk, HDFS or an object store, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._filesystem = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._filesystem.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._filesystem.exists(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        entries = self._filesystem.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._filesystem.getContentSummary(self._path).getLength()

    def fingerprint(self) -> str:
        """Return a fingerprint of size, file count and modification time for change detection."""
        summary = self._filesystem.getContentSummary(self._path)
        modified_at = self._filesystem.getFileStatus(self._path).getModificationTime()
        return f"{summary.getLength()}-{summary.getFileCount()}-{modified_at}"

    def read_text(self) -> str | None:
        """Read a small text file, or return ``None`` if it does not exist."""
        if not self.exists():
            return None
        stream = self._filesystem.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small text file."""
        stream = self._filesystem.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def note_as_own(self) -> None:
        """Register this directory and all its contents as created by the current process."""
        _own_folders.add(self.uri())

    def remove_if_own(self) -> bool:
        """Delete this path if the current process created it; return whether it is now absent."""
        segments = self.uri().split("/")
        if not _own_folders.isdisjoint(accumulate(segments, "{}/{}".format)):
            self._filesystem.delete(self._path, True)
            _own_folders.discard("/".join(segments))
        return not self.exists()


class TemporaryFolder(HadoopPath):
    """A new temporary directory, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent.rstrip('/')}/callmetry-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self._filesystem.mkdirs(self._path)
        self._filesystem.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._filesystem.delete(self._path, True)
        self._filesystem.cancelDeleteOnExit(self._path)
