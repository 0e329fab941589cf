"""Files that tasks write to, and read from, a folder that all executors share."""

import hashlib
import uuid
from collections.abc import Iterable

import pyarrow as pa
from pyarrow import fs


class SharedFolder:
    """A folder on a shared disk, HDFS or an object store, given by its full URI."""

    def __init__(self, uri: str) -> None:
        self._files, self._path = fs.FileSystem.from_uri(
            uri.replace("s3a://", "s3://", 1)
        )

    def add(self, parts: Iterable[bytes], suffix: str) -> str:
        """Write a file and return its name, which is a digest of its content.

        The file gets that name only once it is complete. A task that is lost leaves at most a
        hidden draft, and a repeated task writes the same file again instead of a second one.
        """
        self._files.create_dir(self._path)
        draft = f"{self._path}/.draft-{uuid.uuid4().hex}"
        digest = hashlib.sha256()
        with self._files.open_output_stream(
            draft, compression=None, buffer_size=2**20
        ) as file:
            for part in parts:
                file.write(part)
                digest.update(part)
        name = digest.hexdigest()[:32] + suffix
        self._files.move(draft, f"{self._path}/{name}")
        return name

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for reading at any offset."""
        return self._files.open_input_file(f"{self._path}/{name}")
