"""Small-file I/O and directory listings through the Hadoop FileSystem API."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on any filesystem that Spark can access. It need not exist yet.

    It can store metadata records (notes): small JSON files, numbered sequentially per topic, in
    subfolders that Spark ignores. Records are written atomically, so jobs use them as commit
    markers.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI of the folder, for use on executors."""
        return self._files.makeQualified(self._at("")).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List the entries visible to Spark: those that do not start with ``_`` or ``.``."""
        if not self.has(subfolder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(subfolder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def add_file(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        with closing(self._files.create(self._at(name), False)) as stream:
            stream.write(content)

    def read_file(self, name: str) -> bytes:
        if not self.has(name):
            raise FileNotFoundError(f"{self.path} has no {name}")
        with closing(self._files.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes())

    def note(self, topic: str) -> dict | None:
        """Return the latest metadata record for ``topic``, if any."""
        record_count = self._note_count(topic)
        return (
            json.loads(self.read_file(f"_{topic}/{record_count}.json"))
            if record_count
            else None
        )

    def add_note(self, topic: str, metadata: dict) -> None:
        """Commit a metadata record atomically by writing a temporary file and renaming it."""
        temp_path = f"_{topic}/{uuid.uuid4().hex}.draft"
        self.add_file(temp_path, json.dumps(metadata).encode())
        final_path = f"_{topic}/{self._note_count(topic) + 1}.json"
        if not self._files.rename(self._at(temp_path), self._at(final_path)):
            raise OSError(
                f"could not record {topic} in {self.path}; is another job writing there?"
            )

    @contextmanager
    def new_version(self, topic: str) -> Iterator[str]:
        """Yield a new subfolder path, committed as the current version of ``topic`` on success."""
        version_dir = f"{topic}-{uuid.uuid4().hex}"
        yield f"{self.path}/{version_dir}"
        self.add_note(topic, {"folder": version_dir})

    def current_version(self, topic: str) -> str:
        """Return the path of the latest committed version of ``topic``."""
        if not (metadata := self.note(topic)):
            raise FileNotFoundError(f"{self.path} has no finished {topic}")
        return f"{self.path}/{metadata['folder']}"

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """Yield the relative path of a new hidden subfolder, which is deleted only on success."""
        scratch_dir = f"_scratch/{uuid.uuid4().hex}"
        yield scratch_dir
        self._files.delete(self._at(scratch_dir), True)

    def _at(self, name: str) -> JavaObject:
        return self._to_path(f"{self.path}/{name}")

    def _note_count(self, topic: str) -> int:
        """Count the metadata records for ``topic``.

        Records are numbered without gaps, so a binary search avoids a full directory listing.
        """

        def is_missing(sequence_number: int) -> bool:
            return not self.has(f"_{topic}/{sequence_number}.json")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
