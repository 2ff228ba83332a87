"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system, with an API similar to ``pathlib.Path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop.Path(str(path))
        self._fs = self._path.getFileSystem(self._conf)
        self._is_local = self._fs.getUri().getScheme() == "file"

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    def address(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._fs.mkdirs(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """List the sorted entry names matching ``pattern``; empty if the directory is missing."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names`` without fetching the others from the JVM."""
        entries = self._matches(pattern)
        return entries[-1].getPath().getName() if entries else None

    def _matches(self, pattern: str) -> Sequence[JavaObject]:
        return self._fs.globStatus(self._hadoop.Path(self._path, pattern)) or []

    def read_text(self) -> str:
        """Read the whole file as UTF-8. Intended for small files."""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def copy_into(self, output_stream: JavaObject) -> None:
        """Copy this file's bytes to an open output stream."""
        with closing(self._fs.open(self._path)) as stream:
            stream.transferTo(output_stream)

    def link_files(
        self, source: "Location", name_filter: Callable[[str], bool]
    ) -> list[str]:
        """Hard-link matching files from a local directory into this one and return their names."""
        source_dir = source._local_path()
        target_dir = self._local_path()
        names = list(filter(name_filter, os.listdir(source_dir)))
        for name in names:
            os.link(f"{source_dir}/{name}", f"{target_dir}/{name}")
        return names

    def _local_path(self) -> str:
        return self._fs.makeQualified(self._path).toUri().getPath()

    @contextmanager
    def publish(self, replace: bool = False) -> Iterator[JavaObject]:
        """Write atomically: yield a stream to a temporary file and rename it here on success."""
        # Locally Hadoop would add a checksum file, which makes reads fail after a manual edit.
        fs = self._fs.getRawFileSystem() if self._is_local else self._fs
        temp_path = self._hadoop.Path(self._path.getParent(), f".{uuid4().hex}")
        try:
            with closing(fs.create(temp_path, False)) as output_stream:
                yield output_stream
            target_exists = self.exists()
            if target_exists and not (replace and self.is_file()):
                raise FileExistsError(str(self))
            if target_exists and not self._is_local:
                self._take_over_from(temp_path)
            elif not fs.rename(temp_path, self._path):
                raise OSError(f"could not publish {self}")
        finally:
            fs.delete(temp_path, False)

    def _take_over_from(self, temp_path: JavaObject) -> None:
        """Rename ``temp_path`` over this path. Only the local file system overwrites by default."""
        options = self._spark.sparkContext._gateway.new_array(
            self._hadoop.Options.Rename, 1
        )
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(self._fs.getUri(), self._conf)
        context.rename(temp_path, self._path, options)


class RunOwnedDirectory(Location):
    """A uniquely named directory created by this run. No other location supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self, subpath: str = ".") -> None:
        """Recursively delete this directory, or only ``subpath`` within it."""
        self._fs.delete(self._hadoop.Path(self._path, subpath), True)

    def supports_links(self) -> bool:
        """Return whether hard links are supported here, as on most disks and network mounts."""
        if not self._is_local:
            return False
        with (self / "probe").publish():
            pass
        try:
            os.link(f"{self._local_path()}/probe", f"{self._local_path()}/link")
        except OSError:
            return False
        return True

    def hand_over(self, subpath: str, target: Location) -> None:
        """Move a file written by this run to its final location."""
        if not self._fs.rename(self._hadoop.Path(self._path, subpath), target._path):
            raise OSError(f"could not publish {target}")

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self.make_folder()
        self._fs.deleteOnExit(self._path)
