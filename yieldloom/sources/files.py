"""File utilities for any file system that Spark can access."""

from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession

from yieldloom.session import built_once


@built_once
def _get_java_class(name: str) -> JavaClass:
    return getattr(SparkContext.getOrCreate()._jvm, name)


class Location:
    """A path on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    @cached_property
    def _handle(self) -> JavaObject:
        return _get_java_class("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self) -> JavaObject:
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def make_folder(self) -> None:
        self._system.mkdirs(self._handle)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this directory that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._system.globStatus((self / pattern)._handle)
        if not matches:
            return []
        # Join the paths in the JVM to fetch them all in a single Py4J call.
        paths = _get_java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        listing = _get_java_class("scala.Predef").genericWrapArray(paths).mkString("\n")
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in listing.split("\n")
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._system.getContentSummary(self._handle).getLength()

    def set_modified(self, epoch_seconds: int) -> None:
        """Set a file's modification time, which determines the order in which a stream reads landed files."""
        self._system.setTimes(self._handle, epoch_seconds * 1_000, -1)

    def write_bytes(self, content: bytes, replace: bool = False) -> None:
        """Write a small file. If it exists and ``replace`` is false, raise an error and leave it unchanged."""
        stream = self._system.create(self._handle, replace)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str, replace: bool = False) -> None:
        self.write_bytes(text.encode(), replace)

    def read_bytes(self) -> bytes:
        """Read a small file fully into memory."""
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()


class ManagedFolder(Location):
    """A new directory created and owned by this object, and therefore the only kind that may be deleted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.make_folder()

    def remove(self) -> None:
        self._system.delete(self._handle, True)

    def move_to(self, target: Location) -> None:
        """Publish the completed directory by renaming it to ``target``, which must not exist."""
        self._system.mkdirs(target._handle.getParent())
        if target.exists() or not self._system.rename(self._handle, target._handle):
            raise OSError(f"{self.path} cannot be moved to {target.path}.")
