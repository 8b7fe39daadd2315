"""File operations for any Hadoop-compatible file system available to Spark."""

from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def get_java_class(spark: SparkSession, class_name: str) -> JavaObject:
    """Look up a class in Spark's JVM by its fully qualified name."""
    return getattr(spark.sparkContext._jvm, class_name)


class Location:
    """A file or folder identified by a path or URI."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._parse = get_java_class(spark, "org.apache.hadoop.fs.Path")
        self._path = self._parse(path)
        self._system = self._path.getFileSystem(self._settings)

    def child(self, name: str) -> "Location":
        """Return the location of `name` under this folder."""
        child = copy(self)
        child.path = f"{self.path}/{name}"
        child._path = self._parse(child.path)
        return child

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        statuses = self._system.listStatus(self._path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def create_folder(self) -> None:
        self._system.mkdirs(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file in this folder without overwriting an existing one."""
        temp_file = self.child(f"_draft-{uuid4().hex}")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self.child(name))

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder and delete it when the context exits."""
        folder = OwnedFolder(self, f"{prefix}-")
        folder.location.create_folder()
        try:
            yield folder.location.path
        finally:
            folder.remove()

    def move_to(self, target: "Location") -> None:
        """Rename to `target`, raising `FileExistsError` if it already exists."""
        self._system.mkdirs(target._path.getParent())
        try:
            moved = not target.exists() and self._system.rename(
                self._path, target._path
            )
        except Py4JJavaError:
            if not target.exists():
                raise
            moved = False
        if not moved:
            error_type = FileExistsError if target.exists() else OSError
            raise error_type(f"cannot move {self.path} to {target.path}")

    def parquet_columns(self) -> list[str] | None:
        """Return the data and partition column names of the first Parquet file found, or None if there is none."""
        root = self._system.makeQualified(self._path).toString()
        files = self._system.listFiles(self._path, True)
        while files.hasNext():
            file_path = files.next().getPath()
            segments = file_path.toString().removeprefix(root).split("/")
            if not any(segment.startswith(("_", ".")) for segment in segments):
                reader = get_java_class(
                    self.spark, "org.apache.parquet.hadoop.ParquetFileReader"
                )
                schema = (
                    reader.readFooter(self._settings, file_path)
                    .getFileMetaData()
                    .getSchema()
                )
                partition_columns = [
                    segment.partition("=")[0] for segment in segments if "=" in segment
                ]
                return [
                    schema.getFieldName(index)
                    for index in range(schema.getFieldCount())
                ] + partition_columns
        return None


class OwnedFolder:
    """A folder with a unique name generated by this process. Only these folders are ever deleted."""

    def __init__(self, parent: Location, prefix: str = ""):
        self.name = f"{prefix}{uuid4().hex}"
        self.location = parent.child(self.name)

    def remove(self) -> None:
        """Recursively delete the folder if it exists."""
        self.location._system.delete(self.location._path, True)
