"""Hadoop file system operations that Spark's readers and writers do not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._system = self._path(location).getFileSystem(hadoop_conf)

    def qualified(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the folder's sorted, non-hidden entry names, or an empty list if it is missing."""
        if not self.exists(folder):
            return []
        statuses = self._system.listStatus(self._path(folder))
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, folder: str) -> int:
        return self._system.getContentSummary(self._path(folder)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, folder: str, name: str, text: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        temp_path = f"{folder}/_{uuid4().hex}"
        target = f"{folder}/{name}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, target)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(f"{target} was created by another writer")

    def delete(self, folder: str) -> None:
        self._system.delete(self._path(folder), True)
