"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark uses."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def contains(self, name: str) -> bool:
        """Return whether a file or subdirectory with the given name exists."""
        return self._files.exists(self._new_path(self._path, name))

    def read_last(self, pattern: str) -> str | None:
        """Read the lexicographically last file matching the glob ``pattern``, or return None if none matches."""
        matches = self._files.globStatus(self._new_path(self._path, pattern))
        if not matches:
            return None
        stream = self._files.open(matches[len(matches) - 1].getPath())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. An existing file is never overwritten."""
        temp_path = self._new_path(self._path, f"_draft-{uuid4().hex}")
        target_path = self._new_path(self._path, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"another writer has already published {target_path.toString()}"
            )


class TemporaryFolder(Folder):
    """A uniquely named directory that is created on construction and deleted when Spark exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.location = f"{parent}/scratch-{uuid4().hex}"
        super().__init__(spark, self.location)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory immediately instead of on exit."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)
