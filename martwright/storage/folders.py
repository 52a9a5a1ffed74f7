"""File operations missing from the DataFrame API, implemented with the Hadoop FileSystem API."""

from pyspark.sql import SparkSession

# Options for all Parquet writes. The v2 writer uses delta encoding for sorted IDs and counters.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


class Folder:
    """A directory on any file system that the Spark session can read and write."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute_path(self) -> str:
        """Return the directory's absolute path, without scheme or host."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus(self._child(pattern)) or []
        return sorted(
            "/".join(s.getPath().toString().split("/")[-depth:]) for s in statuses
        )

    def record_number(self, number: int) -> None:
        """Persist a number atomically as the name of an empty marker file."""
        self._files.createNewFile(self._child(str(number)))

    def highest_number(self) -> int:
        """Return the highest number recorded in the directory, or 0 if there is none."""
        return max(map(int, self.find("[0-9]*")), default=0)

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        exists = self._files.exists(self._path)
        return self._files.getContentSummary(self._path).getLength() if exists else 0

    def make_temporary(self, name: str) -> str:
        """Create a subdirectory that is deleted on application exit and return its location."""
        child = self._child(name)
        if self._files.exists(child):
            raise FileExistsError(f"{self.location}/{name}")
        self._files.mkdirs(child)
        self._files.deleteOnExit(child)
        return f"{self.location}/{name}"

    def remove(self, name: str) -> None:
        """Delete a file or subdirectory. Callers must only pass paths they wrote in this run."""
        self._files.delete(self._child(name), True)
        self._files.cancelDeleteOnExit(self._child(name))

    def _child(self, name: str):
        return self._new_path(self._path, name)
