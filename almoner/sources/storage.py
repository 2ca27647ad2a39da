"""File system helpers built on the Hadoop FileSystem API, so they work with any path Spark can read."""

from pyspark.sql import SparkSession

_SUCCESS_MARKER = "/_SUCCESS"


class Location:
    """A file or directory on any file system available to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._path).isFile()

    def has_matches(self) -> bool:
        """Return whether this path, treated as a glob pattern, matches anything."""
        return bool(self._system.globStatus(self._path))

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the sorted matches."""
        return sorted(
            status.getPath().toString()
            for status in self._system.globStatus(self._path) or []
        )

    def write_text(self, content: str) -> None:
        """Create or overwrite a small UTF-8 file."""
        stream = self._system.create(self._path, True)
        try:
            stream.write(bytearray(content.encode()))
        finally:
            stream.close()

    def read_text(self) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, including hidden ones."""
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def move_to(self, path: str) -> None:
        """Move to ``path``, which must be on the same file system and must not exist yet."""
        target = Location(self._spark, path)
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Cannot move {self._path.toString()} to {path}.")

    def is_same_as(self, path: str) -> bool:
        """Return whether ``path`` resolves to the same fully qualified path."""
        other = Location(self._spark, path)
        return self._system.makeQualified(self._path).equals(
            other._system.makeQualified(other._path)
        )

    def create_folder(self) -> None:
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths the caller created during this run."""
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Delete this path when the application exits. Use only on paths the caller has just created."""
        self._system.deleteOnExit(self._path)


def list_committed_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted directories that match a glob pattern and contain a ``_SUCCESS`` marker."""
    return [
        marker.removesuffix(_SUCCESS_MARKER)
        for marker in Location(spark, pattern + _SUCCESS_MARKER).matches()
    ]
