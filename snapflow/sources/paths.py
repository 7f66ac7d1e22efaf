"""Path operations on any file system that Spark can access, using the session's credentials."""

from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder path. Wraps the Hadoop FileSystem API for operations that PySpark lacks."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, as Spark resolves it."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Check if the file or folder exists."""
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def read(self) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_folder(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._path)

    def date_after(self, other: "SharedPath") -> None:
        """Set the modification time to at least one second after `other`'s, where supported.

        Object stores that ignore this reset the modification time when a file is renamed.
        """
        mtime = self._files.getFileStatus(self._path).getModificationTime()
        min_mtime = self._files.getFileStatus(other._path).getModificationTime() + 1_000
        self._files.setTimes(self._path, max(mtime, min_mtime), -1)

    def rename(self, target: "SharedPath") -> None:
        """Rename the file or folder, failing if `target` already exists."""
        if target.exists():
            raise FileExistsError(target.uri())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not rename {self.uri()} to {target.uri()}.")

    def remove(self) -> None:
        """Delete the path recursively. Intended only for scratch folders the caller wrote."""
        self._files.delete(self._path, True)
