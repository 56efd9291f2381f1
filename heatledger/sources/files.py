"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can write to."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory in cluster storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, including scheme and authority."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def arrow_uri(self) -> str:
        """Return the URI for tasks that use Arrow, which expects "s3" instead of Hadoop's "s3a" scheme."""
        return self.uri().replace("s3a://", "s3://", 1)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. Fails if the file already exists."""
        temp_file = StoragePath(
            self.spark, f"{self._path.getParent().toString()}/_draft-{uuid4().hex}"
        )
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self.path)

    def move_to(self, path: str) -> None:
        """Move completed output to its final path. Fails if the target already exists."""
        target = StoragePath(self.spark, path)
        if target.exists():
            raise FileExistsError(path)
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {path}")

    def create_folder(self) -> None:
        """Create a directory. Fails if the path already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self._system.mkdirs(self._path)

    def create_temporary_folder(self) -> Callable[[], None]:
        """Create a directory that is deleted on application exit, and return a callback to delete it earlier."""
        self.create_folder()
        self._system.deleteOnExit(self._path)

        def cleanup() -> None:
            self._system.delete(self._path, True)
            self._system.cancelDeleteOnExit(self._path)

        return cleanup
