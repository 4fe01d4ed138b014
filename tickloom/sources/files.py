"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# By default, a file stream skips files over a week older than the newest, such as a backfill with preserved mtimes.
_NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "1000000d"}


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    options: Mapping[str, str] | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream all files in a folder or matching a glob pattern, regardless of modification time."""
    return (
        spark.readStream.schema(schema)
        .options(**{**_NO_FILE_AGE_LIMIT_OPTIONS, **(options or {})})
        .load(path, file_format)
    )


class Location:
    """A file or folder on the session's shared storage."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_local(self) -> bool:
        return self._system.getUri().getScheme() == "file"

    def children(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._path)
        )
        # Join the paths in the JVM to fetch the listing in one Py4J call instead of several per entry.
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return [path.rpartition("/")[2] for path in listing.splitlines()]

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._take_from(temp_path)

    def move_to(self, target: "Location") -> None:
        """Rename the file or folder. The target's parent must exist."""
        target._take_from(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def _take_from(self, path: object) -> None:
        if self.exists() or not self._system.rename(path, self._path):
            raise FileExistsError(self._path.toString())


class ManagedFolder(Location):
    """A folder created by the current run. The library never deletes any other folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.make_folder()
        self.path = path

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)
