"""Marker and JSON metadata files stored alongside the data, on any file system Spark can access."""

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
# Safe as a delimiter because it never occurs in a normalized path.
SEPARATOR = "/./"


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        fs, path = self._locate()
        fs.mkdirs(path)

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, path = self._locate()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self.has("")

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder called `name`."""
        fs, path = self._locate(name)
        return fs.exists(path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names matching a glob, or an empty list if the folder is missing."""
        fs, path = self._locate(pattern)
        if not (statuses := fs.globStatus(path)):
            return []
        # Concatenate in the JVM: fetching entries individually costs several Py4J calls each.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        listing = _to_scala_seq(self.spark, paths).mkString(SEPARATOR)
        return sorted(entry.rpartition("/")[2] for entry in listing.split(SEPARATOR))

    def is_complete(self) -> bool:
        """Return whether the folder has the success marker of a completed write."""
        return self.has(SUCCESS_MARKER)

    def mark(self, name: str = SUCCESS_MARKER) -> None:
        """Create an empty marker file if it does not exist."""
        fs, path = self._locate(name)
        fs.createNewFile(path)

    def move(self, name: str, target: "Folder", new_name: str | None = None) -> None:
        """Move a file into `target`, which must exist and not already contain that name."""
        fs, source = self._locate(name)
        _, destination = target._locate(new_name or name)
        if not fs.rename(source, destination):
            raise OSError(f"could not move {self.path}/{name} into {target.path}")

    def write_note(self, name: str, content: Any) -> None:
        """Atomically write a new JSON metadata file."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        fs, path = self._locate(temp_name)
        stream = fs.create(path)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()
        self.move(temp_name, self, name)

    def read_note(self, name: str) -> Any:
        """Read a JSON metadata file written by `write_note`."""
        fs, path = self._locate(name)
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _locate(self, name: str = ""):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.path}/{name}"
        )
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class WorkFolder(Folder):
    """A uniquely named temporary folder. This is the only folder type that can be deleted."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def discard(self) -> None:
        """Delete the folder recursively."""
        fs, path = self._locate()
        fs.delete(path, True)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the URL-encoded `path` of each input file of `df`. The list stays in the JVM."""
    spark = df.sparkSession
    paths = _to_scala_seq(spark, df._jdf.inputFiles())
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    ).toDF("path")


def _to_scala_seq(spark: SparkSession, java_array):
    return getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        java_array
    )
