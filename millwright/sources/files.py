"""File operations not covered by the DataFrame API, for any file system that Spark can access."""

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A path on a Hadoop-compatible file system, resolved with the session's settings and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(location)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def has(self, relative_path: str) -> bool:
        """Return whether a file or directory exists at `relative_path` under this directory."""
        return self._fs.exists(self._path.suffix(f"/{relative_path}"))

    def matches(self) -> list[str]:
        """Treat the path as a glob pattern and return the matching paths in sorted order."""
        statuses = self._fs.globStatus(self._path)
        return (
            [
                path.toString()
                for path in self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
            ]
            if statuses
            else []
        )

    def last_match(self) -> str | None:
        """Return the last glob match, or None, without fetching the other matches from the JVM."""
        statuses = self._fs.globStatus(self._path)
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "SharedPath") -> None:
        """Rename this path to `target`, failing if the target already exists."""
        if target.exists():
            raise FileExistsError(target._path.toString())
        if not self._fs.rename(self._path, target._path):
            raise OSError(
                f"could not move {self._path.toString()} to {target._path.toString()}"
            )

    def make_folder(self) -> None:
        """Create a new directory, failing if it already exists."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._fs.mkdirs(self._path)


class TemporaryFolder(SharedPath):
    """A uniquely named directory, created on construction and deleted at application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.location = f"{parent}/millwright-{uuid.uuid4().hex}"
        super().__init__(spark, self.location)
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
