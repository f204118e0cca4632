"""Folder operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def generate_hidden_name() -> str:
    """Generate a unique name that Spark's readers ignore, for staging incomplete output."""
    return f"_pending-{uuid.uuid4().hex}"


class Folder:
    """A folder with file system operations that Spark's readers and writers do not provide.

    The methods take paths relative to the folder.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def is_mounted(self) -> bool:
        """Whether the folder is accessed as a local path rather than through a storage service."""
        return self.path.startswith("file:")

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def create(self, name: str = "") -> None:
        """Create the folder, or the named subfolder, if it does not exist."""
        self._files.mkdirs(self._at(name))

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        statuses = self._files.globStatus(self._at(pattern))
        if not statuses:
            return []
        # Fetch all paths as one string, "{first,second}", to avoid three Py4J calls per path.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return f",{joined_paths[1:-1]}".split(f",{self.path}/")[1:]

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        target_path = self._at(target)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            self._at(source), target_path
        ):
            raise OSError(f"cannot rename {self / source} to {target}")

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _at(self, name: str):
        return self._path_class(self / name)


class ScratchFolder(Folder):
    """A temporary folder with a unique random name. The library never deletes any other type of folder."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._at(""), True)
