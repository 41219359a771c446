"""Directory operations on Spark's configured Hadoop file system. No other module calls into the JVM directly."""

import posixpath
import re
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_PARALLEL_RENAMES = 8


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def is_input_smaller_than(df: DataFrame, files: int, total_bytes: int) -> bool:
    """Return whether ``df`` has fewer than ``files`` input files and their combined size is below ``total_bytes``."""
    # DataFrame.inputFiles would fetch the paths from the JVM one by one, and there may be millions.
    uris = df._jdf.inputFiles()
    if len(uris) >= files:
        return False
    input_files = [Folder(df.sparkSession, unquote(uri)) for uri in uris]
    return (
        sum(file._files.getFileStatus(file._path).getLen() for file in input_files)
        < total_bytes
    )


class Folder:
    """A directory on a Hadoop file system. As in Spark, a path without a scheme uses the default file system."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._new_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(location))
        self._files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)

    @property
    def location(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._path.toString()

    @property
    def arrow_uri(self) -> str:
        """The URI that tasks use to access the directory through ``pyarrow.fs``."""
        scheme, _, rest = self._path.toUri().toASCIIString().partition(":")
        return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"

    @property
    def absolute_path(self) -> str:
        """The path without scheme and host."""
        return self._path.toUri().getPath()

    @property
    def is_mounted(self) -> bool:
        """Whether the directory is on a local or network mount, accessible at ``absolute_path`` without Hadoop."""
        return self._path.toUri().getScheme() == "file"

    def exists(self) -> bool:
        """Return whether a directory or file exists at this path."""
        return self._files.exists(self._path)

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    def below(self, path: str) -> "Folder":
        """Return the subdirectory at a relative path."""
        return Folder(self._spark, f"{self.location}/{path}")

    def names(self) -> list[str]:
        """List the names of the directory's direct children, or return an empty list if it does not exist."""
        return (
            self._relative_paths(self._files.listStatus(self._path))
            if self.exists()
            else []
        )

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths of the files and directories that match a glob pattern."""
        statuses = self._files.globStatus(
            self._new_path(f"{escape_glob(self.location)}/{pattern}")
        )
        return [] if statuses is None else self._relative_paths(statuses)

    def move(self, path_mapping: Mapping[str, str]) -> None:
        """Rename files or directories from relative source paths to relative destinations, which must not exist."""
        location = self.location

        def rename(old: str, new: str) -> None:
            if not self._files.rename(
                self._new_path(f"{location}/{old}"), self._new_path(f"{location}/{new}")
            ):
                raise OSError(f"{old} could not be renamed to {new} in {location}.")

        parent_dirs = {
            posixpath.dirname(f"{location}/{new}") for new in path_mapping.values()
        }
        with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
            list(pool.map(self._files.mkdirs, map(self._new_path, parent_dirs)))
            list(pool.map(rename, path_mapping.keys(), path_mapping.values()))

    def add_file(self, name: str, text: str = "") -> None:
        """Create a small text file in the directory. Fails if it already exists."""
        with closing(
            self._files.create(self._path.suffix(f"/{name}"), False)
        ) as stream:
            stream.write(text.encode())

    def read_file(self, name: str) -> str:
        """Read a small text file from the directory."""
        with closing(self._files.open(self._path.suffix(f"/{name}"))) as stream:
            return stream.readAllBytes().decode()

    def _relative_paths(self, statuses: object) -> list[str]:
        # Fetch all paths as one string, "{path,path}", since a JVM call per path is slow.
        jvm = self._spark.sparkContext._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return f",{joined_paths[1:-1]}".split(f",{self.location.rstrip('/')}/")[1:]

    @classmethod
    @contextmanager
    def temporary(
        cls, spark: SparkSession, parent: str, prefix: str
    ) -> Iterator["Folder"]:
        """Create a randomly named temporary directory under ``parent`` and delete it when the context exits."""
        folder = cls(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        folder._files.mkdirs(folder._path)
        try:
            yield folder
        finally:
            folder._files.delete(folder._path, True)
