"""Basic file operations for any Hadoop-compatible file system."""

import posixpath
import re

from pyspark.sql import SparkSession

# Path segments under the staging directory where a table is backed up during a full replacement.
OUTGOING, WHOLE_TABLE = "outgoing", "table"

_PARQUET_COLUMN_PATTERN = re.compile(
    r"^  \w+ (\S+) (.+?)(?: \(([A-Z]\S*)\))?(?: = \d+)?;$", re.MULTILINE
)


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(directory))
        ]

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        if self.exists(target):
            raise FileExistsError(target)
        self._fs.mkdirs(self._path(posixpath.dirname(target) or "."))
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def discard_on_exit(self, scratch_path: str) -> None:
        """Mark a scratch directory created by this application for deletion on exit."""
        self._fs.deleteOnExit(self._path(scratch_path))

    def discard(self, scratch_path: str) -> None:
        """Delete a scratch directory that this application created and no longer reads."""
        self._fs.delete(self._path(scratch_path), True)
        self._fs.cancelDeleteOnExit(self._path(scratch_path))

    def parquet_types(self, file_uri: str) -> dict[str, str]:
        """Return the Parquet type of each top-level primitive column in a file.

        Uses the logical type if there is one, otherwise the physical type.
        """
        package = "org.apache.parquet.hadoop"
        path = self._path(getattr(self._jvm, "java.net.URI")(file_uri))
        file = getattr(self._jvm, f"{package}.util.HadoopInputFile").fromPath(
            path, self._conf
        )
        options = getattr(self._jvm, "org.apache.parquet.HadoopReadOptions").builder(
            self._conf
        )
        reader = getattr(self._jvm, f"{package}.ParquetFileReader").open(
            file, options.build()
        )
        try:
            schema = reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()
        columns = _PARQUET_COLUMN_PATTERN.findall(schema)
        return {name: logical or physical for physical, name, logical in columns}


def staging_path(table_path: str) -> str:
    """Return the hidden sibling directory used to stage a table's replacement data."""
    parent, name = posixpath.split(table_path.rstrip("/"))
    return posixpath.join(parent, f".{name}.work")


def escape_glob_path(path: str) -> str:
    """Escape glob characters so Spark's readers treat the path literally."""
    return re.sub(r"([][{}*?\\])", r"\\\1", path)
