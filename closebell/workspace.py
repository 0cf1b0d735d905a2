"""Resolve a job's working directory and output paths."""

import posixpath

from pyspark.sql import SparkSession

from closebell.session import new_scratch_path

RAW_FOLDER = "data/raw"
WORKDIR_SETTING = "spark.closebell.workdir"


class Workspace:
    """A job's ``workdir``, else the session's, else a new folder under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, workdir: str | None):
        self._spark = spark
        self.root = str(
            workdir
            or spark.conf.get(WORKDIR_SETTING, "")
            or new_scratch_path(spark, "run")
        )

    @classmethod
    def lasting(cls, spark: SparkSession, workdir: str | None) -> "Workspace":
        """Return a workspace that persists across runs by falling back to the Spark warehouse."""
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        return cls(spark, workdir or spark.conf.get(WORKDIR_SETTING, warehouse_dir))

    def path(self, *parts: str) -> str:
        return posixpath.join(self.root, *parts)

    def within(self, subdir: str) -> "Workspace":
        return Workspace(self._spark, self.path(subdir))

    def raw(self, name: str) -> str:
        """Return an ingested table's path under ``data/raw``, or ``name`` if it is a full path."""
        name = str(name)
        if posixpath.basename(name.rstrip("/")) in ("", ".", ".."):
            raise ValueError(f"{name!r} does not name a table")
        return name if ":/" in name else self.path(RAW_FOLDER, name)

    def quarantine(self, table: str, *subdirs: str) -> str:
        """Return the quarantine path for a table's rejected rows, or for one category of them."""
        return self.path(
            "quarantine", posixpath.basename(str(table).rstrip("/")), *subdirs
        )
