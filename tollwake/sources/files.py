"""File utilities that work on any file system supported by Spark."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tollwake.functions.frames import literal_frame
from tollwake.session import is_local


class Folder:
    """A directory on a Hadoop-compatible file system. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._fs = self._locate("").getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._fs.exists(self._locate(name))

    def has_subfolder(self, name: str) -> bool:
        return (
            self.has(name) and self._fs.getFileStatus(self._locate(name)).isDirectory()
        )

    def is_empty(self, name: str) -> bool:
        """Return whether ``name`` is an empty directory."""
        return not len(self._fs.listStatus(self._locate(name)))

    def names(self, subfolder: str = "", pattern: str = "*") -> list[str]:
        """Return the sorted entry names that match a glob, or an empty list if the directory doesn't exist."""
        if not self.has(subfolder):
            return []
        entries = self._fs.listStatus(
            self._locate(subfolder), self._glob_filter(pattern)
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def create(self, subfolder: str = "") -> None:
        self._fs.mkdirs(self._locate(subfolder))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The destination must not exist."""
        if self.has(new_name):
            raise FileExistsError(
                f"{self / new_name} was written by another job in the meantime"
            )
        if not self._fs.rename(self._locate(name), self._locate(new_name)):
            raise OSError(f"Could not rename {self / name} to {self / new_name}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, which must not exist yet."""
        stream = self._fs.create(self._locate(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    @contextmanager
    def staging(self, parent_dir: str = ".") -> Iterator[str]:
        """Yield a unique name for a hidden staging directory, and delete anything left there on exit."""
        name = f"{parent_dir}/_staging-{uuid.uuid4().hex}".removeprefix("./")
        try:
            yield name
        finally:
            self._fs.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._hadoop_path(self / name)


def read_file_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the committed batches of the file sink at ``path``, or return an empty DataFrame if it hasn't started."""
    if not Folder(spark, path).has(""):
        return literal_frame(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a local session, where one machine is the whole cluster, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tollwake-")
    # Reject only node-local temp directories; any other file: path could be a shared mount.
    if sc.master.startswith(("yarn", "k8s")) and re.match(
        r"file:/+(var/)?tmp(/|$)", checkpoint_dir
    ):
        raise ValueError(
            f"spark.checkpoint.dir is {checkpoint_dir}, which every machine has for itself"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
