"""Directory and marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on HDFS, an object store or the local disk, resolved with Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = path.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._text}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, with scheme and authority, for use by libraries outside Spark."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def on_local_disk(self) -> str | None:
        """Return the local OS path, or None if the path is not on the local file system."""
        uri = self._system.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def child_names(self) -> list[str]:
        """Return the sorted names of this directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def hidden_files(self) -> list[str]:
        """Recursively list files whose names start with ``_`` or ``.``, which Spark's readers ignore.

        The full listing stays in the JVM; only the matching paths are transferred to Python.
        """
        hidden_paths, parent_glob = [], self._text
        while self._glob(f"{parent_glob}/*"):
            hidden_paths += [
                status.getPath().toString()
                for status in self._glob(f"{parent_glob}/[_.]*")
                if status.isFile()
            ]
            parent_glob += "/*"
        return sorted(hidden_paths)

    def _glob(self, pattern: str) -> Sequence:
        return (
            self._system.globStatus(self._spark._jvm.org.apache.hadoop.fs.Path(pattern))
            or []
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def move_to(self, target: HadoopPath) -> None:
        """Rename this path so its contents appear at ``target`` in one step. The target must not exist."""
        if target.exists():
            raise FileExistsError(f"Cannot move {self} to {target}, which exists.")
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}.")

    def read_text(self) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        if not self.exists():
            return None
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small file. Not atomic: a crash can leave it truncated."""
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small file, so a crash leaves it either complete or absent."""
        temp_path = HadoopPath(self._spark, f"{self._text}.draft")
        temp_path.write_text(text)
        temp_path.move_to(self)

    def replace_text(self, text: str) -> None:
        """Atomically create or overwrite a small file, so readers never see a partial write."""
        temp_path = HadoopPath(self._spark, f"{self._text}.draft")
        temp_path.write_text(text)
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        rename_options = self._spark.sparkContext._gateway.new_array(
            hadoop.Options.Rename, 1
        )
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._system.getUri(), self._spark._jsc.hadoopConfiguration()
        )
        context.rename(temp_path._path, self._path, rename_options)


class OwnedFolder(HadoopPath):
    """A directory created by the current run. This is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(
                f"{self} exists already, so it does not belong to this run."
            )
        self.make_folder()

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)
