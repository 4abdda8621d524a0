"""Directory and small-file operations on any file system that Spark is configured for."""

import uuid

from pyspark.sql import SparkSession

# Schema of Spark's binaryFile source. An explicit schema allows reading an empty list of paths.
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class Location:
    """A path accessed through the same Hadoop file system that Spark's readers and writers use."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    @property
    def qualified(self) -> str:
        """The fully qualified path, including its scheme, which resolves identically on every executor."""
        return self._path.toString()

    @property
    def depth(self) -> int:
        """The number of components in the absolute path."""
        return self._path.depth()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def child_names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        return (
            sorted(
                child.getPath().getName() for child in self._fs.listStatus(self._path)
            )
            if self.exists()
            else []
        )

    def last_match(self) -> str | None:
        """Expand this path as a glob and return the name of the last match in sort order, if any."""
        matches = self._fs.globStatus(self._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def replace_text(self, text: str) -> None:
        """Atomically replace a small file by writing a temporary file and renaming it."""
        # Bypass the local checksum file, since two files cannot be renamed atomically.
        fs = (
            self._fs.getRawFileSystem()
            if self.qualified.startswith("file:")
            else self._fs
        )
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, self._path):
            self._rename_over(temp_path)

    def move_to_unused(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"Cannot move {self.qualified} to {target.qualified}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)

    def _rename_over(self, source) -> None:
        """Rename ``source`` to this path on file systems that need an explicit overwrite option, such as HDFS."""
        rename_enum = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = getattr(self._jvm, "org.apache.hadoop.fs.FileContext")
        context.getFileContext(self._path.toUri(), self._fs.getConf()).rename(
            source, self._path, options
        )
