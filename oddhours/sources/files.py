"""Basic file operations on any Hadoop-compatible file system."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path, in the form used by Spark's readers and writers."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def resolve(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self.resolve()
        return file_system.exists(path)

    def child_names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        file_system, path = self.resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def create(self, text: str = "") -> None:
        """Write a new text file. Fails without overwriting if the file already exists."""
        file_system, path = self.resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        file_system, path = self.resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_into(self, target_dir: "Location") -> None:
        """Move this file or directory into ``target_dir``, keeping its name and creating the target if needed."""
        file_system, path = self.resolve()
        file_system.mkdirs(target_dir.resolve()[1])
        if not file_system.rename(path, (target_dir / self.name).resolve()[1]):
            raise OSError(f"{self.path} could not be moved to {target_dir.path}.")
