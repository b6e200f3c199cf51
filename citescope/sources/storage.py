"""Small-file I/O and directory listings on any file system that Spark can read (local, HDFS, object stores)."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path whose Hadoop file system is determined by its URI scheme."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def is_mounted(self) -> bool:
        """Return whether the path is on the local file system, which may be a shared mount."""
        return self._resolve()[0].getUri().getScheme() == "file"

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, excluding those Spark treats as hidden. Empty if it is missing."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def decoded_parquet_bytes(self) -> int:
        """Estimate this Parquet file's in-memory size from its footer, counting every occurrence of a string."""
        reader_class = getattr(
            self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        footer = reader_class.readFooter(
            self.spark._jsc.hadoopConfiguration(), self._resolve()[1]
        )
        total_bytes = 0
        for chunk in (
            chunk
            for row_group in footer.getBlocks().toArray()
            for chunk in row_group.getColumns().toArray()
        ):
            size_stats = chunk.getSizeStatistics()
            string_bytes = (
                size_stats and size_stats.getUnencodedByteArrayDataBytes().orElse(None)
            )
            total_bytes += 8 * chunk.getValueCount() + (
                string_bytes or chunk.getTotalUncompressedSize()
            )
        return total_bytes

    def create_text(self, text: str) -> bool:
        """Create the file atomically. If it already exists, leave it unchanged and return False."""
        fs, path = self._resolve()
        _, temp_path = Location(
            self.spark, f"{path.getParent().toString()}/_draft-{uuid4().hex}"
        )._resolve()
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.exists(path) and fs.rename(temp_path, path):
            return True
        fs.delete(temp_path, False)
        return False

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def move_to(self, target: "Location") -> None:
        """Rename this file or folder to a path that doesn't exist yet."""
        (fs, path), (_, new_path) = self._resolve(), target._resolve()
        if not (fs.mkdirs(new_path.getParent()) and fs.rename(path, new_path)):
            raise OSError(f"{self} could not be moved to {target}")

    def new_folder(self, prefix: str = "") -> "OwnFolder":
        return OwnFolder(self, prefix)


class OwnFolder(Location):
    """A uniquely named folder owned by this process. These are the only folders the library ever deletes."""

    def __init__(self, parent: Location, prefix: str):
        self.name = prefix + uuid4().hex
        super().__init__(parent.spark, parent / self.name)

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)

    def remove_on_exit(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
