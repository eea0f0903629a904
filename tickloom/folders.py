"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing content."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def create(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


class OwnFolder:
    """A directory owned by this run, whose path must not already exist. Only owned directories can be moved or deleted."""

    def __init__(self, spark: SparkSession, path: str):
        if exists(spark, path):
            raise FileExistsError(path)
        self._spark = spark
        self.path = path

    def hand_over(self, name: str, destination: str) -> "OwnFolder":
        """Move the child entry `name` to `destination`, which must not exist."""
        return self._move(f"{self.path}/{name}", destination)

    def move_to(self, destination: str) -> "OwnFolder":
        """Move the directory to `destination`, which must not exist."""
        return self._move(self.path, destination)

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def _move(self, path: str, destination: str) -> "OwnFolder":
        target_dir = OwnFolder(self._spark, destination)
        fs, source = _get_fs_and_path(self._spark, path)
        if not fs.rename(source, _get_fs_and_path(self._spark, destination)[1]):
            raise OSError(f"could not move {path} to {destination}")
        return target_dir


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
