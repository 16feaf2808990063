"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


def locate(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or directory exists at the location."""
    fs, path = locate(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Check whether the location is an existing file."""
    fs, path = locate(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, path = locate(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, path = locate(spark, location)
    fs.createNewFile(path)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file atomically, raising `FileExistsError` if it already exists."""
    fs, path = locate(spark, location)
    temp_path = path.suffix(".draft")
    with closing(fs.create(temp_path, True)) as stream:
        stream.write(bytearray(text.encode()))
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(location)


def read_text(spark: SparkSession, location: str) -> str:
    """Read the contents of a small text file."""
    fs, path = locate(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()
