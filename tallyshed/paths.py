"""File utilities for any Hadoop file system the Spark session is configured for."""

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, so it resolves identically on every node."""
    filesystem, hadoop_path = _resolve(spark, path)
    uri = filesystem.makeQualified(hadoop_path).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath()}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = _resolve(spark, path)
    filesystem.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising `FileExistsError` if the target exists."""
    filesystem, destination = _resolve(spark, target)
    if filesystem.exists(destination):
        raise FileExistsError(target)
    if not filesystem.rename(_resolve(spark, source)[1], destination):
        raise OSError(f"could not move {source} to {target}")


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder recursively."""
    filesystem, hadoop_path = _resolve(spark, path)
    filesystem.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    filesystem, hadoop_path = _resolve(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    filesystem, hadoop_path = _resolve(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the files and folders directly inside a folder."""
    filesystem, hadoop_path = _resolve(spark, folder)
    return [entry.getPath().getName() for entry in filesystem.listStatus(hadoop_path)]
