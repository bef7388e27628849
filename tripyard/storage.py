"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

from pyspark.sql import SparkSession


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves identically in any process."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a folder rather than a file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def commit_staged_path(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename `staging_path` to its final `path`, which must not already exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        get_filesystem_and_path(spark, staging_path)[1], hadoop_path
    ):
        raise FileExistsError(f"could not create {path}")


def glob_paths(spark: SparkSession, *patterns: str) -> list[str]:
    """Return the sorted, deduplicated paths of files and folders matching any glob pattern."""
    matches = set()
    for pattern in patterns:
        fs, hadoop_path = get_filesystem_and_path(spark, pattern)
        matches.update(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        )
    return sorted(matches)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file written by `write_text_atomic`."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file, which must not already exist."""
    staging_path = f"{path}.draft"
    fs, hadoop_path = get_filesystem_and_path(spark, staging_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    commit_staged_path(spark, staging_path, path)
