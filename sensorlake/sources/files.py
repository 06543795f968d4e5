"""Small Hadoop FileSystem helpers, so paths may be any Hadoop-compatible URI."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    """The path with the scheme of its file system; one without a scheme is on the cluster's default."""
    fs, p = _fs_path(spark, path)
    return fs.makeQualified(p).toString()


def arrow_uri(spark: SparkSession, path: str) -> str:
    """The qualified path as the Arrow file-system layer takes it, without a slash at the end."""
    target = qualified(spark, path).rstrip("/")
    if target.startswith("file:") and not target.startswith("file://"):
        target = "file://" + target[len("file:"):]
    return target


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder; empty when it is absent."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def data_files(spark: SparkSession, path: str, suffix: str) -> list[str]:
    """Data files (not hidden, not markers) with the given suffix inside a folder."""
    return [
        n
        for n in list_names(spark, path)
        if n.endswith(suffix) and not n.startswith((".", "_"))
    ]


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a file or folder; raises when the file system refuses."""
    fs, s = _fs_path(spark, src)
    _, d = _fs_path(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this job created itself (staging output); never user data."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
