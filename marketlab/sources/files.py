"""Names of files in shared storage: listing, renaming and small notes.

These few calls run on the driver and go through Hadoop's file systems, so they work
wherever Spark itself can write.  Data is never moved through them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path on it."""
    context = spark.sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(context._jsc.hadoopConfiguration()), place


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, sorted; none if there is no such folder."""
    store, place = _open(spark, folder)
    if not store.exists(place):
        return []
    return sorted(status.getPath().getName() for status in store.listStatus(place))


def rename(spark: SparkSession, old: str, new: str) -> None:
    """Rename a file or folder; an existing one with the new name is an error."""
    store, place = _open(spark, old)
    target = _open(spark, new)[1]
    if store.exists(target) or not store.rename(place, target):
        raise FileExistsError(f"{old} can't be renamed to {new}")


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears with all its content or not at all."""
    store, place = _open(spark, f"{path}.tmp")
    out = store.create(place, True)
    out.write(bytearray(text.encode()))
    out.close()
    rename(spark, f"{path}.tmp", path)


def read_note(spark: SparkSession, path: str) -> str:
    store, place = _open(spark, path)
    source = store.open(place)
    try:
        return bytes(source.readAllBytes()).decode()
    finally:
        source.close()


def remove(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the caller has made itself."""
    store, place = _open(spark, path)
    store.delete(place, True)
