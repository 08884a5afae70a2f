"""Small files that are created once and never changed: the commit points of stores.

They are written through Hadoop's file systems, so they work wherever Spark can write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _files(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and without relative parts."""
    full = _files(spark, path).makeQualified(_path(spark, path)).toUri().normalize()
    return f"{full.getScheme()}://{full.getAuthority() or ''}{full.getPath().rstrip('/')}"


def exists(spark: SparkSession, path: str) -> bool:
    return _files(spark, path).exists(_path(spark, path))


def names(spark: SparkSession, folder: str) -> list[str]:
    """The names of the markers in ``folder``; none if there is no such folder."""
    if not exists(spark, folder):
        return []
    found = _files(spark, folder).listStatus(_path(spark, folder))
    return sorted(n for n in (s.getPath().getName() for s in found) if not n.startswith((".", "_")))


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create the file ``path`` with ``text`` unless it exists; False if it does.

    The text is first written under a hidden name beside it and then renamed without overwriting, so readers never
    see half a marker and of two writers exactly one succeeds.
    """
    if exists(spark, path):
        return False
    folder, _, name = path.rpartition("/")
    draft = f"{folder}/.{name}-{uuid.uuid4().hex}"
    out = _files(spark, draft).create(_path(spark, draft), False)
    out.write(bytearray(text.encode()))
    out.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    target = _files(spark, path).makeQualified(_path(spark, path))
    context = hadoop.FileContext.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration())
    no_overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
    try:
        context.rename(_files(spark, draft).makeQualified(_path(spark, draft)), target, no_overwrite)
        return True
    except Exception:
        if exists(spark, path):
            _files(spark, draft).delete(_path(spark, draft), False)
            return False
        raise


def read(spark: SparkSession, path: str) -> str:
    """The text of a marker."""
    source = _files(spark, path).open(_path(spark, path))
    try:
        return bytes(source.readAllBytes()).decode()
    finally:
        source.close()
