"""Session-level settings shared by every job: JSON options and working folders."""

from __future__ import annotations

import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Options for every JSON Lines read and write, so that the output reads back
# exactly: nulls are written as null rather than dropped, and both timestamp
# kinds keep six fractional digits (Spark's default keeps only milliseconds).
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def _join(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest if p])


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables, streaming checkpoints and outputs below it.
    When the setting is absent on a local session (as in tests) a fresh
    temporary folder is taken and registered; on a cluster it must be set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="ferry-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    return _join(shared_root(spark), "ferry", purpose, uuid.uuid4().hex)


def file_system(spark: SparkSession, path: str):
    """The Hadoop path object for ``path`` and the file system that holds it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace a small file."""
    p, fs = file_system(spark, path)
    stream = fs.create(p, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """A small file's text."""
    p, fs = file_system(spark, path)
    stream = fs.open(p)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.hadoop.io.IOUtils.readFullyToByteArray(stream)).decode()
    finally:
        stream.close()


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with all of its text at once; false if it exists already.

    Of many callers at the same time exactly one gets true. The text is written aside and then put into place
    by a hard link on a local file system, and elsewhere by a rename that refuses to replace, which is
    atomic on HDFS.
    """
    jvm, target = spark.sparkContext._jvm, file_system(spark, path)[0]
    aside, fs = file_system(spark, join_path(target.getParent().toString(), f".{uuid.uuid4().hex}"))
    write_text(spark, aside.toString(), text)
    try:
        if fs.getScheme() == "file":
            as_local = jvm.java.io.File
            jvm.java.nio.file.Files.createLink(as_local(fs.makeQualified(target).toUri().getPath()).toPath(),
                                               as_local(fs.makeQualified(aside).toUri().getPath()).toPath())
        else:
            kind = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
            never_replace = spark.sparkContext._gateway.new_array(kind, 1)
            never_replace[0] = kind.NONE
            context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
                fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
            context.rename(fs.makeQualified(aside), fs.makeQualified(target), never_replace)
        return True
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
            raise
        return False
    finally:
        fs.delete(aside, False)


def join_path(*parts: str) -> str:
    """Join path segments with ``/``; works for local paths and URIs alike."""
    return _join(*parts)
