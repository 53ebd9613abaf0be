"""Handing converted output to people: preview and export.

Preview reads parts in name order and stops at the first part that yields
enough lines: part files are listed by the file system (metadata only),
empty ones are skipped without being opened, and of the others only the
leading lines are read, so a preview costs the same for a ten-row job and a
billion-row job. Export copies every line of every part exactly once.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.session import file_system, join_path


# Exported files are renamed this many at a time: each is a file-system metadata call.
RENAME_THREADS = 32


def part_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """``(path, size)`` of the data files of a folder, in name order.

    Names starting with ``_`` or ``.`` (markers, schema, checksums) are not parts.
    """
    p, fs = file_system(spark, folder)
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            found.append((status.getPath().toString(), int(status.getLen())))
    return sorted(found, key=lambda item: item[0].rsplit("/", 1)[-1])


def _leading_lines(spark: SparkSession, path: str, n: int) -> list[str]:
    """The first ``n`` lines of one text file; no more of the file is read than they need."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    p, fs = file_system(spark, path)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(p)
    stream = fs.open(p)
    try:
        if codec is not None:
            stream = codec.createInputStream(stream)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines: list[str] = []
        while len(lines) < n and (line := reader.readLine()) is not None:
            lines.append(line)
        return lines
    finally:
        stream.close()


def first_lines(spark: SparkSession, folder: str, n: int) -> list[str]:
    """The first ``n`` lines of a folder in part-name order, then line order."""
    lines: list[str] = []
    for path, size in part_files(spark, folder):
        if len(lines) >= n:
            break
        if size:
            lines.extend(_leading_lines(spark, path, n - len(lines)))
    return lines


def preview_text(lines: list[str], total: int) -> str:
    """Lines joined by newlines, a blank line, and a footer with the true counts."""
    body = "\n".join(lines)
    return f"{body}\n\n... (showing first {len(lines)} records out of {total} total records)"


def preview(spark: SparkSession, job_id: str, folder: str, total: int, n: int = 10) -> DataFrame:
    """One row: ``job_id, preview, lines_shown, total_records``."""
    lines = first_lines(spark, folder, n)
    return spark.createDataFrame(
        [(job_id, preview_text(lines, total), len(lines), total)],
        "job_id string, preview string, lines_shown int, total_records bigint")


def export(spark: SparkSession, folder: str, destination: str, download_name: str,
           max_lines: int | None = None, single_file: bool = False) -> DataFrame:
    """Copy every line of every part into ``<destination>/<download_name>/``.

    Lines are copied unchanged, none skipped; ``max_lines`` caps the lines of
    each written file. Only when asked is the export squeezed into one file.
    An existing export folder is never replaced: the write fails instead.
    Returns one row per exported file: ``file_name, line_count``.
    """
    lines = spark.read.text(folder)
    if single_file:
        lines = lines.coalesce(1)
    target = join_path(destination, download_name)
    writer = lines.write.mode("errorifexists")
    if max_lines:
        writer = writer.option("maxRecordsPerFile", int(max_lines))
    writer.text(target)
    _name_after(spark, target, download_name)
    return (spark.read.text(target)
            .groupBy(F.col("_metadata.file_name").alias("file_name"))
            .agg(F.count(F.lit(1)).alias("line_count")))


def _name_after(spark: SparkSession, folder: str, download_name: str) -> None:
    """Rename the written parts ``<stem>-00000<ext>``, ``<stem>-00001<ext>`` ... in part order."""
    stem, dot, ext = download_name.rpartition(".")
    if not dot:
        stem, ext = download_name, "json"
    _, fs = file_system(spark, folder)

    def rename(i: int, path: str) -> None:
        src, _ = file_system(spark, path)
        dst, _ = file_system(spark, join_path(folder, f"{stem}-{i:05d}.{ext}"))
        if not fs.rename(src, dst):
            raise OSError(f"could not name export file {path}")

    with ThreadPoolExecutor(max_workers=RENAME_THREADS) as pool:
        for done in [pool.submit(rename, i, path) for i, (path, _) in enumerate(part_files(spark, folder))]:
            done.result()
