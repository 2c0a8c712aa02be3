"""Delimited text output and restartable stages.

Output paths are never overwritten: a write to an existing path fails, as
the batch jobs promise.  Final outputs are written to a scratch folder
beside the target and renamed into place once complete, so readers see the
whole output or none of it.  Stages (intermediate tables kept under an
output root) are written to a fresh attempt folder and then marked complete
by a small marker file naming that attempt; a restart reuses a marked stage
and redoes an unmarked one, so a half-written stage is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def _write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to ``path`` through a temporary name and a rename."""
    tmp = f"{path}.tmp-{uuid.uuid4().hex[:8]}"
    fs, jtmp = _fs(spark, tmp)
    out = fs.create(jtmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    _, jfinal = _fs(spark, path)
    if not fs.rename(jtmp, jfinal):
        raise FileExistsError(f"could not publish {path}")


def _read_small_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark._jvm
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    return line


def publish(spark: SparkSession, scratch: str, final: str) -> None:
    """Rename a completely written folder into its final place."""
    fs, jscratch = _fs(spark, scratch)
    _, jfinal = _fs(spark, final)
    parent = jfinal.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if fs.exists(jfinal) or not fs.rename(jscratch, jfinal):
        raise FileExistsError(f"[PATH_ALREADY_EXISTS] output path {final} already exists")


def write_lines(df: DataFrame, path: str, line_col: str = "line", order_by: list | None = None) -> None:
    """Write one text line per row; fails if ``path`` exists.

    With ``order_by`` the rows are range-partitioned and sorted so the part
    files, read in name order, hold the lines in that order.  The lines go
    to a scratch folder first and are renamed into ``path`` when complete.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"[PATH_ALREADY_EXISTS] output path {path} already exists")
    out = df.orderBy(*order_by) if order_by else df
    scratch = f"{path.rstrip('/')}.writing-{uuid.uuid4().hex[:12]}"
    out.select(line_col).write.mode("errorifexists").text(scratch)
    publish(spark, scratch, path)


def stage_complete(spark: SparkSession, root: str, name: str) -> str | None:
    """The folder of the completed attempt of stage ``name``, or None."""
    attempt = _read_small_text(spark, f"{root.rstrip('/')}/{name}/{_MARKER}")
    return f"{root.rstrip('/')}/{name}/{attempt}" if attempt else None


def write_stage(df: DataFrame, root: str, name: str, fmt: str = "parquet") -> str:
    """Write ``df`` as stage ``name`` under ``root`` and mark it complete."""
    spark = df.sparkSession
    attempt = f"attempt-{uuid.uuid4().hex[:12]}"
    folder = f"{root.rstrip('/')}/{name}/{attempt}"
    df.write.mode("errorifexists").format(fmt).save(folder)
    _write_small_text(spark, f"{root.rstrip('/')}/{name}/{_MARKER}", attempt)
    return folder


def read_stage(spark: SparkSession, root: str, name: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read the completed stage ``name``; fails if it was never completed."""
    folder = stage_complete(spark, root, name)
    if folder is None:
        raise FileNotFoundError(f"stage {name} under {root} is not complete")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(folder)


def ensure_stage(build, root: str, name: str, spark: SparkSession, fmt: str = "parquet") -> DataFrame:
    """Reuse stage ``name`` if complete, otherwise build, write and mark it.

    ``build`` is a zero-argument function returning the stage's DataFrame;
    it is only called when the stage must be (re)done.
    """
    if stage_complete(spark, root, name) is None:
        write_stage(build(), root, name, fmt)
    return read_stage(spark, root, name, fmt)
