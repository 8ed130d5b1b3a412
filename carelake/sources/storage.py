"""Table storage on any Hadoop-compatible file system (HDFS, object stores, local).

Tables are Parquet folders.  Markers are small files whose creation is the
commit point of a step; Spark's own ``_SUCCESS`` file marks a table whose
write job committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def table_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (``_SUCCESS`` present)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small text file in one step.

    The text is written under another name and then renamed, so a reader sees the
    earlier marker or the new one, never a part of it.
    """
    unfinished = attempt_path(f"{path}.unfinished")
    fs, p = _fs(spark, unfinished)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    replace_file(spark, unfinished, path)


def read_marker(spark: SparkSession, path: str) -> str | None:
    if not exists(spark, path):
        return None
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` (empty when it does not exist)."""
    if not exists(spark, folder):
        return []
    fs, p = _fs(spark, folder)
    names = (str(s.getPath().getName()) for s in fs.listStatus(p))
    return sorted(n for n in names if ".unfinished-" not in n)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    return bool(fs.rename(s, d))


def replace_file(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst`` in one rename, replacing a file already there."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    s = jvm.org.apache.hadoop.fs.Path(src)
    d = jvm.org.apache.hadoop.fs.Path(dst)
    ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(d.toUri(), conf)
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    ctx.rename(s, d, opts)


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a path this process created in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return it read back.

    Reading back cuts the lineage: later steps and retries after a lost
    executor start from the written files instead of recomputing the plan.
    The folder must not exist; callers write every attempt to a fresh one
    (see :func:`attempt_path`) and record the finished one in a marker.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def attempt_path(base: str) -> str:
    """A fresh folder name for one write attempt of ``base``."""
    import uuid

    return f"{base.rstrip('/')}-{uuid.uuid4().hex[:12]}"


def write_single_csv(df: DataFrame, folder: str, name: str, scratch: str) -> str:
    """Write ``df`` in its row order as ``<folder>/<name>.csv`` with a header.

    Spark writes a folder of parts; one ordered part is produced (a single
    streaming writer, no data held in memory) and then moved to its final
    name, replacing an earlier file.
    """
    spark = df.sparkSession
    (df.coalesce(1).write.mode("errorifexists")
     .option("header", True).option("escape", '"').option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("dateFormat", "yyyy-MM-dd").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
     .csv(scratch))
    part = [n for n in list_names(spark, scratch) if n.startswith("part-")][0]
    target = f"{folder.rstrip('/')}/{name}.csv"
    fs, folder_path = _fs(spark, folder)
    fs.mkdirs(folder_path)
    replace_file(spark, f"{scratch.rstrip('/')}/{part}", target)
    delete_own(spark, scratch)
    return target
