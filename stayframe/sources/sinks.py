"""Writers for the stay table, the feature table and one-folder-per-stay exports.

Per-stay exports use ``partitionBy`` on the stay key, so the key lives in the
folder name (``patientunitstayid=<id>``) and partition pruning applies when one
stay is read back. Counts of rows per stay and hour assign the stays to writers, and each
writer sorts its rows first. Counting needs no values, so they are computed once, for the
write. A stay too large for one task is split over several
consecutive tasks, and reading its files in name order still gives
non-decreasing order values. Writes replace the target folder, so a rerun after
a stop leaves no stale or doubled rows.

Hadoop starts a process for each file that it makes in a local or mounted folder, to set its
permissions, and Spark looks at each folder several times before it reads. With a folder per stay
that takes most of the time, so tasks open such Parquet files themselves. Other file systems
and formats are left to Spark's writers and readers.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayframe import spec
from stayframe.plans.storage import materialize
from stayframe.sources.tables import CSV_OPTIONS, bind, read_raw

# Rows of a file that are read at once, and pieces of files that are passed on together.
ROWS_TOGETHER = 10_000
TABLES_TOGETHER = 100


def _writer(df: DataFrame, fmt: str):
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    return writer.format(fmt)


def write_table(
    df: DataFrame, path: str, fmt: str = "parquet", single_file: bool = False
) -> str:
    """Write ``df`` as one table, replacing what was there.

    Several files are written in parallel; ``single_file`` funnels all rows
    through one task and is meant for small results only.
    """
    out = df.repartition(1) if single_file else df
    _writer(out, fmt).save(path)
    return path


def read_table_back(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read a written table and bind it to ``schema`` by name."""
    return bind(read_raw(spark, path, fmt), schema)


def rows_per_hour(df: DataFrame, order_col: str, stay_col: str = spec.STAY) -> DataFrame:
    """Number of rows of each stay and hour, where an hour has 60 steps of ``order_col``; nulls come last."""
    return df.groupBy(stay_col, _hour(order_col).alias("hour")).agg(F.count(F.lit(1)).alias("n"))


def _hour(order_col: str) -> Column:
    return F.coalesce(F.floor(F.col(order_col) / 60).cast("long"), F.lit(2**63 - 1))


def assign_writers(
    df: DataFrame, order_col: str, num_writers: int, stay_col: str = spec.STAY, out_col: str = "_writer",
) -> DataFrame:
    """``df`` with the number of the task that writes each row.

    A stay goes to the writer that its key's hash names. One with more rows than a writer's
    fair share is cut between hours and goes to as many consecutive writers as it has
    shares. So there are fewer such stays than writers, and their cuts can be broadcast.
    """
    counts = materialize(rows_per_hour(df, order_col, stay_col), "rows-per-hour")
    share = -(-(counts.agg(F.sum("n")).first()[0] or 1) // num_writers)
    stay = Window.partitionBy(stay_col)
    piece = F.floor((F.sum("n").over(stay.orderBy("hour")) - F.col("n")) / share)
    cuts = (
        counts.withColumn("piece", piece).where(F.col("piece") > 0)
        .groupBy(stay_col, "piece").agg(F.min("hour").alias("hour"))
        .groupBy(stay_col).agg(F.collect_list("hour").alias("_cuts")))
    placed = df.join(F.broadcast(cuts), stay_col, "left")
    pieces = F.coalesce(F.size("_cuts"), F.lit(0))
    at = F.coalesce(F.size(F.filter("_cuts", lambda cut: cut <= _hour(order_col))), F.lit(0))
    first = F.pmod(F.xxhash64(stay_col), F.lit(num_writers) - pieces)
    return placed.select(*df.columns, (first + at).cast("int").alias(out_col))


def write_per_stay(
    df: DataFrame, path: str, order: Sequence[str], fmt: str = "parquet",
    stay_col: str = spec.STAY, num_partitions: int | None = None,
) -> str:
    """One folder per stay, rows sorted by ``order`` with nulls last.

    The number of writers is explicit (default: the session's shuffle partitions):
    each opens one file per stay that it has, one after another, and adaptive execution
    would otherwise merge small partitions into a few tasks that open thousands of files.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(stay_col).asc()] + [F.col(c).asc_nulls_last() for c in order]
    dealt = assign_writers(df, order[0], n, stay_col).repartitionById(n, "_writer")
    rows = dealt.sortWithinPartitions(*keys).drop("_writer")
    folder = mounted_folder(df.sparkSession, path)
    if fmt != "parquet" or folder is None or not isinstance(df.schema[stay_col].dataType, T.IntegralType):
        _writer(rows, fmt).partitionBy(stay_col).save(path)
        return path
    # Spark clears the target; the mark of a complete table follows once all files are there.
    unmarked = _writer(df.sparkSession.createDataFrame([], df.schema), fmt).partitionBy(stay_col)
    unmarked.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").save(path)
    _write_folders(rows, folder, stay_col)
    mark = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_SUCCESS"))
    mark.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).create(mark).close()
    return path


def mounted_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as tasks can open it, if it lies in a local or mounted folder."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _write_folders(rows: DataFrame, folder: str, stay_col: str) -> None:
    """Write rows that are sorted by stay to ``<stay>=<key>/part-<task>.parquet``.

    A file gets its name when it is complete, and a repeated task replaces its own files.
    """
    columns = [c for c in rows.columns if c != stay_col]
    # Making a dictionary for each column takes most of the time of so small a file. Only texts gain from it.
    texts = [c for c in columns if isinstance(rows.schema[c].dataType, T.StringType)]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}.parquet"
        stay = path = out = None
        files = 0

        def finish() -> None:
            if out:
                out.close()
                os.replace(os.path.join(path, unfinished), os.path.join(path, name))

        unfinished = f".{name}-{task.taskAttemptId()}"
        for batch in batches:
            runs, start = pc.run_end_encode(batch.column(stay_col)), 0
            values = batch.select(columns)
            for key, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
                if out is None or key != stay:
                    finish()
                    stay, files = key, files + 1
                    path = os.path.join(folder, f"{stay_col}={'__HIVE_DEFAULT_PARTITION__' if key is None else key}")
                    os.makedirs(path, exist_ok=True)
                    out = pq.ParquetWriter(os.path.join(path, unfinished), values.schema, use_dictionary=texts)
                out.write_batch(values.slice(start, end - start))
                start = end
        finish()
        yield pa.RecordBatch.from_pydict({"files": [files]})

    rows.mapInArrow(write, "files long").agg(F.sum("files")).collect()


def read_per_stay(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
    stay_col: str = spec.STAY, allow_missing: bool = False,
) -> DataFrame:
    """Read every ``<stay>=<id>`` folder under ``path``; other entries are skipped.

    The stay key comes from the folder name; folders whose name is not a number
    are ignored. With ``allow_missing`` folders may differ in columns: they are
    matched by name and a column absent from a folder reads as null there; CSV folders
    must agree in their header. Without any stay folder the result is empty.
    """
    folder = mounted_folder(spark, path)
    if fmt == "parquet" and folder is not None:
        return _read_folders(spark, folder, schema, stay_col, allow_missing)
    pattern = os.path.join(path, f"{stay_col}=*")
    if not path_matches(spark, pattern):
        return spark.createDataFrame([], schema)
    reader = spark.read.option("basePath", path)
    if fmt == "csv":
        raw = reader.options(**CSV_OPTIONS, multiLine=True).csv(pattern)
    else:
        raw = reader.option("mergeSchema", allow_missing).format(fmt).load(pattern)
    key = F.col(stay_col).cast("string").try_cast("long")
    keyed = raw.withColumn(stay_col, key).where(F.col(stay_col).isNotNull())
    if allow_missing:
        absent = [f for f in schema.fields if f.name not in keyed.columns]
        keyed = keyed.withColumns({f.name: F.lit(None).cast(f.dataType) for f in absent})
    return bind(keyed, schema)


def _read_folders(
    spark: SparkSession, folder: str, schema: T.StructType, stay_col: str, allow_missing: bool,
) -> DataFrame:
    """Rows of all ``<stay>=<number>`` folders, which are listed when the rows are computed.

    One task lists the names, and then each task reads its share of the folders file by file.
    """
    types = spark.createDataFrame([], schema).toArrow().schema

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            with os.scandir(folder) as entries:
                stays = (e.name for e in entries if re.fullmatch(re.escape(stay_col) + r"=-?[0-9]+", e.name))
                while some := list(islice(stays, ROWS_TOGETHER)):
                    yield pa.RecordBatch.from_pydict({"name": some})

    def rows_of(name: str) -> Iterator[pa.Table]:
        stay = int(name.partition("=")[2])
        for file in sorted(f for f in os.listdir(os.path.join(folder, name)) if f[0] not in "._"):
            with pq.ParquetFile(os.path.join(folder, name, file)) as parquet:
                present = set(parquet.schema_arrow.names)
                missing = [c for c in types.names if c not in present and c != stay_col]
                if missing and not allow_missing:
                    raise ValueError(f"{name} lacks columns: {missing}")
                for batch in parquet.iter_batches(ROWS_TOGETHER, columns=[c for c in types.names if c in present], use_threads=False):
                    yield pa.Table.from_arrays([
                        pa.repeat(pa.scalar(stay, f.type), batch.num_rows) if f.name == stay_col
                        else batch.column(f.name).cast(f.type) if f.name in present else pa.nulls(batch.num_rows, f.type)
                        for f in types], schema=types)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for table in (t for batch in batches for name in batch.column("name").to_pylist() for t in rows_of(name)):
            held.append(table)
            if table.num_rows >= ROWS_TOGETHER or len(held) >= TABLES_TOGETHER:
                yield from pa.concat_tables(held).combine_chunks().to_batches()
                held = []
        if held:
            yield from pa.concat_tables(held).combine_chunks().to_batches()

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return spark.range(0, 1, 1, 1).mapInArrow(names, "name string").repartition(n).mapInArrow(read, schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system Spark writes to."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf).exists(hadoop_path)


def path_matches(spark: SparkSession, pattern: str) -> bool:
    """Whether anything on the file system Spark writes to matches a glob pattern."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(pattern)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return bool(hadoop_path.getFileSystem(conf).globStatus(hadoop_path))


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` completely: Spark marks it at the end."""
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a plain file rather than a folder."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf).isFile(hadoop_path)
