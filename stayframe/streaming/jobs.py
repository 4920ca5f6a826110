"""Structured Streaming versions of the cleaning and series stages.

Event cleaning is stateless, so a file source feeds the batch cleaning
functions and a file sink commits each micro-batch exactly once. The checkpoint
records source offsets and the sink's log records committed files, so a stopped
query resumes without losing or doubling rows.

The hourly features depend on all of a stay's events (the glucose look-ahead,
bin values and length gate), so they are maintained by recomputation rather
than incremental state. Each micro-batch appends its cleaned events to an event
store, under a folder named by the batch id. The job then recomputes the
features of the stay buckets the batch touched, from the whole store, and
replaces those buckets in the feature store through dynamic partition
overwrite. A replayed batch rewrites the same folders, so recovery is
idempotent. Late rows simply land in a later batch and refresh their bucket.

The stay source is read whole at each start. Buckets of stays whose statics differ
from those last applied are recomputed after the stream has caught up; only then are
the new statics stored as applied, so a stop in between repeats the comparison. Without
stored statics nothing tells which ones the features have, so all buckets are recomputed.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayframe import spec
from stayframe.operators import cohort as C
from stayframe.operators import events as E
from stayframe.plans import hourly as H
from stayframe.plans.extract import STAY_TABLE_SCHEMA
from stayframe.plans.storage import materialize, scratch_path
from stayframe.sources import sinks as S
from stayframe.sources import tables as R

BUCKET = "stay_bucket"
BATCH = "batch_id"
DEFAULT_BUCKETS = 64


def _source(spark: SparkSession, path: str, max_files: int | None) -> DataFrame:
    """Stream of the Parquet files in folder ``path``, or of the one file ``path``.

    A file source watches a folder; a single table file is watched through its
    folder with a file-name filter. The schema is taken from the data.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if S.is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def clean_stream(
    spark: SparkSession,
    source_path: str,
    clean: Callable[[DataFrame], DataFrame],
    sink_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run ``clean`` over every file that has arrived, commit to a Parquet sink, read it.

    The query processes what is available and stops (``availableNow``); calling
    it again with the same folders continues where the last run stopped.
    """
    stream = clean(_source(spark, source_path, max_files_per_trigger))
    query = (
        stream.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return S.read_table_back(spark, sink_dir, spec.EVENT_SCHEMA)


def _stream_dirs(spark: SparkSession, output_dir: str | None, name: str) -> tuple[str, str]:
    root = output_dir or scratch_path(spark, name)
    return os.path.join(root, "events"), os.path.join(root, "checkpoint")


def lab_events_stream(
    spark: SparkSession, source_dir: str, output_dir: str | None = None,
    source_path: str | None = None,
) -> DataFrame:
    """Lab results cleaned as they arrive; the sink holds exactly the batch result."""
    sink, checkpoint = _stream_dirs(spark, output_dir, "lab-stream")
    path = source_path or R.table_path(source_dir, "lab")
    return clean_stream(spark, path, lambda df: E.lab_events(R.bind(df, spec.LAB_SCHEMA)),
                        sink, checkpoint)


def nurse_events_stream(
    spark: SparkSession, source_dir: str, output_dir: str | None = None,
    source_path: str | None = None,
) -> DataFrame:
    """Nurse charting cleaned as it arrives; the sink holds exactly the batch result."""
    sink, checkpoint = _stream_dirs(spark, output_dir, "nurse-stream")
    path = source_path or R.table_path(source_dir, "nursecharting")
    return clean_stream(spark, path, lambda df: E.nurse_events(R.bind(df, spec.NURSE_SCHEMA)),
                        sink, checkpoint)


def stay_bucket(stay_col: str = spec.STAY, buckets: int = DEFAULT_BUCKETS):
    """Bucket of a stay key: the unit of feature recomputation."""
    return F.pmod(F.xxhash64(F.col(stay_col)), F.lit(buckets)).cast("int")


class FeatureRefresh:
    """``foreachBatch`` handler that keeps the per-bucket feature store current."""

    def __init__(self, root: str, model: DataFrame, buckets: int,
                 options: spec.SeriesOptions = spec.SeriesOptions()):
        self.events_dir = os.path.join(root, "event_store")
        self.features_dir = os.path.join(root, "feature_store")
        self.stays_dir = os.path.join(root, "stays")
        self.model = model
        self.buckets = buckets
        self.options = options

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tagged = batch.withColumn(BUCKET, stay_bucket(buckets=self.buckets))
        # Overwriting this batch's own folder makes a replay after a failure idempotent.
        batch_dir = os.path.join(self.events_dir, f"{BATCH}={batch_id}")
        tagged.write.mode("overwrite").partitionBy(BUCKET).parquet(batch_dir)

        # Touched buckets come from the folder just written (re-reading the
        # micro-batch would scan its source again); there are at most `buckets`.
        # The schema is declared, as a batch without selected items leaves no file.
        written = spark.read.schema(tagged.schema).parquet(batch_dir)
        self.rebuild(spark, sorted(r[0] for r in written.select(BUCKET).distinct().collect()))

    def rebuild(self, spark: SparkSession, touched: list[int]) -> None:
        """Recompute the features of some buckets from the whole event store."""
        if not touched or not S.path_exists(spark, self.events_dir):
            return
        bucket = F.col(BUCKET)
        # A literal list on the partition column prunes the store's folders.
        schema = T.StructType([*spec.EVENT_SCHEMA.fields, T.StructField(BATCH, T.LongType()), T.StructField(BUCKET, T.IntegerType())])
        stored = spark.read.schema(schema).option("basePath", self.events_dir).parquet(self.events_dir)
        events = stored.where(bucket.isin(touched)).select(*spec.EVENT_SCHEMA.fieldNames())
        model = self.model.withColumn(BUCKET, stay_bucket(buckets=self.buckets)).where(
            bucket.isin(touched)
        ).drop(BUCKET)
        features = H.features_from_events(events, model, self.options)
        fresh = features.withColumn(BUCKET, stay_bucket(buckets=self.buckets))
        # One marker row per touched bucket (null stay) makes every touched bucket
        # be rewritten, also when none of its stays passes the gate any more.
        markers = spark.createDataFrame([(b,) for b in touched], f"{BUCKET} int").select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in spec.feature_schema().fields],
            BUCKET,
        )
        (
            fresh.unionByName(markers).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET).parquet(self.features_dir)
        )


    def apply_statics(self, stays: DataFrame) -> None:
        """Recompute the buckets whose statics differ from those last applied, then store these."""
        spark = stays.sparkSession
        if not S.is_written(spark, self.stays_dir):
            self.rebuild(spark, list(range(self.buckets)))
        else:
            applied = C.select_model_columns(S.read_table_back(spark, self.stays_dir, STAY_TABLE_SCHEMA))
            changed = self.model.exceptAll(applied).union(applied.exceptAll(self.model))
            rows = changed.select(stay_bucket(buckets=self.buckets).alias(BUCKET)).distinct().collect()
            self.rebuild(spark, sorted(r[0] for r in rows))
        S.write_table(stays, self.stays_dir)


def read_feature_store(spark: SparkSession, root: str) -> DataFrame:
    """Current feature rows of the store (markers left out)."""
    path = os.path.join(root, "feature_store")
    stored = spark.read.parquet(path).where(F.col(spec.STAY).isNotNull())
    return R.bind(stored, spec.feature_schema())


def _check_buckets(spark: SparkSession, path: str, buckets: int) -> None:
    """Store the bucket count of a new feature store; refuse another one later."""
    if not S.is_written(spark, path):
        S.write_table(spark.createDataFrame([(buckets,)], "buckets int"), path)
    stored = spark.read.schema("buckets int").parquet(path).first()[0]
    if stored != buckets:
        raise ValueError(f"this feature store has {stored} buckets, not {buckets}")


def run_feature_stream(
    spark: SparkSession,
    patient_path: str,
    lab_path: str,
    nurse_path: str,
    root: str,
    buckets: int = DEFAULT_BUCKETS,
    max_files_per_trigger: int | None = None,
    options: spec.SeriesOptions = spec.SeriesOptions(),
) -> DataFrame:
    """Process every lab and charting file that has arrived and refresh the features."""
    _check_buckets(spark, os.path.join(root, "settings"), buckets)
    patients = R.bind(
        R.read_raw(spark, patient_path), spec.PATIENT_SCHEMA, null_tokens=True, exact=(spec.PERSON,))
    stays = C.build_cohort(patients, materialize=materialize)[0]
    model = C.select_model_columns(stays)
    refresh = FeatureRefresh(root, model, buckets, options)
    if not S.path_exists(spark, refresh.events_dir):
        # Nothing was computed yet, so whatever the batches below leave behind has these statics.
        S.write_table(stays, refresh.stays_dir)

    lab = E.lab_events(R.bind(_source(spark, lab_path, max_files_per_trigger), spec.LAB_SCHEMA))
    nurse = E.nurse_events(
        R.bind(_source(spark, nurse_path, max_files_per_trigger), spec.NURSE_SCHEMA)
    )
    query = (
        E.union_events(lab, nurse).writeStream
        .foreachBatch(refresh)
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    refresh.apply_statics(stays)
    if not S.path_exists(spark, os.path.join(root, "feature_store")):
        return spark.createDataFrame([], spec.feature_schema())
    return read_feature_store(spark, root)


def hourly_features_stream(
    spark: SparkSession, source_dir: str, output_dir: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Feature table kept current from streamed lab and charting rows; patient read whole."""
    root = output_dir or scratch_path(spark, "feature-stream")
    return run_feature_stream(
        spark, R.table_path(source_dir, "patient"), R.table_path(source_dir, "lab"),
        R.table_path(source_dir, "nursecharting"), root, buckets,
    )
