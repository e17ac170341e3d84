"""Structured Streaming versions of ingest, counting and validation.

Captures and annotations arrive as new files in a folder; the other tables
are static.  Every query keeps its progress in a checkpoint folder on shared
storage, so a stopped query restarted with the same checkpoint resumes
where it stopped:

* key frames are added to the stored gold table, each batch exactly once;
* deduplicated captures go to Spark's file sink, whose commit log does the same;
* running totals are kept in Spark's state store and the whole (small)
  result table is replaced after each batch, so a replayed batch rewrites the
  same table;
* validation writes each batch to a folder of its own, so a replayed batch
  overwrites itself instead of being added twice.

State stores of large keyed states (deduplication) should use the RocksDB
provider (``spark.sql.streaming.stateStore.providerClass``), a cluster
setting left to the caller.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from drivelake.operators.merge import merge_by_key
from drivelake.plans import gold as G
from drivelake.plans import quality as QC
from drivelake.plans import silver as S
from drivelake.sources.lake import read_table
from drivelake.sources.storage import append_batch, cut_lineage, has_table, replace_table
from drivelake.sources.tables import SAMPLE_ANNOTATION, SAMPLE_DATA

WINDOW = "10 minutes"


def file_stream(spark: SparkSession, folder: str, schema, max_files: int | None = None
                ) -> DataFrame:
    """New Parquet files of ``folder`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def capture_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Arriving capture files as a stream with the declared capture schema."""
    return file_stream(spark, folder, SAMPLE_DATA, max_files)


def annotation_stream(spark: SparkSession, folder: str, max_files: int | None = None
                      ) -> DataFrame:
    """Arriving annotation files as a stream with the declared annotation schema."""
    return file_stream(spark, folder, SAMPLE_ANNOTATION, max_files)


def _start(writer, available_now: bool, path: str | None = None) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(path) if path else writer.start()


def ingest_keyframes(captures: DataFrame, sample: DataFrame, scene: DataFrame, log: DataFrame,
                     out_path: str, checkpoint: str, available_now: bool = True
                     ) -> StreamingQuery:
    """Append key-frame captures, enriched with sample, scene and log, to gold samples.

    ``captures`` is a stream of exported capture rows; the others are the
    static silver tables, joined and stored once at the start.  Batches are added by
    vehicle to the stored table at ``out_path``, which may hold the rows of an earlier
    refresh.
    """
    context = cut_lineage(G.sample_context(sample, scene, log))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = G.in_context(S.silver_sample_data(batch), context)
        append_batch(rows, out_path, batch_id, checkpoint, ["vehicle"], "sample_token")

    writer = captures.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(writer, available_now)


def _replace_each_batch(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, path)
    return write


def detections_by_location(annotations: DataFrame, instance: DataFrame, category: DataFrame,
                           visibility: DataFrame, times: DataFrame, out_path: str,
                           checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep detections per location up to date while annotations stream in.

    ``times`` is the static :func:`drivelake.plans.gold.sample_times`, stored
    once at the start so that no batch reads the captures again.  The counts
    live in the state store; the result table is replaced after each batch.
    """
    objects = G.gold_objects(S.silver_sample_annotation(annotations), instance, category,
                             visibility, ("num_lidar_pts", "num_radar_pts"))
    det = G.detections(objects, cut_lineage(times), hot_rows=None)
    counts = det.groupBy("location").agg(F.count(F.lit(1)).alias("detections"))
    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_replace_each_batch(out_path)))
    return _start(writer, available_now)


def _windowed(captures: DataFrame) -> DataFrame:
    return captures.withColumn("_ts", F.timestamp_micros("timestamp"))


def _window_counts(df: DataFrame) -> DataFrame:
    return (df.groupBy(F.window("_ts", WINDOW).alias("w"))
              .agg(F.count(F.lit(1)).alias("captures"),
                   F.count_if(F.coalesce(F.col("is_key_frame"), F.lit(False))).alias("key_frames"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "captures", "key_frames"))


def capture_windows(captures: DataFrame, out_path: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Captures per ten-minute event-time window; every row counts, however late."""
    writer = (_window_counts(_windowed(captures)).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_replace_each_batch(out_path)))
    return _start(writer, available_now)


def late_capture_windows(captures: DataFrame, out_path: str, checkpoint: str,
                         delay: str = "10 minutes", available_now: bool = True
                         ) -> StreamingQuery:
    """Windowed capture counts that drop rows arriving later than the watermark.

    Windows are kept in state until the watermark (latest event time seen
    minus ``delay``) passes them; later rows for a closed window are dropped.
    Each batch's updated windows are merged into the stored table.
    """
    counts = _window_counts(_windowed(captures).withWatermark("_ts", delay))

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if has_table(spark, out_path):
            stored = read_table(spark, out_path)
            replace_table(merge_by_key(stored, batch, "window_start"), out_path)
        else:
            replace_table(batch, out_path)

    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(merge))
    return _start(writer, available_now)


def dropped_by_window(all_captures: DataFrame, kept: DataFrame) -> DataFrame:
    """Per window: rows kept by the stream, rows in the input, and the difference."""
    total = _window_counts(_windowed(all_captures)).select(
        "window_start", "window_end", F.col("captures").alias("arrived"))
    k = kept.select("window_start", F.col("captures"), F.col("key_frames"))
    return (total.join(k, "window_start", "left")
                 .select("window_start", "window_end",
                         F.coalesce("captures", F.lit(0)).alias("captures"),
                         F.coalesce("key_frames", F.lit(0)).alias("key_frames"),
                         (F.col("arrived") - F.coalesce("captures", F.lit(0))).alias("dropped")))


def annotation_quarantine(annotations: DataFrame, scene_sample: DataFrame,
                          object_instance: DataFrame, visibility: DataFrame,
                          valid_path: str, quarantine_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Validate streaming annotations: valid rows to silver input, failures to quarantine.

    The rules are those of :func:`drivelake.plans.quality.annotation_checks`.
    Each batch is added to both sinks (:func:`append_batch`), once however often it is
    replayed.
    The known tokens are stored once at the start, not read again by each batch.
    """
    samples, instances = (cut_lineage(t.select("token").distinct())
                          for t in (scene_sample, object_instance))
    checked = QC.annotation_checks(annotations, samples, instances, visibility)
    cols = annotations.columns

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            append_batch(batch.where(F.col("reason").isNull()).select(*cols),
                         valid_path, batch_id)
            append_batch(batch.where(F.col("reason").isNotNull())
                         .select("token", "split", "reason"), quarantine_path, batch_id)
        finally:
            batch.unpersist()

    writer = (checked.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    return _start(writer, available_now)


def dedup_captures(captures: DataFrame, out_path: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Store each (token, split) of the capture stream once; repeats are dropped."""
    unique = captures.dropDuplicates(["token", "split"])
    writer = (unique.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _start(writer, available_now, out_path)


def run_to_end(query: StreamingQuery, timeout_s: int | None = None) -> None:
    """Wait for an available-now query to consume all input; raise its error if any.

    There is no time limit unless ``timeout_s`` sets one.
    """
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All batches of a table written by :func:`append_batch`."""
    if not has_table(spark, path):
        return spark.createDataFrame([], schema)
    return read_table(spark, path, schema)
