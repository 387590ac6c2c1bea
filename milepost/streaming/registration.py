"""Registration dates kept current while the registration log arrives as a stream.

The log is read with Structured Streaming as files appended to a folder. Each
micro-batch reduces its rows to the latest add date per (student, section) and
writes that partial result to its own `batch_id=N` partition, replacing the
partition if the batch is replayed after a failure; the streaming checkpoint
records which batches are done.

After every so many batches the partial results are merged into one table, and
later batches write to a new folder. So reading the current dates takes the
merged table and a bounded number of partitions, however long the stream has
run. The merged table is published only when it is complete. Because max is
idempotent, a batch that is replayed after its merge changes nothing: a stop
and restart neither loses a row nor counts one twice, and a late, older add
never lowers a date.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.operators.enrollment import registration_dates
from milepost.sources.loaders import load_class_log
from milepost.sources.schemas import RAW_SCHEMAS
from milepost.sources.slots import Slots

PARTIAL_SCHEMA = "student_id string, section_id string, registration_date date, batch_id int"
FILES_SCHEMA = "run int, path string, modificationTime timestamp, length long"


def current_run(spark: SparkSession, log_files: str, known_files: str) -> int:
    """The number of the run that reads log_files, noted with the files it has seen in known_files.

    A stream skips files by name, so appended files continue the last run, and a file that has changed
    or is gone begins a new one.
    """
    files = spark.read.format("binaryFile").load(log_files).select("path", "modificationTime", "length")
    try:
        known = spark.read.schema(FILES_SCHEMA).parquet(known_files)
        run = known.agg(F.max("run")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        known, run = spark.createDataFrame([], FILES_SCHEMA), None
    seen = known.where(F.col("run") == F.lit(run)).drop("run")
    if run is None or not seen.exceptAll(files).isEmpty():
        run, new = (run or 0) + 1, files
    else:
        new = files.exceptAll(seen)
    new.select(F.lit(run).alias("run"), "*").write.mode("append").parquet(known_files)
    return run


def _merged(spark: SparkSession, target: str) -> Slots:
    """The merged table, whose version is the last batch in it."""
    return Slots(spark, f"{target}/merged")


def _write_batch(target: str, merge_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        merged = _merged(batch.sparkSession, target)
        partial = registration_dates(load_class_log(batch)).withColumn("batch_id", F.lit(batch_id))
        (
            partial.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{target}/after={merged.version}")
        )
        if batch_id - merged.version >= merge_every:
            current_registration_dates(batch.sparkSession, target).write.mode("overwrite").parquet(merged.free)
            merged.publish(batch_id)

    return write


def start_registration_stream(
    spark: SparkSession,
    log_files: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    merge_every: int = 50,
):
    """Start the stream from log_files (a folder or glob of Parquet files) into target.

    Returns the running StreamingQuery. With available_now the query
    processes what has arrived and stops; otherwise it keeps running. The
    results of `merge_every` batches are merged at a time.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS["class_log"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(log_files)
    writer = stream.writeStream.foreachBatch(_write_batch(target, merge_every)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_registration_dates(spark: SparkSession, target: str) -> DataFrame:
    """The registration dates so far: the latest add date in the merged table and the batches after it."""
    merged = _merged(spark, target)
    parts = [merged.current] if merged.current else []
    newer = f"{target}/after={merged.version}"
    try:
        spark.read.schema(PARTIAL_SCHEMA).parquet(newer)
        parts.append(newer)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND" or not parts:  # right after a merge there is no newer batch
            raise
    dates = [spark.read.schema(PARTIAL_SCHEMA).parquet(p).drop("batch_id") for p in parts]
    return reduce(DataFrame.unionByName, dates).groupBy("student_id", "section_id").agg(
        F.max("registration_date").alias("registration_date")
    )


def registration_dates_streaming(
    spark: SparkSession, log_files: str, target: str, checkpoint: str
) -> DataFrame:
    """Process every log row that has arrived, then return the current dates."""
    query = start_registration_stream(spark, log_files, target, checkpoint)
    query.awaitTermination()
    return current_registration_dates(spark, target)
