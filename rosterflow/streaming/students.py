"""Structured Streaming forms of the learner cleaning and its running counts.

Learner records arrive as Parquet files. Each micro-batch is flattened the
same way as the batch job, so the split into clean and quarantined rows
depends only on the row itself.

Exactly once: progress is kept in a checkpoint folder. The load writes each
micro-batch into its own ``batch_id=<n>`` folder in overwrite mode, so a
batch replayed after a crash replaces its own output instead of adding to
it. The running counts are stateful aggregations whose state lives in the
checkpoint; each batch rewrites the full, small result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.aggregates import missing_count_exprs
from rosterflow.operators.ordering import sort_by
from rosterflow.plans import schemas as S
from rosterflow.plans import subscribers as sub
from rosterflow.sources.scratch import new_shared_folder, staged
from rosterflow.sources.tables import name_by_position, table_path

BATCH_COLUMN = "batch_id"


def read_student_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw learner records as a stream from Parquet files under ``path``.

    ``path`` may be one file or a folder of files. The stored column names
    are taken from the files' own schema (no value is inspected), then
    columns are named by position with declared types.
    """
    stored = spark.read.parquet(path).schema
    path = path.rstrip("/")
    parent = path.rsplit("/", 1)[0]
    # A plain path makes the file source use it as the base folder, which a
    # single file cannot be; an exact glob (last letter as a class) keeps the
    # same match and lets the parent folder be the base.
    pattern = path if any(ch in path for ch in "{}[]*?") else f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(stored).option("basePath", parent)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return name_by_position(reader.parquet(pattern), S.RAW_STUDENTS)


def run_stream(stream_writer, checkpoint: str) -> None:
    """Take in all that is there at the start, and wait for the end."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def _read_batches(spark: SparkSession, folder: str, schema) -> DataFrame:
    return spark.read.parquet(folder).select(*schema.fieldNames())


def load_student_stream(
    spark: SparkSession,
    path: str,
    clean_sink: str,
    quarantine_sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append clean and quarantined learner rows to two sinks, exactly once.

    Runs until every file present at start has been processed, then stops;
    rerun with the same checkpoint to take up files added since. A
    micro-batch is flattened once and staged for the two writes.
    """
    raw = read_student_stream(spark, path, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with staged(sub.flatten(batch), "micro-batch") as flat:
            sub.clean(flat).write.mode("overwrite").parquet(f"{clean_sink}/{BATCH_COLUMN}={batch_id}")
            sub.quarantine(flat).write.mode("overwrite").parquet(
                f"{quarantine_sink}/{BATCH_COLUMN}={batch_id}"
            )

    run_stream(raw.writeStream.foreachBatch(write_batch), checkpoint)


def read_clean_sink(spark: SparkSession, clean_sink: str) -> DataFrame:
    return _read_batches(spark, clean_sink, S.CLEAN_STUDENTS)


def read_quarantine_sink(spark: SparkSession, quarantine_sink: str) -> DataFrame:
    return _read_batches(spark, quarantine_sink, S.FLAT_STUDENTS)


def stream_load_students(
    spark: SparkSession, source: str, sink: str | None = None
) -> DataFrame:
    """Stream the learner table through the cleaning split; return the clean sink."""
    sink = sink or new_shared_folder(spark, "stream-load")
    load_student_stream(
        spark, table_path(source, S.STUDENTS_TABLE), f"{sink}/clean", f"{sink}/quarantine",
        f"{sink}/_checkpoint",
    )
    return read_clean_sink(spark, f"{sink}/clean")


def _complete_to(result: DataFrame, sink: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    return result.writeStream.outputMode("complete").foreachBatch(write_batch)


def count_students_per_path_stream(
    spark: SparkSession, path: str, sink: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep a running count of clean learners per career path in ``sink``."""
    clean = sub.clean(sub.flatten(read_student_stream(spark, path, max_files_per_trigger)))
    counts = clean.groupBy("current_career_path_id").agg(F.count(F.lit(1)).alias("count"))
    run_stream(_complete_to(counts, sink), checkpoint)


def stream_students_per_career_path(
    spark: SparkSession, source: str, sink: str | None = None
) -> DataFrame:
    """Running clean-learner counts per career path, read once the table has streamed."""
    sink = sink or new_shared_folder(spark, "stream-paths")
    count_students_per_path_stream(
        spark, table_path(source, S.STUDENTS_TABLE), f"{sink}/counts", f"{sink}/_checkpoint"
    )
    return sort_by(spark.read.parquet(f"{sink}/counts"), ["current_career_path_id"])


def profile_missing_stream(
    spark: SparkSession, path: str, sink: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep running missing-value counts of every flattened column in ``sink``."""
    flat = sub.flatten(read_student_stream(spark, path, max_files_per_trigger))
    profile = flat.agg(*missing_count_exprs(flat, S.STUDENT_COLUMNS))
    run_stream(_complete_to(profile, sink), checkpoint)


def stream_profile_missing(
    spark: SparkSession, source: str, sink: str | None = None
) -> DataFrame:
    """Running missing-value counts, read once the whole table has streamed."""
    sink = sink or new_shared_folder(spark, "stream-profile")
    profile_missing_stream(
        spark, table_path(source, S.STUDENTS_TABLE), f"{sink}/profile", f"{sink}/_checkpoint"
    )
    return spark.read.parquet(f"{sink}/profile")
