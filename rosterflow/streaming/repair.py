"""Quarantined learners who are let in once late answers supply what they lack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.sql import sql_name
from rosterflow.operators.projection import conform
from rosterflow.plans import schemas as S
from rosterflow.streaming.students import BATCH_COLUMN, run_stream

VALUES = S.STUDENT_COLUMNS[1:]
#: Folder below the checkpoint that keeps what came, batch by batch.
ARRIVED = "arrived"


def _read_arrived(spark: SparkSession, checkpoint: str) -> DataFrame:
    return spark.read.parquet(f"{checkpoint}/{ARRIVED}")


def completed(arrived: DataFrame) -> DataFrame:
    """The quarantined rows among all that came, with ``_full``, their values filled from the answers.

    ``_done`` is the batch that brought the last missing value; it is NULL for
    rows that still lack one.
    """
    firsts = ", ".join(f"min(if({sql_name(c)} IS NULL, NULL, struct({BATCH_COLUMN}, _place, {sql_name(c)} AS value))) AS _{c}" for c in VALUES)
    answers = arrived.where("_answer AND uuid IS NOT NULL").groupBy(F.col("uuid").alias("_uuid")).agg(F.expr(f"struct({firsts}) AS _first"))
    full = ", ".join(f"coalesce({sql_name(c)}, _first._{c}.value) AS {sql_name(c)}" for c in VALUES)
    whole = " AND ".join(f"_full.{sql_name(c)} IS NOT NULL" for c in VALUES)
    batches = ", ".join(f"if({sql_name(c)} IS NULL, _first._{c}.{BATCH_COLUMN}, NULL)" for c in VALUES)
    return arrived.where("NOT _answer").join(answers, F.col("uuid") == F.col("_uuid"), "left").selectExpr("*", f"struct(uuid, {full}) AS _full").selectExpr(
        "uuid", *map(sql_name, VALUES), "_full", f"CASE WHEN uuid IS NOT NULL AND {whole} THEN greatest({BATCH_COLUMN}, {batches}) END AS _done")


def repair_quarantine(quarantined: DataFrame, answers: DataFrame, clean_sink: str, checkpoint: str) -> None:
    """Append quarantined rows to the clean sink as soon as answers fill all their gaps.

    Both inputs are streams of flattened learner rows, in any order. An answer
    fills the NULLs of all rows with its uuid, also of those that come later;
    values that are there stay. Where several answers supply a value, the first
    to arrive counts. Rows without a uuid cannot be repaired and wait for good.

    What came is kept next to the stream's progress, and each batch is joined to
    what came before for the same learners. Runs until all that was there at the
    start is taken in; run it again with the same checkpoint for what came since.
    A batch repeated after a crash replaces its own output, so no release is lost
    or repeated.
    """
    columns = S.FLAT_STUDENTS.fieldNames()
    rows = quarantined.select(*columns, F.lit(False).alias("_answer")).union(answers.select(*columns, F.lit(True)))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_place", F.monotonically_increasing_id()).write.mode("overwrite").parquet(
            f"{checkpoint}/{ARRIVED}/{BATCH_COLUMN}={batch_id}")
        arrived = _read_arrived(batch.sparkSession, checkpoint)
        if batch_id:  # only learners with something new can be complete now
            new = arrived.where(F.col(BATCH_COLUMN) == batch_id).select(F.col("uuid").alias("_new")).distinct()
            arrived = arrived.join(new, F.col("uuid") == F.col("_new"), "left_semi")
        released = completed(arrived).where(F.col("_done") == batch_id).select("_full.*")
        conform(released, S.CLEAN_STUDENTS).write.mode("overwrite").parquet(f"{clean_sink}/{BATCH_COLUMN}={batch_id}")

    run_stream(rows.writeStream.foreachBatch(write_batch), checkpoint)


def still_quarantined(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The rows that wait for answers, as they came, from what the stream keeps next to its progress."""
    return completed(_read_arrived(spark, checkpoint)).where("_done IS NULL").select("uuid", *VALUES)
