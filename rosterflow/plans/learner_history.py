"""Every version of a clean learner row, with the time it was valid.

A load replaces the learner tables; the history keeps what it replaced. Each load
adds the rows that are new with it and short marks of the versions it ended, and
readers are switched to both at once. Rows that stay as they are, mostly nearly
all, are neither written again nor moved: two hashes, 96 bits, stand for them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.sql import sql_name
from rosterflow.operators.projection import load_timestamp
from rosterflow.plans import schemas as S
from rosterflow.plans.erasure import without_erased
from rosterflow.sources.scratch import staged
from rosterflow.sources.sinks import read_table, target_path, write_table
from rosterflow.sources.versions import new_version, publish, published

STARTED, ENDED = S.HISTORY_TABLES
LOAD_TIME = "load_time"
KEY = ["_key", "_more"]


def with_key(rows: DataFrame) -> DataFrame:
    """Add two hashes of the whole row, which tell NULL from every value and from NULL in another column."""
    parts = ", ".join(f"{sql_name(c)}, {sql_name(c)} IS NULL" for c in rows.columns)
    return rows.selectExpr("*", f"xxhash64({parts}) AS _key", f"hash({parts}) AS _more")


def with_guess(rows: DataFrame, keys: DataFrame, *on: str) -> DataFrame:
    """Add ``_perhaps``: false only for rows that surely have no match among ``keys`` in the columns ``on``.

    Every executor gets one bit for each of 2^27 groups of keys, in 2 million numbers at most, so that a
    join with ``keys`` need not move the other rows. More keys make more wrong guesses, never a missed match.
    """
    group = f"xxhash64({', '.join(on)})"
    word, bit = f"({group} >> 6) & 2097151", f"CAST({group} & 63 AS INT)"
    words = keys.groupBy(F.expr(word).alias("_word")).agg(F.expr(f"bit_or(1L << {bit})").alias("_bits"))
    return rows.withColumn("_word", F.expr(word)).join(F.broadcast(words), "_word", "left").selectExpr(
        *map(sql_name, rows.columns), f"coalesce(getbit(_bits, {bit}) = 1, false) AS _perhaps")


def distinct_rows(rows: DataFrame) -> DataFrame:
    """``rows.distinct()`` for rows with a key; only those that may have a copy are moved."""
    rows = with_guess(rows, rows.groupBy("_key").count().where("count > 1"), "_key")
    return rows.where("NOT _perhaps").union(rows.where("_perhaps").distinct()).drop("_perhaps")


def all_loads(spark: SparkSession, folders: list[str], table: str) -> DataFrame:
    """What all loads added to one table of the history."""
    return spark.read.parquet(*[target_path(folder, table) for folder in folders])


def changed_keys(now: DataFrame, started: DataFrame, ended: DataFrame) -> DataFrame:
    """Keys of rows that are new (``_here``) or gone, these with their learner and the time they were valid from."""
    events = now.selectExpr(*KEY, "CAST(NULL AS TIMESTAMP) AS valid_from", "CAST(NULL AS TIMESTAMP) AS valid_to", "true AS _here")
    events = events.withColumn("uuid", F.lit(None).cast(started.schema["uuid"].dataType))
    events = events.unionByName(started.selectExpr(*KEY, "uuid", "valid_from", "false AS _here"), allowMissingColumns=True)
    events = events.unionByName(ended.selectExpr(*KEY, "valid_to", "false AS _here"), allowMissingColumns=True)
    last = events.groupBy(*KEY).agg(
        F.max("uuid").alias("uuid"), F.max("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"), F.expr("bool_or(_here) AS _here"))
    return last.where("_here <> (valid_from IS NOT NULL AND (valid_to IS NULL OR valid_from > valid_to))").drop("valid_to")


def record_load(clean: DataFrame, target: str, load_time: datetime | str) -> None:
    """Add a load's clean learner rows to the history kept in ``target``.

    Rows count once however often the load repeats them; NULL equals NULL. A row
    that comes back after a gap starts a new time of its own. Loads are recorded
    in the order of their times; one that is not later than the last is refused.
    """
    spark, at = clean.sparkSession, load_timestamp(load_time)
    folders, folder = published(spark, target), new_version(target)
    if folders and read_table(spark, folders[-1], LOAD_TIME).where(F.col("as_of") >= at).count():
        raise ValueError(f"the history already holds a load of {load_time} or later")

    def write(new: DataFrame, gone: DataFrame) -> None:
        write_table(new.withColumn("valid_from", at), folder, STARTED)
        write_table(gone.select("uuid", *KEY, "valid_from", at.alias("valid_to")), folder, ENDED)

    now = with_key(without_erased(clean, target))
    if folders:
        with staged(changed_keys(now, *(all_loads(spark, folders, table) for table in (STARTED, ENDED))), "changed-keys") as changed:
            new = changed.where("_here").select(*KEY)
            write(with_guess(now, new, *KEY).where("_perhaps").drop("_perhaps").join(new, KEY, "left_semi").distinct(), changed.where("NOT _here"))
    else:
        write(distinct_rows(now), now.limit(0).withColumn("valid_from", at))
    write_table(spark.range(0, 1, numPartitions=1).select(at.alias("as_of")), folder, LOAD_TIME)
    publish(spark, target, [*folders, folder])


def learner_history(spark: SparkSession, target: str) -> DataFrame:
    """All versions: the learner columns, ``valid_from`` and ``valid_to``, which is NULL while a row is valid."""
    folders = published(spark, target)
    if not folders:
        raise ValueError(f"{target} holds no history")
    ended = all_loads(spark, folders, ENDED).drop("uuid")
    rows = with_guess(all_loads(spark, folders, STARTED), ended, *KEY, "valid_from")
    valid = rows.where("NOT _perhaps").withColumn("valid_to", F.lit(None).cast("timestamp"))
    others = rows.where("_perhaps").join(ended, [*KEY, "valid_from"], "left")
    return valid.unionByName(others).drop(*KEY, "_perhaps")


def learners_at(spark: SparkSession, target: str, moment: datetime | str) -> DataFrame:
    """The distinct clean learner rows of the latest load at that moment."""
    at = load_timestamp(moment)
    return learner_history(spark, target).where(
        (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("valid_from", "valid_to")
