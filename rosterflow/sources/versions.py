"""Tables that readers see all at once.

Every write goes to a folder of its own below the target. A small pointer file
names the folders that count, and is replaced in one step when all tables are
written. A write that stops halfway leaves the pointer, and so every reader, with
the tables it had. Folders no longer named stay, for readers that still use them.
"""

from __future__ import annotations

import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

POINTER = "_current"


def new_version(target: str) -> str:
    """A fresh folder below the target, which no reader sees before it is published."""
    return f"{target.rstrip('/')}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"


def versions(spark: SparkSession, target: str) -> list[str]:
    """All folders of ``new_version`` below the target: published, replaced or left by a write that stopped."""
    path = spark._jvm.org.apache.hadoop.fs.Path(target)
    names = [found.getPath().getName() for found in path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)]
    return [f"{target.rstrip('/')}/{name}" for name in sorted(names) if re.fullmatch(r"\d{8}T\d{6}-[0-9a-f]{32}", name)]


def publish(spark: SparkSession, target: str, folders: list[str]) -> None:
    """Switch readers of the target to these folders below it, in one step."""
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    pointer = hadoop.Path(f"{target.rstrip('/')}/{POINTER}")
    written = hadoop.Path(f"{pointer}-{uuid.uuid4().hex}")
    names = "\n".join(folder.rstrip("/").rsplit("/", 1)[1] for folder in folders)
    stream = written.getFileSystem(conf).create(written, False)
    try:
        stream.write(names.encode())
    finally:
        stream.close()
    # Unlike a plain rename, this one replaces the old pointer in the same step.
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    files = hadoop.FileContext.getFileContext(written.getFileSystem(conf).getUri(), conf)
    files.rename(written, pointer, overwrite)


def published(spark: SparkSession, target: str) -> list[str]:
    """The folders that the target's pointer names; none before anything was published.

    Ask once and read all tables from the answer: they then belong together,
    whatever is published meanwhile.
    """
    pointer = spark._jvm.org.apache.hadoop.fs.Path(f"{target.rstrip('/')}/{POINTER}")
    files = pointer.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(pointer):
        return []
    stream = files.open(pointer)
    try:
        names = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return [f"{target.rstrip('/')}/{name}" for name in names.split("\n")]
