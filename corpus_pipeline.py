"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes (spark, docs, folder), covers
every document its predecessor kept, and returns the documents it keeps; the
last returns packed sequences. ``run`` applies them to the folder's documents
and writes each result before the next step reads it, so that a lost executor
costs one step at most.

Every step takes null and empty texts, null and repeated ids, repeated rows and
further columns, and gives no rows for an empty table; what it does with them
is said at each.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm import language, packing, secrets, simhash, toxicity
from rosterflow.llm.queries import read, tokenizer_file
from rosterflow.sources.scratch import ensure_checkpoints, new_shared_folder, staged

UNIFORM_BITS = 8.0  # what a byte takes where nothing is known of it


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are likelier toxic than not; null and empty texts stay, and each repeated row is judged alike."""
    tagger = toxicity.train_tagger(docs, read(spark, folder, "labels"))
    return docs.where(tagger.score(F.col("text"))["score"] < 0.5)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, and those no language codes better than random bytes.

    Documents in scripts that no learned language uses cannot be judged, and
    stay; if no document names its language, that is all that have a letter.
    """
    found = language.train_languages(docs).identify(F.col("text"))
    coded = (found["lang"] != language.UNKNOWN) & (found["bits_per_byte"] < UNIFORM_BITS)
    return docs.where(found["foreign"] | coded)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Texts without words are one group. A repeated row is a duplicate like any
    other; of rows that share an id, those with different texts stay.
    """
    return simhash.drop_near_duplicates(docs, length=3, bits=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by a mark; documents stay, and their lengths follow their texts. Null stays null."""
    clean = docs.withColumn("text", secrets.SecretScanner().redact(F.col("text")))
    lengths = {"n_chars": F.char_length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return clean.withColumns(lengths)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1024 tokens; every row is packed, a null text as an empty one."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns one row per packed piece.

    What a stage kept is removed once the next stage is written, so only the
    pieces are left in the shared folder.
    """
    ensure_checkpoints(spark)
    docs, result = read(spark, folder, "documents"), new_shared_folder(spark, "packed")
    *steps, (_, pack) = STAGES
    with ExitStack() as kept:
        for name, stage in steps:
            with ExitStack() as following:
                docs = following.enter_context(staged(stage(spark, docs, folder), name.replace(" ", "-")))
                kept.close()
                kept.push(following.pop_all())
        pack(spark, docs, folder).write.parquet(result)
    return spark.read.parquet(result)
