"""The text-preparation operators applied to the tables of one folder.

Every function takes (spark, folder) and covers the whole table. Tokenizer
files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm import chat, impact, language, neighbours, packing, quality, secrets, segmentation, sharding, simhash, toxicity
from rosterflow.sources.tables import table_path


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format every conversation, read the result back, and fingerprint its turns and loss mask."""
    messages = conversations.withColumn("content", chat.text_part(F.col("text")))
    return chat.conversation_digests(chat.format_messages(messages))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; one row per piece with its tokens' checksum."""
    packed = packing.pack_documents(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "cost")


def shuffled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents into eight shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.shuffle_into_shards(docs, keep=("size", "text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document, and say which fail the base rules and which the latest policy keeps."""
    ledger = quality.quality_ledger(read(spark, folder, "documents"))
    base = quality.rule_mask(*quality.POLICIES[1])
    return quality.apply_policy(ledger.withColumn("base_failed", quality.failed(base)), max(quality.POLICIES))


def id_remainder(divisor: int) -> Column:
    """CRC-32 of the document id as text, modulo ``divisor``; splits documents into folds."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % divisor


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity, with a tagger that has not seen a fifth of the labels."""
    docs, held_out = read(spark, folder, "documents"), id_remainder(5) == 0
    tagger = toxicity.train_tagger(docs, read(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), tagger.score(F.col("text")).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                         "found.spans")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify every document's language, with a model that has not seen a third of the documents."""
    docs, held_out = read(spark, folder, "documents"), id_remainder(3) == 1
    model = language.train_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), model.identify(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.bits_per_byte")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose fingerprints chains of two or fewer differing bits join."""
    groups = simhash.near_duplicates(read(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find secrets in every document; count and fingerprint those of the three base kinds."""
    scanner = secrets.SecretScanner()
    found = read(spark, folder, "documents").select("doc_id", scanner.find(F.col("text")).alias("found"))
    base = [rule.kind for rule in secrets.BASE_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, base),
        F.sha2(listed(F.filter("found", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector id, among all vectors."""
    vectors = read(spark, folder, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def highest_embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest inner products of every fiftieth vector id, exactly, with numbers rounded down to 256ths."""
    finite = "embedding IS NOT NULL AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = read(spark, folder, "embeddings").where(finite).select("vec_id", whole.alias("embedding"))
    return impact.top_products(vectors, vectors.where("vec_id % 50 = 0"))


def segmented_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The three best segmentations of every document into vocabulary pieces."""
    return segmentation.segment_documents(read(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
