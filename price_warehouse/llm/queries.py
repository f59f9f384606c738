"""The operators applied to whole tables of a data folder, with their results in digests.

Each function takes a session and the folder that holds the tables as Parquet. Tokenizer
files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from price_warehouse.llm import alignment, bpe, licenses, near_texts, near_vectors, packing, quality, repeats, secrets, token_shards, url_filter, warc
from price_warehouse.llm.batches import with_mapped
from price_warehouse.plans.tables import new_location

#: Web addresses that are known to be fine or not: a host with its subdomains, and how the path begins.
ADDRESS_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
END_OF_DOCUMENT = 2
SEPARATOR = 0


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _joined(spans: str) -> str:
    return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts of the three base kinds, their digest and all spans."""
    base = {"assign": "n_assign", "access": "n_access", "hex": "n_hex"}
    found = secrets.scan(_table(spark, folder, "documents"))
    return found.select(
        "doc_id", *(F.expr(f"cast(size(filter(secrets, s -> s.kind = '{k}')) as long)").alias(c) for k, c in base.items()),
        F.sha2(F.expr(_joined(f"filter(secrets, s -> s.kind IN {tuple(base)})")), 256).alias("base_sha256"),
        F.expr(_joined("secrets")).alias("spans"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings, with the number of links of each vector."""
    return near_vectors.near_duplicates(_table(spark, folder, "embeddings"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of what they decode to."""
    return bpe.round_trip_digests(_table(spark, folder, "documents"), _tokenizer("byte_bpe_multi_50k.tiktoken"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token shards and read them back: place, length and checksum of each."""
    docs, path = _table(spark, folder, "documents"), new_location(spark, "llm/token_shards")
    shards = token_shards.write_shards(docs, path, _tokenizer("byte_bpe_50k.json"), END_OF_DOCUMENT)
    return token_shards.read_shards(spark, path, shards).select(
        F.expr("nullif(key, '')").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "start", "n_tokens",
        F.crc32("ids").alias("ids_crc32"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicate texts of each document, and the number of documents that it links with."""
    return near_texts.similar_groups(_table(spark, folder, "documents")).select("doc_id", "class_id", "n_links")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 1024 tokens, with a checksum for the ids of each."""
    packed = packing.pack(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), 1024, SEPARATOR)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of each document, and whether it is good enough to keep."""
    judged = quality.judge(_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "good")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read them back: size and digest of each payload."""
    pages, path = _table(spark, folder, "pages"), new_location(spark, "llm/warc")
    kind = pages.schema["page_id"].dataType
    warc.write_archives(pages, path, url="url")
    return warc.read_archives(spark, path).select(
        F.col("key").cast(kind).alias("page_id"), F.col("size").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        "record_type", F.col("refers_to").cast(kind).alias("refers_to"))


def judged_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the address of every page."""
    return url_filter.judge(_table(spark, folder, "pages"), ADDRESS_RULES)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document covered by strings of 200 bytes that occur elsewhere too, and a digest of the rest."""
    found = repeats.repeated_spans(_table(spark, folder, "documents").select("doc_id", "text"))
    found = with_mapped(found, "kept_sha256", "string", pa.string(), lambda t, s: sha256(repeats.remaining(t, s)).hexdigest(),
                        "text", "repeated")
    return found.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.expr("aggregate(repeated, 0L, (n, s) -> n + s.last - s.first)").alias("n_removed"),
        F.size("repeated").cast("long").alias("n_spans"), "kept_sha256")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers go together in each document, and how common its pairs of tokens are."""
    documents, index = alignment.align(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256))
    scored = alignment.with_scores(documents.withColumn("groups_sha256", digest).drop("groups"), index)
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of each document: where the common ones stand, the labels of all, and how much they restrict use."""
    common = "filter(places, p -> p.label IN ('cc-by', 'gpl', 'reserved'))"
    found = licenses.scan(_table(spark, folder, "documents")).withColumn("common", F.expr(common))
    return found.select(
        "doc_id", "n_words", F.size("common").cast("long").alias("n_base"), F.array_min("common.word").alias("first_word"),
        F.array_max("common.word").alias("last_word"), F.array_join(F.array_sort(F.array_distinct("common.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")
