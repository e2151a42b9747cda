"""One query per corpus operator over Parquet tables in a folder.

Each function takes ``(spark, folder)``, applies its operator with production
parameters to the whole table and returns the whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.binary_search import binary_codes, nearest_codes
from storeledger.llm.centroid_clusters import centroid_clusters, with_inertia
from storeledger.llm.decontamination import benchmark_hits
from storeledger.llm.html_text import extract_main_text
from storeledger.llm.line_dedup import without_similar_lines
from storeledger.llm.near_duplicates import near_duplicate_components
from storeledger.llm.quality import fit_quality_model, quality_scorer
from storeledger.llm.repeated_passages import without_repeated_passages
from storeledger.llm.sentencepiece_codec import decoder, encoder, read_vocabulary
from storeledger.llm.sharding import assign_shards
from storeledger.llm.storage import new_path, stored
from storeledger.llm.token_counts import piece_scores, token_counter
from storeledger.llm.warc import read_archives, write_archives
from storeledger.sources.tables import read_table

VOCABULARY = "piece_bpe_32k.model"


def vocabulary_file() -> str:
    """The SentencePiece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat 10 consecutive words of a benchmark item.

    ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``; the digest
    is that of the sorted item ids joined by commas, of the empty string if none.
    """
    hits = benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), size=10)
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words that recur anywhere.

    ``doc_id, n_words, n_removed, kept_sha256``.
    """
    kept = without_repeated_passages(read_table(spark, folder, "documents"), size=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page: ``page_id, url, text, n_chars``."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", extract_main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("bigint"))


def deduplicated_web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all web pages, equal payloads of 100 bytes or more once, and read the archives back.

    ``page_id, payload_bytes, payload_digest, record_type, refers_to, url``.
    """
    path = new_path(spark, "web-archive")
    pages = read_table(spark, folder, "pages")
    write_archives(pages, path, min_bytes=100)
    id_type = pages.schema["page_id"].dataType
    return read_archives(spark, path, with_payload=False).select(
        F.col("record_id").cast(id_type).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"),
        "url",
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 90 % of their distinct 3-word shingles.

    ``doc_id, n_shingles, component_id``.
    """
    return near_duplicate_components(read_table(spark, folder, "documents"), size=3, percent=90)


def varied_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as piece ids with a tenth of the merges dropped, decoded again to check them.

    ``doc_id, token_ids, n_tokens, restored``; ``restored`` tells whether the
    decoded ids equal the text, taking a null text as empty.
    """
    vocabulary = read_vocabulary(vocabulary_file())
    encoded = read_table(spark, folder, "documents").select("doc_id", "text", encoder(spark, vocabulary, dropout=0.1, seed=1)("text").alias("token_ids"))
    decoded = encoded.withColumn("decoded", decoder(spark, vocabulary)("token_ids"))
    return decoded.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document under a unigram model: ``doc_id, n_tokens``."""
    count = token_counter(spark, piece_scores(vocabulary_file()))
    return read_table(spark, folder, "documents").select("doc_id", count("text").alias("n_tokens"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels.

    ``doc_id, held_out, score, predicted``. Documents whose crc32 of the id as
    text leaves 1 when divided by 3 are held out from learning.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, folder, "labels").where(~held_out)
    score = quality_scorer(documents, fit_quality_model(documents, labels))
    scored = documents.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest embeddings of every fiftieth one, by the Hamming distance of their codes.

    ``query, id, distance, rank``. Embeddings of another length than most have
    no code and take no part; of equally frequent lengths the greatest counts.
    """
    embeddings = read_table(spark, folder, "embeddings")
    lengths = embeddings.groupBy(F.size("embedding").alias("length")).count().where("length > 0")
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    dimensions = usual["length"] if usual else 0
    codes = stored(embeddings.select(F.col("vec_id").alias("id"), binary_codes(dimensions)("embedding").alias("code")), "embedding-codes")
    return nearest_codes(codes, codes.where("id % 50 = 0"), k=10)


def fuzzy_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with one line left of all similar ones: ``doc_id, n_lines, n_removed, text``."""
    return without_similar_lines(read_table(spark, folder, "documents"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 40 shards of equal row counts, give or take one.

    ``doc_id, size, text_crc32, law, shard, slot, grown_shard``. ``size`` is the
    bytes of the text and 16 more; ``law`` names what is kept equal, here
    ``rows``; another shard would move most rows, so ``grown_shard`` is null.
    """
    text = F.coalesce("text", F.lit(""))
    facts = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    dealt = assign_shards(facts, ["doc_id", "text_crc32", "size"], shards=40, seed=1)
    law, grown = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return dealt.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding of 64 components in one of 16 clusters, after three rounds.

    ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``.
    """
    assignment, centroids = centroid_clusters(read_table(spark, folder, "embeddings"), clusters=16, rounds=3, dimensions=64, scale=64, seed=1)
    return with_inertia(stored(assignment, "clusters"), centroids)
