"""The operators of this package applied to stored tables.

Every job takes the session and the folder with the tables, reads the whole
table and returns a DataFrame. Ids and other columns come from ``documents``
(``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``) unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import (
    alignment,
    bpe,
    language,
    mixing,
    near_copies,
    neighbours,
    quality,
    secret_scan,
    sharding,
    simhash,
    substrings,
    token_counts,
)
from clickflow.sources.tables import read_table


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    coded = bpe.encode_documents(read_table(spark, folder, "documents"), decode=True)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of equal row counts, each with the corpus's mixture of sources."""
    placed = sharding.mixture_shards(read_table(spark, folder, "documents"), 8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document, its host's failures included."""
    return quality.judge(read_table(spark, folder, "documents"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    docs = read_table(spark, folder, "documents")
    model = secret_scan.train(secret_scan.labelled_strings(docs))
    found = secret_scan.find_secrets(docs, model)
    kinds = [k for k in secret_scan.KINDS if k != "model"]
    by_rule = F.filter("secrets", lambda s: s["kind"] != "model")
    return found.select(
        "doc_id",
        *[_count(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(_listed(by_rule).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    trees = language.learn_languages(docs.where(fold != 0))
    held_out = docs.select("doc_id", "text", F.coalesce(fold == 0, F.lit(False)).alias("held_out"))
    found = language.identify_language(held_out.withColumn("doc_id", F.struct("doc_id", "held_out")), trees)
    return found.select("doc_id.doc_id", "doc_id.held_out", "lang_pred", "score")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_copies.near_copy_groups(read_table(spark, folder, "documents"), shingle_words=3, percent=85)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that are left without passages of earlier documents."""
    cleaned = substrings.remove_repeats(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with small sources repeated up to twice: each document's passes and places in the sequence."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"), max_passes=2.0)
    return mixed.select("doc_id", "source", "mix_pass", "mix_order")


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, each document encoded as a whole."""
    return token_counts.section_tokens(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector of ``embeddings``."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match up in every document, with a digest of their groups."""
    found = alignment.align_tokenizers(read_table(spark, folder, "documents"), digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of every document, in hexadecimal digits, and its group of documents within four bits."""
    found = simhash.similar_documents(read_table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
