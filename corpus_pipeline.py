"""From raw documents to token ids for training, in five stages.

Each stage gets the documents that the one before it left, as a stored table,
and returns those it leaves, with the same columns; the last one returns tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import bpe, language, mixing, near_copies, secret_scan
from clickflow.llm.storing import stored
from clickflow.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with letters; those without a language get the likeliest of those that the labelled documents teach.

    If no document has a language, none is given.
    """
    trees = language.learn_languages(docs)
    if not trees.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rest = F.struct(*[c for c in docs.columns if c != "text"])
    found = language.identify_language(docs.select("text", rest.alias("doc")), trees, id_col="doc", keep_text=True)
    own = {"text": F.col("text"), "lang": F.coalesce("doc.lang", "lang_pred")}
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(*[own.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: four fifths of their five-word shingles in common.

    Rows that repeat an id and its text count once; different texts are different
    documents, even under one id. Of documents without an id only exact copies go.
    """
    rest = F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")])
    rows = docs.select("doc_id", "text", rest.alias("rest"), F.xxhash64("text").alias("digest")).dropDuplicates(["doc_id", "digest"])
    # Numbered by id, so that the earliest document of a group is the one that stays.
    rows = stored(rows.orderBy("doc_id", "digest").withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    named, nameless = rows.where("doc_id IS NOT NULL"), rows.where("doc_id IS NULL")
    groups = near_copies.near_copy_groups(named, shingle_words=5, percent=80, id_col="row")
    unlike = named.join(groups.where(~F.col("kept")).select("row"), "row", "left_anti")
    kept = unlike.unionByName(nameless.join(named.select("digest"), "digest", "left_anti"))
    return kept.select(*[(F.col(c) if c in ("doc_id", "text") else F.col("rest")[c]).alias(c) for c in docs.columns])


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with passwords, keys and tokens blotted out."""
    model = secret_scan.train(secret_scan.labelled_strings(docs))
    clean = secret_scan.redact(docs, model)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents in mixed order, those of small sources up to one and a half times."""
    rest = F.struct(*[c for c in docs.columns if c != "text"])
    mixed = mixing.mix_sources(docs.select("text", "doc_id", "source", rest.alias("rest")), max_passes=1.5).orderBy("mix_order")
    return mixed.select(*[(F.col(c) if c == "text" else F.col("rest")[c]).alias(c) for c in docs.columns])


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    coded = bpe.encode_documents(docs.select("text", F.struct("doc_id", "source", "lang").alias("doc")), id_col="doc", decode=True)
    return coded.select("doc.*", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.col("decoded").alias("text"))


STAGES = [
    ("known_language", known_language),
    ("without_near_copies", without_near_copies),
    ("without_secrets", without_secrets),
    ("mixed_sources", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
