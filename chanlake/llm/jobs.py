"""The operators applied to the tables of a data folder.

Each job takes a session and a folder that holds ``documents.parquet`` (doc_id,
text, lang, source, n_chars) and, where it says so, other tables. Vocabulary
files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm import (
    bpe_automaton,
    byte_codec,
    byte_pairs,
    chat_format,
    exact_dedup,
    language_id,
    lm_scoring,
    ngram_join,
    order_minhash,
    packing,
    token_counts,
    toxicity,
)
from chanlake.sources.tables import table_path
from chanlake.sources.workspace import materialize

SEQUENCE_TOKENS = 2048
SEPARATOR = 0


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


def _fold(parts: int) -> Column:
    """A document's part of a fixed split, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, by a model that has not seen a third of them."""
    documents = read(spark, folder, "documents")
    model = language_id.fit_language_model(documents.filter(_fold(3) != 1))
    found = documents.select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), model.predict(F.col("text")).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.rejected")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's word-level BPE ids and of the text decoded from them."""
    coded = bpe_automaton.encode_and_decode(F.col("text"), bpe_automaton.read_definition(tokenizer_dir()))
    return read(spark, folder, "documents").select("doc_id", coded.alias("c")).select(
        "doc_id",
        F.size("c.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("c.ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("c.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def byte_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the bytes decoded from them."""
    coded = byte_codec.encode_and_decode(F.col("text"), byte_pairs.read_ranks(tokenizer_dir()))
    return read(spark, folder, "documents").select("doc_id", coded.alias("c")).select(
        "doc_id",
        F.floor(F.octet_length("c.ids") / 4).alias("n_tokens"),
        F.sha2("c.ids", 256).alias("ids_sha256"),
        F.sha2("c.decoded", 256).alias("decoded_sha256"),
    )


def context_limits(spark: SparkSession, folder: str) -> DataFrame:
    """How many documents and tokens each context limit keeps."""
    counts = byte_pairs.token_count(F.col("text"), byte_pairs.read_ranks(tokenizer_dir()))
    histogram = token_counts.length_histogram(read(spark, folder, "documents"), counts)
    return token_counts.context_limits(materialize(spark, histogram, "lengths"))  # written once, read twice


def pack_documents(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Documents (doc_id, text) as pieces of training sequences of 2048 tokens."""
    pieces = packing.token_pieces(F.col("text"), byte_pairs.read_ranks(tokenizer_dir()), SEQUENCE_TOKENS, SEPARATOR)
    rows = documents.select("doc_id", F.posexplode(pieces).alias("piece", "p")).select(
        "doc_id", "piece", "p.start", "p.length", F.crc32("p.ids").alias("ids_crc32")
    )
    return packing.pack(spark, rows, SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(spark, read(spark, folder, "documents"))


def text_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one stays of all with its text."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    kept = exact_dedup.distinct_texts(documents).select("text_sha256", F.col("id").alias("keep_id"), F.col("copies").alias("group_size"))
    rows = documents.select("doc_id", exact_dedup.text_digest(F.col("text")).alias("text_sha256"))
    return rows.join(kept, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.85 of their four-word shingles."""
    return ngram_join.near_duplicate_groups(spark, read(spark, folder, "documents"), words=4, percent=85)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How well each document reads to a network trained on all of them."""
    documents = read(spark, folder, "documents")
    scores = documents.select("doc_id", lm_scoring.fit(documents).score(F.col("text")).alias("s")).select("doc_id", "s.*")
    return scores.withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, by a model fitted to four fifths of the ``labels``."""
    documents = read(spark, folder, "documents")
    model = toxicity.fit_toxicity_model(documents, read(spark, folder, "labels").filter(_fold(5) != 0))
    held_out = F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out")
    scored = documents.select("doc_id", held_out, model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of each conversation, read back from its formatted text and loss mask."""
    return chat_format.digests(chat_format.format_conversations(turns))


def fingerprint_edits(pairs: DataFrame) -> DataFrame:
    """Fingerprints of texts (doc_id, text, edited, next) and their likeness to an edited and to another text."""
    text, edited, other = (order_minhash.fingerprints(F.col(c)) for c in ("text", "edited", "next"))
    signed = pairs.select(
        "doc_id",
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        text.alias("fingerprint"),
        edited.alias("edited_fingerprint"),
        other.alias("next_fingerprint"),
    )
    near = lambda c: order_minhash.likeness(F.col("fingerprint"), F.col(c))
    return signed.withColumns({"near_edited": near("edited_fingerprint"), "near_next": near("next_fingerprint")}).drop("next_fingerprint")
