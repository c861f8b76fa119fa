"""Ready-made corpus jobs: ``job(spark, root)`` reads the tables below ``root``.

``root`` holds ``documents``, ``pages``, ``benchmark``, ``labels`` and ``embeddings`` as
``<name>.parquet``. Each job runs one operator over the whole table with its production settings
and derives compact columns (counts, checksums) from the operator's real output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.tables import read_table
from .tokens import default_tokenizer

#: Ids that end a document in token files and in packed sequences.
FILE_END_ID = 2
PACK_END_ID = 0
SEQUENCE_TOKENS = 2048

#: Documents scoring this or more count as good.
QUALITY_SCORE = 0.3


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents", ["doc_id", "text"])


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars."""
    from .templates import extract_main_text
    return extract_main_text(read_table(spark, root, "pages", ["page_id", "url", "html"]))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether it is kept."""
    from .quality import clean_lines
    return clean_lines(documents(spark, root)).drop("text")


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Drop lines found in ten documents or more; per document the line counts and the
    SHA-256 of the text that stays."""
    from .lines import dedup_lines
    kept = dedup_lines(documents(spark, root), min_docs=10, min_chars=1)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """doc_id and class_id of every document; near-duplicates share a class."""
    from .bagminhash import near_duplicates as classes
    return classes(documents(spark, root))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Passages of the benchmark found in documents, one row per document and item."""
    from .decontamination import find_passages
    return find_passages(documents(spark, root), read_table(spark, root, "benchmark"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to a token folder and read the folder back.

    Per document: doc_id, start (ids of all documents before it), n_tokens and ids_crc32."""
    from .ans import read_tokens, write_tokens
    path = scratch_path(spark, "tokens")
    write_tokens(documents(spark, root), path, default_tokenizer(), FILE_END_ID)
    return read_tokens(spark, path, with_ids=False)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens.

    Per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset."""
    from .packing import pack, token_pieces
    pieces = token_pieces(documents(spark, root), default_tokenizer(), SEQUENCE_TOKENS,
                          PACK_END_ID)
    return pack(pieces, SEQUENCE_TOKENS)


def repeated_substrings(spark: SparkSession, root: str) -> DataFrame:
    """Remove 100-byte strings that occur earlier; per document the byte and span counts and
    the SHA-256 of the bytes that stay."""
    from .substrings import remove_repeats
    kept = remove_repeats(documents(spark, root), 100)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probabilities of every document by word frequencies and by the class model.

    A fifth of the documents, chosen by a checksum of their id, is held out of training."""
    from .brown import score_texts
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1,
                          F.lit(False))
    scores = score_texts(documents(spark, root), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, the places that the fixed patterns
    found as a SHA-256, and all places as text."""
    from .personal_data import KINDS, find_personal_data
    found = find_personal_data(documents(spark, root))

    def places(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *[number(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(places("base"), 256).alias("base_sha256"), places("spans").alias("spans"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How the word use of each language's sources differs: lang, source, part, item, value
    and rank."""
    from .divergence import audit_sources
    return audit_sources(read_table(spark, root, "documents", ["text", "lang", "source"]))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The probability that each document is of good quality, and whether it is taken as such.

    Learned from ``labels``; a fifth of the documents, chosen by a checksum of their id, is held
    out of learning."""
    from .additive import score_quality

    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0,
                          F.lit(False))
    scores = score_quality(documents(spark, root),
                           read_table(spark, root, "labels", ["doc_id", "quality"]),
                           "quality", ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= QUALITY_SCORE).cast("int").alias("predicted"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The centroid that each embedding belongs to, its squared distance, the clusters' summed
    distances and the SHA-256 of the centroid's components."""
    from .centroids import cluster_vectors
    found = cluster_vectors(read_table(spark, root, "embeddings", ["vec_id", "embedding"]))
    centroid = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(centroid, 256).alias("centroid_sha256"))
