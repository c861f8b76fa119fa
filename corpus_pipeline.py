"""The corpus pipeline: quality rules, line and near-duplicate removal, decontamination and
packing of ``documents``.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written as Parquet
and read again as the next stage's ``docs``. All stages but the last keep the columns of
``documents``; ``n_chars`` follows the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm import bagminhash, decontamination, lines, packing, quality
from fundscope.llm.jobs import PACK_END_ID, SEQUENCE_TOKENS
from fundscope.llm.tokens import default_tokenizer
from fundscope.session import scratch_path
from fundscope.sources.tables import read_table


def _set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with other names for all columns but id and text, so that an operator may add
    columns of any name."""
    return docs.select("doc_id", "text", *[F.col(f"`{c}`").alias(f"_own_{c}") for c in docs.columns
                                           if c not in ("doc_id", "text")])


def _as_documents(df: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like``, from a frame made by :func:`_set_aside`."""
    if "n_chars" in like.columns:
        df = df.withColumn("_own_n_chars", F.length("text").cast(like.schema["n_chars"].dataType))
    return df.select(*[c if c in ("doc_id", "text") else F.col(f"`_own_{c}`").alias(c)
                       for c in like.columns])


def _with_row(docs: DataFrame) -> DataFrame:
    """``docs``, as read from Parquet, with a number ``_row`` for each row: ids may be missing or
    repeated. It follows from the row's file and place, so every read gives the same."""
    files = docs.select(F.col("_metadata.file_path").alias("_file")).distinct().collect()
    numbers = docs.sparkSession.createDataFrame(
        [(name, k) for k, name in enumerate(sorted(r[0] for r in files))],
        "_file string, _number long")
    return (docs.select("*", F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.row_index").alias("_at"))
            .join(F.broadcast(numbers), "_file")
            .select(*docs.columns, (F.shiftleft("_number", 40) + F.col("_at")).alias("_row")))


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their failing lines."""
    return _as_documents(quality.clean_lines(_set_aside(docs)).where("kept"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten documents or more share.

    Each such line stays in the first document that has it. Of a text with many copies, one
    whole copy is left for the next stage that way."""
    return _as_documents(lines.dedup_lines(_set_aside(docs), keep_first=True), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each class of near-duplicates: the one with the least id. Rows without an id
    count as well, but come last in their class."""
    rows = _with_row(docs)
    classes = bagminhash.near_duplicates(rows, id_col="_row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = (classes.join(rows.select("_row", "doc_id"), "_row")
             .groupBy("class_id").agg(F.min(order).alias("first")).select("first._row"))
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    rows = _with_row(docs)
    found = decontamination.find_passages(rows, read_table(spark, sf_dir, "benchmark"),
                                          id_col="_row")
    return rows.join(found.select("_row").distinct(), "_row", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token pieces with their places in sequences of 2048 tokens."""
    pieces = packing.token_pieces(docs, default_tokenizer(), SEQUENCE_TOKENS, PACK_END_ID)
    return packing.pack(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is kept in the checkpoint folder."""
    path = scratch_path(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{k}")
        docs = spark.read.parquet(f"{path}/{k}")
    return docs
