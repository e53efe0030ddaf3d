"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept. ``run`` writes
every stage's result as Parquet under the cluster's shared checkpoint
folder and reads it back for the next, so a lost executor repeats part of
one stage at most. ``STAGES`` lists the stages in order; each function
takes ``(spark, docs, folder)``, where ``folder`` holds the tables
``labels`` and ``benchmark``.

All but the last stage return the columns of ``docs``. Documents without
text pass every filter; rows that share a doc_id share its fate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcount.llm import line_spread, packing, phrase_index, shingle_join, toxic_segments
from snapcount.llm.common import small_side, stored
from snapcount.sources.tables import read_table

TOXIC_SCORE = 0.3


def without(docs: DataFrame, ids: DataFrame, label: str) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``ids``."""
    return docs.join(small_side(stored(ids.select("doc_id").distinct(), label)), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model learned from the labels finds toxic."""
    model = toxic_segments.learn(docs, read_table(spark, folder, "labels"))
    scored = toxic_segments.score_documents(docs, model)
    return without(docs, scored.where(F.col("score") >= TOXIC_SCORE), "toxic-docs")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that stand on many sites; documents made up of nothing else go."""
    cut = line_spread.remove_widespread_lines(docs)
    n_chars = F.when(F.col("n_lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cut.where((F.col("n_lines_removed") == 0) | (F.trim("text") != "")).withColumn("n_chars", n_chars).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = shingle_join.similarity_groups(docs)
    return without(docs, groups.where("doc_id <> component_id"), "near-copies")


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return without(docs, phrase_index.phrase_matches(docs, read_table(spark, folder, "benchmark")), "benchmark-docs")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
