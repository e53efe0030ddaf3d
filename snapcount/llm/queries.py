"""The corpus operators as jobs over the tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcount.llm import (
    cross_polytope,
    language_id,
    line_spread,
    packing,
    page_wrappers,
    phrase_index,
    shingle_join,
    toxic_segments,
    url_trust,
    virtual_slots,
)
from snapcount.llm.common import stored
from snapcount.session import fresh_dir
from snapcount.sources.tables import read_table

URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's url by rules, else by its host's place in the link graph."""
    return url_trust.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def remove_site_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return line_spread.remove_widespread_lines(docs).select("doc_id", "source", "text", "n_lines_removed")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words and items of the benchmark that each document repeats."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = phrase_index.contamination(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, by virtual slots."""
    docs = read_table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    records = stored(
        docs.select(
            "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
            virtual_slots.slot_of(F.col("doc_id")).alias("virtual_slot"),
        ),
        "slot-records",
    )
    path = fresh_dir(spark, "slot-map")
    virtual_slots.save_map(virtual_slots.balanced_map(virtual_slots.slot_loads(records), shards=8), path)
    placed = virtual_slots.assign(records, virtual_slots.load_map(spark, path), "doc_id")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def pack_training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces in training sequences of up to 1024 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return shingle_join.similarity_groups(read_table(spark, folder, "documents"))


def held_out():
    """Documents that models must not learn from, a quarter by checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    filters = language_id.learn_filters(docs.where(~held_out()))
    return language_id.identify(docs, filters).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    docs = read_table(spark, folder, "documents")
    model = toxic_segments.learn(docs, read_table(spark, folder, "labels").where(~held_out()))
    scored = toxic_segments.score_documents(docs, model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "n_segments"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, by cosine."""
    vectors = read_table(spark, folder, "embeddings")
    return cross_polytope.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page as plain text."""
    return page_wrappers.extract_main_text(read_table(spark, folder, "pages"))
