"""Benchmark decontamination with a positional inverted index.

The corpus is indexed by word: postings ``(word, doc_id, pos)``. A phrase
occurs where the postings of its words, each shifted by the word's offset
in the phrase, meet. The rarest words of every window lead, so only their
postings are stored, and frequent words are looked at only where the rare
ones have met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapcount.llm.common import ascii_lower, small_side, stored

# Everything between words: ASCII other than letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def pieces(text: Column) -> Column:
    """The words of a text as written; the first and last piece may be empty."""
    return F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS)


def word_count(text: Column) -> Column:
    """Number of words, without the empty pieces at either end."""
    words = pieces(text)
    last = (F.size(words) > 1) & (F.element_at(words, -1) == "")
    return (F.size(words) - (F.element_at(words, 1) == "").cast("int") - last.cast("int")).cast("long")


def phrases(items: DataFrame) -> DataFrame:
    """``item, item_id, words`` of the distinct items that have words (lower-cased A-Z)."""
    words = F.filter(pieces(ascii_lower(F.col("text"))), lambda w: w != "")
    return (
        items.select("item_id", words.alias("words")).where(F.size("words") > 0).distinct()
        .select(F.xxhash64("item_id", "words").alias("item"), "item_id", "words")
    )


def word_frequencies(docs: DataFrame, words: DataFrame) -> DataFrame:
    """How often each of ``words`` (column ``word``) occurs in the whole corpus."""
    return (
        docs.select(F.explode(pieces(F.col("text"))).alias("word")).select(F.lower("word").alias("word"))
        .join(small_side(words), "word", "left_semi")
        .groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    )


def postings(docs: DataFrame, words: DataFrame) -> DataFrame:
    """The positional index ``word, doc_id, pos`` for the given words."""
    return (
        docs.select("doc_id", F.posexplode(pieces(F.col("text"))).alias("pos", "word"))
        .select(F.lower("word").alias("word"), "doc_id", "pos")
        .join(small_side(words), "word", "left_semi")
    )


def leading_words(items: DataFrame, frequencies: DataFrame, window: int, lead: int = 2) -> DataFrame:
    """The ``lead`` rarest places of every window: ``item, word, offset``."""
    places = (
        items.select("item", F.size("words").alias("size"), F.posexplode("words").alias("offset", "word"))
        .withColumn("word", F.lower("word"))
        .join(frequencies, "word", "left")
        .select("item", "size", "offset", "word", F.coalesce("n", F.lit(0)).alias("n"))
    )
    first = F.greatest(F.col("offset") - window + 1, F.lit(0))
    last = F.greatest(F.least("offset", F.col("size") - window), F.lit(0))
    rarest = Window.partitionBy("item", "start").orderBy("n", "offset")
    return (
        places.withColumn("start", F.explode(F.sequence(first, last)))
        .withColumn("rank", F.row_number().over(rarest))
        .where(F.col("rank") <= lead)
        .select("item", "word", "offset")
        .distinct()
    )


def alignments(index: DataFrame, leads: DataFrame, items: DataFrame, lead: int = 2) -> DataFrame:
    """Places where ``lead`` leading words of an item meet: ``doc_id, item, start``.

    ``start`` is where the item's first word would stand in the document.
    """
    sizes = items.select("item", F.least(F.size("words"), F.lit(lead)).alias("need"))
    return (
        index.join(small_side(leads), "word")
        .groupBy("doc_id", "item", (F.col("pos") - F.col("offset")).alias("start"))
        .agg(F.count_distinct("offset").alias("met"))
        .join(small_side(sizes), "item")
        .where("met >= need")
        .select("doc_id", "item", "start")
    )


def phrase_matches(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Every exact occurrence of a window of an item: ``doc_id, item_id, places``.

    A window is ``window`` consecutive words of the item; a shorter item is
    one window. ``places`` are the positions in ``pieces(text)`` of the
    document's words inside occurrences. ``docs`` has ``doc_id, text`` and
    ``items`` has ``item_id, text``; null and wordless texts match nothing.
    """
    items = stored(phrases(items), "phrases")
    every = stored(items.select(F.explode("words").alias("word")).select(F.lower("word").alias("word")).distinct(), "item-words")
    leads = stored(leading_words(items, word_frequencies(docs, every), window), "leading-words")
    index = stored(postings(docs, stored(leads.select("word").distinct(), "index-words")), "postings")
    found = stored(alignments(index, leads, items), "alignments")

    # The two leading words met; now every word of the window must stand in its place.
    near = small_side(stored(found.select("doc_id").distinct(), "aligned-docs"))
    texts = docs.select("doc_id", "text").join(near, "doc_id", "left_semi").select("doc_id", pieces(F.col("text")).alias("pieces"))
    size = F.size("words")
    width = F.least(size, F.lit(window))
    same = F.transform(
        "words", lambda w, i: F.coalesce(ascii_lower(F.get("pieces", F.col("start") + i)) == w, F.lit(False))
    )
    starts = F.filter(F.sequence(F.lit(0), size - width), lambda s: F.forall(F.slice("same", s + 1, width), lambda x: x))
    places = F.array_distinct(
        F.flatten(F.transform("starts", lambda s: F.sequence(F.col("start") + s, F.col("start") + s + width - 1)))
    )
    return (
        found.join(small_side(items), "item").join(texts, "doc_id")
        .withColumn("same", same)
        .withColumn("starts", starts)
        .where(F.size("starts") > 0)
        .select("doc_id", "item_id", places.alias("places"))
    )


def proximity_matches(docs: DataFrame, items: DataFrame, span: int = 20, terms: int = 4) -> DataFrame:
    """Documents where an item's rarest words stand close together: ``doc_id, item_id``.

    All of the item's ``terms`` rarest distinct words (all words, if it has
    fewer) occur, in any order, within ``span`` words. Finds reworded
    copies that share no whole window.
    """
    items = stored(phrases(items), "phrases")
    words = items.select("item", F.explode(F.array_distinct(F.transform("words", F.lower))).alias("word"))
    every = stored(words.select("word").distinct(), "item-words")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.coalesce("n", F.lit(0)), "word"))
    rare = words.join(word_frequencies(docs, every), "word", "left").withColumn("rank", rank).where(F.col("rank") <= terms)
    rare = stored(rare.select("item", "word", F.count(F.lit(1)).over(Window.partitionBy("item")).alias("need")), "rare-words")
    index = stored(postings(docs, stored(rare.select("word").distinct(), "index-words")), "postings")
    close = Window.partitionBy("doc_id", "item").orderBy("pos").rangeBetween(1 - span, 0)
    return (
        index.join(small_side(rare), "word")
        .withColumn("met", F.size(F.collect_set("word").over(close)))
        .where("met = need")
        .select("doc_id", "item").distinct()
        .join(small_side(items.select("item", "item_id")), "item")
        .select("doc_id", "item_id").distinct()
    )


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per document, how many words lie in benchmark passages and which items they come from.

    Returns ``doc_id, n_words, n_hit, item_ids`` (sorted as strings) for
    every row of ``docs``; without matches ``n_hit`` is 0 and ``item_ids``
    is empty.
    """
    hits = stored(
        phrase_matches(docs, items, window)
        .groupBy("doc_id")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).cast("long").alias("n_hit"),
            F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"),
        ),
        "phrase-hits",
    )
    return (
        docs.select("doc_id", word_count(F.col("text")).alias("n_words"))
        .join(small_side(hits), "doc_id", "left")
        .select(
            "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )
    )
