"""Benchmark decontamination with spaced seeds.

A spaced seed is a fixed mask over neighbouring words: some positions count, the others may hold
anything. Hashing the counted words finds passages that agree but for a substituted word under an
ignored position. The hashes of all benchmark windows are joined with the hashes of all document
windows; each hit is then verified by comparing benchmark and document word by word around it,
with substitutions allowed. Everything runs as built-in column expressions, and document windows
meet the benchmark inside the scan's own tasks, so texts are not shuffled.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.staging import staged

#: word offsets that count, five in each mask
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 4, 6), (0, 2, 3, 6, 7))

#: masks for items under ``SHORT_ITEM`` words: wherever their words are changed, one of these still fits
SHORT_MASKS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))
SHORT_ITEM = 12

#: words compared around a hit (shorter items are compared whole), and the share that must agree
WINDOW_WORDS = 20
MIN_SIMILARITY = 0.8

#: benchmark windows up to which the hash table is copied to every task (about 250 bytes each)
BROADCAST_WINDOWS = 400_000


def _words(text: Column) -> Column:
    """32-bit hashes of a text's lower-cased words (runs of letters and digits)."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(parts, lambda w: w != ""), lambda w: F.hash(w))


def _seeds(table: DataFrame, words: str, masks: tuple = MASKS) -> DataFrame:
    """A row for every window and mask of the array column ``words``: adds ``at``, the window's first
    word, and ``seed``, the hash of the counted words."""
    def seed(mask):
        counted = [F.get(F.col(words), F.col("at") + offset) for offset in mask]
        number = (MASKS + SHORT_MASKS).index(mask)
        return F.when(F.col("at") + mask[-1] < F.size(words), F.xxhash64(F.lit(number), *counted))

    last = F.size(words) - min(m[-1] for m in masks) - 1
    windows = table.select("*", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("at"))
    return (windows.select("*", F.explode(F.array(*[seed(m) for m in masks])).alias("seed"))
            .where("seed is not null"))


def _part(words: str, first: Column, size: int) -> Column:
    """``size`` words from position ``first``, which may be negative; null beyond either end."""
    start = F.greatest(first, F.lit(0))
    inside = F.slice(words, start + 1, F.greatest(size - (start - first), F.lit(0)))
    return F.concat(F.array_repeat(F.lit(None).cast("int"), (start - first).cast("int")), inside)


def _agreement(item: str, doc: str, length: Column) -> Column:
    """The largest share of equal words in any ``length`` neighbouring words of two texts laid side by
    side; null where they do not overlap that far."""
    same = F.filter(F.zip_with(item, doc, lambda a, b: (a == b).cast("int")), lambda x: x.isNotNull())
    return F.get(F.transform(F.array(same), lambda s: F.array_max(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(s) - length + 1, F.lit(1))),
        lambda start: F.when(F.size(s) >= length, F.aggregate(F.slice(s, start, length), F.lit(0), lambda n, x: n + x))
    ))), 0) / length


def contaminated_pairs(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       item: str = "item_id", item_text: str = "text", window_words: int = WINDOW_WORDS,
                       min_similarity: float = MIN_SIMILARITY,
                       broadcast_windows: int = BROADCAST_WINDOWS) -> DataFrame:
    """One row (key, item, similarity, first_word) for each document that repeats a benchmark item.

    A document repeats an item when, somewhere, ``window_words`` consecutive words of the item (all of
    a shorter item) agree in at least ``min_similarity`` of their positions. ``first_word`` is the
    word position in the document near which the first such stretch begins. Items under five words are too short to tell
    and never match, nor do null and empty texts. Null keys and item ids are kept as such: documents
    without a key count as one document."""
    # hits are compared in blocks of an item, each with a window's width before and after it
    width = 3 * window_words
    items = benchmark.select(F.col(item).alias("item"), _words(F.col(item_text)).alias("iw")).where(F.size("iw") >= 5)
    short = F.size("iw") < SHORT_ITEM
    block = F.floor(F.col("at") / window_words).cast("int") * window_words - window_words
    item_seeds = _seeds(items.where(~short), "iw").unionByName(_seeds(items.where(short), "iw", SHORT_MASKS))
    seeds = staged(item_seeds.select(
        "seed", "item", block.alias("block"), (F.col("at") - block).alias("in_block"), _part("iw", block, width).alias("item_part"),
        F.least(F.size("iw"), F.lit(window_words)).alias("length")).distinct(), "benchmark-seeds")
    # documents are hashed under the masks that some item uses
    masks = MASKS if items.where(short).isEmpty() else MASKS + SHORT_MASKS
    windows = _seeds(docs.select(F.col(key).alias("key"), _words(F.col(text)).alias("dw")), "dw", masks)
    # a table of known small size goes to every task; a larger one meets the windows in a shuffle
    table = F.broadcast(seeds) if seeds.count() <= broadcast_windows else seeds
    first = F.col("at") - F.col("in_block")
    hits = windows.join(table, "seed").select("key", "item", "item_part", "length", first.alias("first"),
                                              _part("dw", first, width).alias("doc_part"))
    # Neighbouring hits name the same stretch, which is compared once. The few hits are stored first:
    # else the comparison moves into the join and slows every window down.
    verified = staged(hits.distinct(), "benchmark-hits").select(
        "key", "item", F.greatest("first", F.lit(0)).alias("at"),
        _agreement("item_part", "doc_part", F.col("length")).alias("similarity"))
    return (verified.where(F.col("similarity") >= min_similarity).groupBy("key", "item")
            .agg(F.max("similarity").alias("similarity"), F.min("at").cast("long").alias("first_word"))
            .select(F.col("key").alias(key), F.col("item").alias(item), "similarity", "first_word"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose document repeats no benchmark item, all columns unchanged."""
    found = staged(contaminated_pairs(docs, benchmark, key, text).select(F.col(key).alias("__leak")).distinct(),
                   "contaminated")
    return docs.join(found, docs[key].eqNullSafe(found["__leak"]), "left_anti")


def document_benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that repeats a benchmark item, with the item and how closely it agrees."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return contaminated_pairs(docs, spark.read.parquet(os.path.join(data_dir, "benchmark.parquet")))
