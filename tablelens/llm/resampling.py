"""Drawing documents that look like a target: importance resampling on hashed words and word pairs.

In every task the distinct words of a block of texts, bounded by delimiters, form an Aho-Corasick
dictionary. Each carries its CRC-32 and its length. A scan of the texts emits these for every word in
order, and the CRC of a word pair is composed from those of its two words, so no feature is ever spelled
out. Buckets of the CRC are counted over the corpus and over the target; how much more frequent a bucket
is in the target becomes its gain, and the mean gain of a document its weight.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.staging import staged
from tablelens.operators.ordering import with_row_index
from tablelens.session import ship_package

BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7

#: characters of text that share a dictionary; a longer text has its own
BLOCK_CHARS = 2_000_000


@lru_cache(maxsize=4096)
def _shift_table(length: int):
    """How a CRC-32 changes when ``length`` bytes follow it: what to combine for each of its four bytes."""
    import numpy as np

    zeros = bytes(length)
    bits = np.array([crc32(zeros, 1 << i) ^ crc32(zeros) for i in range(32)], np.uint32)
    chosen = (np.arange(256)[:, None] >> np.arange(8)) & 1
    return np.stack([np.bitwise_xor.reduce(np.where(chosen, bits[8 * i:8 * i + 8], 0), axis=1) for i in range(4)]).astype(np.uint32)


def _letters() -> dict:
    """Characters to change: A-Z to a-z, and ASCII other than letters and digits to a space."""
    return {c: chr(c).lower() if chr(c).isalnum() else " " for c in range(128)}


def text_buckets(texts: list[str], buckets: int = BUCKETS) -> list:
    """For each text the buckets of its words, in order, and of its pairs of neighbouring words."""
    import ahocorasick
    import numpy as np

    letters = _letters()
    texts = [f" {text.translate(letters)} " for text in texts]
    known = sorted(set(" ".join(texts).split(" ")) - {""})
    if not known:
        return [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(texts)
    words = [w.encode("utf-8", "surrogatepass") for w in known]
    crc = np.array([crc32(w) for w in words], np.uint32)
    before = np.array([crc32(b" ", int(c)) for c in crc], np.uint32)  # of the word and a space after it
    lengths, length = np.unique([len(w) for w in words], return_inverse=True)
    tables = np.stack([_shift_table(int(n)) for n in lengths])
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for number, word in enumerate(known):
        automaton.add_word(f" {word} ", number)
    automaton.make_automaton()
    found = []
    for text in texts:
        at = np.fromiter((number for _, number in automaton.iter(text)), np.int64)
        left, right = before[at[:-1]], at[1:]
        pair = crc[right]
        for i in range(4):
            pair = pair ^ tables[length[right], i, (left >> np.uint32(8 * i)) & np.uint32(255)]
        found.append((crc[at] % buckets, pair % buckets))
    return found


def _blocks(batch) -> Iterator[tuple]:
    """(first row, texts) for runs of rows that share a dictionary; the texts are in the last column."""
    first, texts, size = 0, [], 0
    for i, value in enumerate(batch.column(batch.num_columns - 1)):
        texts.append(value.as_py() or "")
        size += len(texts[-1])
        if size >= BLOCK_CHARS or i == len(batch) - 1:
            yield first, texts
            first, texts, size = i + 1, [], 0


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """(bucket, n): how many words and word pairs of all texts fall in each bucket that occurs."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, texts in _blocks(batch):
                for words, pairs in text_buckets(texts, buckets):
                    total += np.bincount(np.r_[words, pairs], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["bucket", "n"])

    return docs.select(text).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, text: str = "text", target_text: str = "text",
                 buckets: int = BUCKETS) -> list[int]:
    """Per bucket 1000 times the logarithm of its share in the target over its share in ``docs``, rounded
    down. Only the counts of the ``buckets`` buckets come to the driver."""
    own = {r.bucket: r.n for r in bucket_counts(docs, text, buckets).collect()}
    aim = {r.bucket: r.n for r in bucket_counts(target, target_text, buckets).collect()}
    all_own, all_aim = sum(own.values()) + buckets, sum(aim.values()) + buckets
    return [math.floor(1000 * math.log(float(aim.get(b, 0) + 1) * float(all_own) / (float(own.get(b, 0) + 1) * float(all_aim))))
            for b in range(buckets)]


def importance_weights(docs: DataFrame, gains: list[int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, n_features, weight) per row of ``docs``: the mean gain of its words and word pairs,
    rounded down, or 0 without any."""
    ship_package(docs.sparkSession)

    def weigh(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        gain = np.array(gains, np.int64)
        for batch in batches:
            rows = []
            for _, texts in _blocks(batch):
                for words, pairs in text_buckets(texts, len(gains)):
                    n = len(words) + len(pairs)
                    rows.append((len(words), n, int(gain[words].sum() + gain[pairs].sum()) // n if n else 0))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([r[i] for r in rows], pa.int64()) for i in range(3))],
                                             names=["key", "n_words", "n_features", "weight"])

    narrow = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = narrow.schema["key"].dataType.simpleString()
    return (narrow.mapInArrow(weigh, f"key {kind}, n_words long, n_features long, weight long").withColumnRenamed("key", key))


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text",
             percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS, seed: int = SEED, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents that have ``min_words`` words, without replacement and the more
    likely the more they look like ``target``. Returns (key, n_features, weight, score, rank) per row.

    ``score`` is the weight plus noise that depends on key and seed alone; the highest scores are drawn
    and ranked from 1, ties by key. ``rank`` is null for all others. Words are runs of ASCII letters and
    digits and of characters outside ASCII. A null or empty text has weight 0 and is never drawn; a null
    key counts as empty text in the noise; repeated rows are drawn one by one; an empty target is allowed."""
    gains = bucket_gains(docs, target, text, target_text, buckets)
    drawn_by = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn_by.cast("double") + 0.5) / 4294967296.0)))
    scored = staged(importance_weights(docs, gains, key, text).withColumn("score", F.col("weight") + noise), "scores")
    able = scored.where(F.col("n_words") >= min_words)
    drawn = able.count() * percent // 100
    place = with_row_index(able, [F.desc("score"), F.asc(key)], "place")
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    others = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return place.withColumn("rank", rank).drop("place").unionByName(others).select(key, "n_features", "weight", "score", "rank")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn for their likeness to the benchmark texts, with all scores."""
    docs, target = (spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")) for name in ("documents", "benchmark"))
    return resample(docs, target)
