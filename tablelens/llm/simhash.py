"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in at most three bits.

A fingerprint is cut into two segments. Of three differing bits, one segment holds at most one, so
two close fingerprints agree in a segment with one bit deleted. Every distinct fingerprint is
indexed under its one-wildcard segment variants, an equality join proposes pairs and the full
distance verifies them. Components of the verified links are the groups of near-duplicates.

Exact copies share a fingerprint and are collapsed before the search. Where very many fingerprints
share one variant, comparing them pairwise would be quadratic; they are linked through the points
around them instead (see :func:`_dense_links`), which is just as exact and grows linearly.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.components import connected_components
from tablelens.llm.staging import staged
from tablelens.session import ship_package

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

#: variants shared by more fingerprints than this are searched through surrounding points
DENSE_VARIANT = 256

#: dropped keys up to which they are copied to every task (about 32 bytes each)
BROADCAST_KEYS = 2_000_000

#: shingles hashed at a time, which bounds the memory that one long text needs
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a text's word shingles, A-Z lower-cased; 0 without words."""
    import numpy as np
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), SEED)
                           for i in range(start, min(count, start + BLOCK))], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row (key, fp) per document; ``fp`` holds the fingerprint's bits as a signed long."""
    ship_package(docs.sparkSession)
    narrow = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def prints(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], names=["key", "fp"])

    kind = narrow.schema["key"].dataType.simpleString()
    return narrow.mapInArrow(prints, f"key {kind}, fp long")


def _variants(prints: DataFrame) -> DataFrame:
    """(variant, fp): each of the two 32-bit segments with each of its bits deleted in turn. A variant
    packs the segment's number, the deleted position and the other 31 bits into one long."""
    exploded = prints.select("fp", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("at"))
    return exploded.selectExpr(
        "fp", "at % 32 AS bit",
        "(CAST(at AS bigint) << 32) | (shiftrightunsigned(fp, 32 * (at DIV 32)) & 4294967295L & ~(1L << (at % 32))) AS variant")


def _dense_links(prints: DataFrame) -> DataFrame:
    """Links among fingerprints in a crowded part of the space.

    Two fingerprints within three bits have a point within one bit of the first and two of the
    second. So every fingerprint visits the 2,081 points within two bits of it, and where one stands
    within one bit of a point, all visitors of the point link to it. At most 2,081 fingerprints can
    meet in a point, whatever the size of the table."""
    masks = [sum(1 << b for b in bits) for n in range(3) for bits in combinations(range(64), n)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("point"))) <= 1
    points = (prints.select("fp", F.explode(F.lit(signed)).alias("mask"))
              .select("fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("point")))
    centres = points.where(near).groupBy("point").agg(F.min("fp").alias("centre"))
    # hinted because Spark takes the points for as small as the fingerprints and would broadcast them
    return (points.join(centres.hint("merge"), "point").where("fp <> centre")
            .select(F.col("centre").alias("a"), F.col("fp").alias("b")).distinct())


def close_pairs(prints: DataFrame, dense_variant: int = DENSE_VARIANT) -> DataFrame:
    """Links (a, b) between distinct fingerprints, enough to connect all within three bits. Outside
    crowded variants these are all such pairs."""
    variants = _variants(prints)
    crowded = staged(variants.groupBy("variant").count().where(F.col("count") > dense_variant).select("variant"),
                     "crowded-variants")
    some = not crowded.isEmpty()
    sparse = variants.join(crowded, "variant", "left_anti") if some else variants
    left, right = sparse.withColumnRenamed("fp", "a"), sparse.selectExpr("variant", "fp AS b")
    apart = F.col("a").bitwiseXOR(F.col("b"))
    # pairs that agree in a whole segment share all 32 variants of it and are reported for the first
    once = (F.col("bit") == 0) | F.expr("shiftrightunsigned(a ^ b, CAST(variant >> 32 AS int)) & 1 = 1")
    # Spark takes the variants for as small as the fingerprints they are made from, so it must be told not to broadcast them
    links = left.join(right.hint("merge"), "variant").where((F.col("a") < F.col("b")) & (F.bit_count(apart) <= MAX_DISTANCE) & once)
    links = links.select("a", "b")
    if some:
        members = variants.join(crowded, "variant", "left_semi").select("fp").distinct()
        links = links.unionByName(_dense_links(members))
    return links


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, dense_variant: int = DENSE_VARIANT) -> DataFrame:
    """Return (key, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest key reachable over links of at most three differing bits, the
    document itself included. Null and empty texts share fingerprint zero and so form one group, with
    whatever lies within three bits of zero. A null key gets the component of its fingerprint, which
    is null only when no member has a key. Repeated rows are returned as often as they occur."""
    prints = staged(fingerprints(docs, key, text, shingle_words), "fingerprints")
    distinct = staged(prints.groupBy("fp").agg(F.min("key").alias("first_key")), "distinct-fingerprints")
    groups = connected_components(close_pairs(distinct.select("fp"), dense_variant), "a", "b")
    labelled = distinct.join(groups, distinct["fp"] == groups["node"], "left").select(
        "fp", "first_key", F.coalesce("component", "fp").alias("label"))
    smallest = labelled.groupBy("label").agg(F.min("first_key").alias("component_id"))
    members = staged(labelled.join(smallest, "label").select("fp", "component_id"), "components")
    return prints.join(members, "fp").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the row with the smallest key stays.

    Rows that repeat a key count as copies of one document and leave one row. Rows without a key
    cannot be told apart; they stay only if no member of their group has a key, and then as one row."""
    own = F.col(key).eqNullSafe(F.col("component_id"))
    fates = staged(near_duplicates(docs, key, text).groupBy(F.col(key).alias("__key")).agg(
        F.max(own).alias("kept"), F.count("*").alias("rows")).where("not kept or rows > 1"), "dropped-keys")

    def rows_with(keys: DataFrame, how: str) -> DataFrame:
        # few keys go to every task, so that the texts need not be shuffled to meet them
        side = F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys
        return docs.join(side, docs[key].eqNullSafe(side["__key"]), how)

    single = rows_with(fates.select("__key"), "left_anti")
    repeated = fates.where("kept").select("__key")
    return single if repeated.isEmpty() else single.unionByName(rows_with(repeated, "left_semi").dropDuplicates([key]))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
