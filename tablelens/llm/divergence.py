"""How far the sources of a corpus differ in the words they use, language by language.

The work forms a cube of source block x source block x term block. Each cell is a task of bounded size: it
gets the term frequencies of its two source blocks for its terms, replicated to all cells that need them,
and computes the partial divergence of every pair of its sources. Sums along the term axis complete them.
All arithmetic is in whole numbers, so the result does not depend on how the cube is cut.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.llm.staging import staged
from tablelens.session import ship_package

#: documents of a language that must hold a term for it to be compared
MIN_DOCUMENTS = 30

#: added to every count, and the whole that shares are parts of
SMOOTHING = 5
WHOLE = 1_000_000_000

#: terms listed for each source
TOP_TERMS = 50

#: sources along each side of a cell, and terms it holds on average
BLOCK_SOURCES = 64
BLOCK_TERMS = 8192

#: distinct terms that a task counts before it hands them on
HELD_TERMS = 200_000


def _separators() -> bytes:
    """A byte table that lower-cases A-Z and turns every other ASCII character but a-z into a space."""
    return bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()


def term_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """(lang, source, term, n, documents) with the occurrences of every term and the documents that hold it."""
    ship_package(docs.sparkSession)
    narrow = docs.select(F.coalesce(lang, F.lit("")).alias("lang"), F.coalesce(source, F.lit("")).alias("source"),
                         F.col(text).cast("binary").alias("text"))

    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        letters = _separators()
        groups: dict = {}
        held = 0

        def flush() -> Iterator:
            for (lang, source), (n, documents) in groups.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()),
                     pa.array(list(n), pa.binary()).view(pa.string()), pa.array(n.values(), pa.int64()),
                     pa.array([documents[term] for term in n], pa.int64())], names=["lang", "source", "term", "n", "documents"])
            groups.clear()

        for batch in batches:
            for lang, source, value in zip(*(batch.column(i) for i in range(3))):
                terms = Counter((value.as_py() or b"").translate(letters).split())
                n, documents = groups.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
                held -= len(n)
                n.update(terms)
                held += len(n)
                documents.update(terms.keys())
                if held >= HELD_TERMS:
                    yield from flush()
                    held = 0
        yield from flush()

    rows = narrow.mapInArrow(count, "lang string, source string, term string, n long, documents long")
    return rows.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, exact for counts of any size."""
    parts = ((n + SMOOTHING).cast("decimal(20,0)") * F.lit(WHOLE)).cast("decimal(38,0)")
    whole = (total + SMOOTHING * terms).cast("decimal(20,0)")
    return F.lit(1).cast("long") + F.call_function("div", parts, whole)


def _cells(shares: DataFrame, groups: DataFrame, block_sources: int, block_terms: int) -> DataFrame:
    """(lang, a, b, value) for every two sources a < b of a language: how far their shares lie apart, summed
    over the terms that one of them has, less what those terms would add if neither had them.

    ``shares`` has (lang, number, term, share) where a term occurs; ``groups`` lists every source as (lang,
    number, kept_terms, absent), with the number of compared terms and the share of a term it lacks."""
    sizes = groups.groupBy("lang").agg(
        F.floor(F.max("number") / block_sources).cast("int").alias("last_block"),
        F.greatest(F.ceil(F.max("kept_terms") / block_terms), F.lit(1)).cast("int").alias("term_blocks"))
    known = groups.select("lang", "number", "absent").join(sizes, "lang")
    # every source is listed in all term blocks, also where it has no terms
    listed = known.select("*", F.lit(False).alias("occurs"), F.lit(0).cast("long").alias("term"), F.col("absent").alias("share"),
                          F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)).alias("k"))
    hashed = shares.select("lang", "number", F.lit(True).alias("occurs"), F.xxhash64("term").alias("term"), "share")
    placed = known.join(hashed, ["lang", "number"]).withColumn("k", F.pmod("term", "term_blocks").cast("int"))
    # a slice goes to every cell in the row and the column of the cube that its source block names
    own = F.floor(F.col("number") / block_sources).cast("int")
    spread = placed.unionByName(listed).select(
        "lang", "number", "occurs", "term", "share", "absent", "k", own.alias("own"), F.explode(F.sequence(F.lit(0), "last_block")).alias("other"))
    cells = spread.select("lang", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "k", "number", "occurs",
                          "term", "share", "absent")

    def compare(cell):
        import numpy as np
        import pandas as pd

        has_term = cell["occurs"].to_numpy()
        numbers, first, row = np.unique(cell["number"].to_numpy(), return_index=True, return_inverse=True)
        terms, column = np.unique(cell["term"].to_numpy()[has_term], return_inverse=True)
        absent = cell["absent"].to_numpy()[first]
        shares = np.repeat(absent[:, None], len(terms), axis=1)
        shares[row[has_term], column] = cell["share"].to_numpy()[has_term]
        side, i, j = numbers // block_sources, cell["i"].iat[0], cell["j"].iat[0]
        found = [np.zeros((3, 0), np.int64)]
        for x in np.flatnonzero(side == i):
            others = np.flatnonzero((side == j) & (numbers > numbers[x]))
            apart = np.abs(shares[others] - shares[x]).sum(axis=1) - len(terms) * np.abs(absent[others] - absent[x])
            found.append(np.stack([np.full(len(others), numbers[x]), numbers[others], apart]))
        a, b, value = np.concatenate(found, axis=1)
        return pd.DataFrame({"lang": cell["lang"].iat[0], "a": a, "b": b, "value": value})

    partial = cells.groupBy("lang", "i", "j", "k").applyInPandas(compare, "lang string, a int, b int, value long")
    return partial.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS, block_sources: int = BLOCK_SOURCES,
                      block_terms: int = BLOCK_TERMS) -> DataFrame:
    """Compare the sources of each language: (lang, source, part, item, value, rank).

    Rows of part ``pair`` give the distance of ``source`` to every other source of its language, summed
    over the terms that at least ``min_documents`` documents of the language hold. Rows of part ``term``
    give the terms that are most over-represented in the source against its language, ``top_terms`` at
    most. Terms are runs of letters, A-Z lower-cased; characters outside ASCII count as letters. Shares
    are smoothed and in billionths. Ties go by the item's bytes.

    Null texts, languages and sources count as empty text. A source without any term is compared like all
    others, a language without compared terms gives distances of 0, and no documents give an empty table.
    Repeated rows count each time."""
    counts = staged(term_counts(docs, text, lang, source), "term-counts")
    kept = staged(counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
                  .where(F.col("documents") >= min_documents).select("lang", "term", "lang_n"), "kept-terms")
    used = staged(counts.select("lang", "source", "term", "n").join(kept, ["lang", "term"]), "used-terms")
    languages = kept.groupBy("lang").agg(F.count("*").alias("kept_terms"), F.sum("lang_n").alias("lang_total"))
    names = docs.select(F.coalesce(lang, F.lit("")).alias("lang"), F.coalesce(source, F.lit("")).alias("source")).distinct()
    terms, total = F.coalesce("kept_terms", F.lit(0)), F.coalesce("total", F.lit(0))
    groups = staged(
        names.join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(languages, "lang", "left")
        .select("lang", "source", terms.alias("kept_terms"), total.alias("total"), "lang_total",
                (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("number"),
                F.when(terms > 0, _share(F.lit(0), total, terms)).otherwise(0).alias("absent")), "source-groups")

    shares = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "number", "term", _share(F.col("n"), F.col("total"), F.col("kept_terms")).alias("share"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("kept_terms")).alias("lang_share"))
    apart = _cells(shares.select("lang", "number", "term", "share"), groups, block_sources, block_terms)

    def side(name: str) -> DataFrame:
        return groups.select("lang", F.col("number").alias(name), F.col("source").alias(f"source_{name}"),
                             F.col("absent").alias(f"absent_{name}"), F.col("kept_terms").alias(f"terms_{name}"))

    value = F.col("value") + F.col("terms_a") * F.abs(F.col("absent_a") - F.col("absent_b"))
    distances = (apart.join(side("a"), ["lang", "a"]).join(side("b"), ["lang", "b"])
                 .select("lang", "source_a", "source_b", value.alias("value")))
    pairs = distances.select("lang", F.explode(F.array(
        F.struct(F.col("source_a").alias("source"), F.col("source_b").alias("item")),
        F.struct(F.col("source_b").alias("source"), F.col("source_a").alias("item")))).alias("p"), "value").select(
        "lang", "p.source", F.lit("pair").alias("part"), "p.item", "value")
    above = shares.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (pairs.withColumn("rank", place)
            .unionByName(above.withColumn("rank", place).where(F.col("rank") <= top_terms)))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart."""
    return source_divergence(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
