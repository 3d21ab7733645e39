"""Language identification by prediction by partial matching.

For each language a tree of byte contexts (up to three bytes long) counts which byte follows. A byte
is coded in the longest context that has seen it; each shorter context on the way costs an escape.
After training the counts are frozen, so the exact code length of a text in every language is a sum of
table entries, and the language with the shortest code is the prediction.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.samples import sample_keys
from tablelens.session import ship_package

ORDER = 3

#: documents of each language that the trees are trained on
TRAINING_DOCUMENTS = 400

#: contexts seen less often, all languages together, are pruned from the trees
MIN_CONTEXT = 8

UNKNOWN = "und"
_BLOCK = 1 << 20


def _bytes_of(text: str):
    """A text's lower-cased UTF-8 bytes behind a run of spaces, the context of the first byte."""
    import numpy as np

    return np.frombuffer(b" " * ORDER + text.lower().encode("utf-8", "surrogatepass"), dtype=np.uint8)


def count_contexts(docs: DataFrame, text: str, label: str) -> DataFrame:
    """(lang, gram, n): how often each byte follows each context; a gram packs both, the byte last."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            for words, lang in zip(batch.column(0), batch.column(1)):
                b = _bytes_of(words.as_py()).astype(np.int64)
                grams, n = np.unique(b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(grams), pa.string()), pa.array(grams), pa.array(n)],
                                                 names=["lang", "gram", "n"])

    grams = docs.select(F.col(text), F.col(label)).mapInArrow(count, "lang string, gram long, n long")
    return grams.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class ContextTrees:
    """Frozen counts of all languages, and the code lengths that follow from them."""

    def __init__(self, langs: list[str], which, grams, counts):
        self.langs, self.which, self.grams, self.counts = langs, which, grams, counts

    @lru_cache(maxsize=1)
    def tables(self):
        """(symbol of each byte, node of each context, bits of each symbol in each node and language).

        Bytes never seen in training share one symbol. A node stands for the longest known end of a
        context. With n symbols of d kinds seen in a node, a seen one has probability count/(n+d) and
        an escape to the next shorter context d/(n+d); before all contexts, symbols are equally likely."""
        import numpy as np

        parts = [self.grams >> shift & 255 for shift in (24, 16, 8, 0)]
        seen = np.unique(np.concatenate(parts))
        size, langs = len(seen) + 1, len(self.langs)
        symbol = np.full(256, size - 1)
        symbol[seen] = np.arange(size - 1)
        a, b, c, s = (symbol[p] for p in parts)
        bits_below = np.full((1, size, langs), 1 / size)
        parent_of = np.zeros(1, dtype=np.int64)
        levels, first = [], 0
        for order in range(ORDER + 1):
            context = sum((x * size ** i for i, x in enumerate((c, b, a)[:order])), np.zeros(len(s), dtype=np.int64))
            total = np.bincount(context, weights=self.counts, minlength=size ** order)
            known = np.flatnonzero(total >= (MIN_CONTEXT if order else 0))
            index = np.full(size ** order, -1)
            index[known] = np.arange(len(known))
            inside = index[context] >= 0
            n = np.zeros((len(known), size, langs))
            np.add.at(n, (index[context[inside]], s[inside], self.which[inside]), self.counts[inside])
            shorter = bits_below[parent_of[known % size ** max(order - 1, 0)]] if order else bits_below
            every, kinds = n.sum(1, keepdims=True), (n > 0).sum(1, keepdims=True)
            weight = np.maximum(every + kinds, 1)
            bits_below_next = np.where(n > 0, n / weight, np.where(every > 0, kinds / weight, 1.0) * shorter)
            levels.append((index, first))
            # contexts pruned here are looked up by their shorter end, whose probabilities they take over
            filled = np.concatenate([bits_below_next, bits_below]) if order else bits_below_next
            whole = np.arange(size ** order) % size ** max(order - 1, 0)
            parent_of = np.where(index >= 0, index, len(known) + parent_of[whole]) if order else index
            bits_below = filled.astype(np.float32)
        return symbol, parent_of.astype(np.int32), -np.log2(bits_below).reshape(-1, langs), size

    def code_lengths(self, text: str):
        """Bits that each language needs for the text."""
        import numpy as np

        symbol, node, bits, size = self.tables()
        s = symbol[_bytes_of(text)]
        total = np.zeros(len(self.langs))
        for start in range(ORDER, len(s), _BLOCK):
            end = min(start + _BLOCK, len(s))
            context = (s[start - 3:end - 3] * size + s[start - 2:end - 2]) * size + s[start - 1:end - 1]
            total += bits[node[context] * np.int64(size) + s[start:end]].sum(0, dtype=np.float64)
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the shortest code and its probability if all were equally likely before;
        ``und`` and 0 for a text without letters or if no language was trained."""
        import numpy as np

        if not text or not self.langs or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        return self.langs[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def train_trees(docs: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
                documents: int = TRAINING_DOCUMENTS) -> ContextTrees:
    """Count contexts over at most ``documents`` labelled documents of each language, spread over the
    whole table. Only the counts, bounded by the sample, reach the driver."""
    import numpy as np

    labelled = docs.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    chosen = sample_keys(labelled, key, documents, by=label)
    rows = count_contexts(labelled.where(F.col(key).isin(chosen)), text, label).toPandas().sort_values(["lang", "gram"])
    langs = sorted(rows["lang"].unique())
    which = np.searchsorted(langs, rows["lang"]) if langs else np.zeros(0, dtype=np.int64)
    return ContextTrees(langs, which, rows["gram"].to_numpy(np.int64), rows["n"].to_numpy(np.float64))


def predict_languages(docs: DataFrame, trees: ContextTrees, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (key, lang_pred, score) for every row of ``docs``, from the whole text alone."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    narrow = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def predict(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            langs, scores = zip(*[shared.value.predict(t.as_py()) for t in batch.column(1)]) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             names=["key", "lang_pred", "score"])

    kind = narrow.schema["key"].dataType.simpleString()
    return narrow.mapInArrow(predict, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)


def _held_out():
    """A quarter of the documents, told by their id, never trains the model; nor do those without id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, trained on three quarters of them."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    predicted = predict_languages(docs, train_trees(docs.where(~_held_out())))
    return predicted.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")
