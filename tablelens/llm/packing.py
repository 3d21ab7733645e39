"""Packing tokenised documents into fixed-length training sequences with a controlled mixture.

Documents wait in one queue per source. Each sequence adds to every queue's credit its share of the
sequence's tokens; queues are served in turn while their credit covers the next piece, and what a
queue got too little or too much is carried into the next sequence, also while none of its documents is
at hand. Documents are dealt over shards that are packed in parallel, each in an order that mixes the
sources whatever the order of the table, and the credit each source is owed after the shards before it is worked
out from token counts and carried into the shard. Every token lands in exactly one sequence.
"""

from __future__ import annotations

import base64
import os
import re
from collections import deque
from collections.abc import Iterator, Mapping
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.llm.staging import staged
from tablelens.session import ship_package

SEQUENCE_TOKENS = 2048

#: a longer document is cut into pieces of at least this many tokens, where a sequence has room
PIECE_TOKENS = 256

#: tokens packed by one task, and tokens it reads ahead to have all sources at hand
SHARD_TOKENS = 8_000_000
READ_AHEAD_TOKENS = 2_000_000

#: closes every document
END_ID = 1

#: how the vocabulary splits text before merging; possessive quantifiers only make it faster
_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


#: the one token of the vocabulary that stands for itself wherever a text holds it
_WHOLE_TOKEN = {"<|endoftext|>": 50256}

#: a long run of white space; its last character belongs to the word behind it
_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}+(?!\Z)")


def encode_text(encoder, text: str) -> list[int]:
    """Token ids of a text. Long runs of white space are encoded apart from what follows, which gives the
    same ids and spares the encoder's pattern a search that fails on them."""
    ids, at = [], 0
    for blanks in _BLANKS.finditer(text):
        ids += encoder.encode(text[at:blanks.end() - 1], allowed_special="all")
        at = blanks.end() - 1
    return ids + encoder.encode(text[at:], allowed_special="all")


@lru_cache(maxsize=2)
def load_encoder(tokenizer_dir: str):
    """The 50k byte-level BPE vocabulary of ``tokenizer_dir``."""
    import tiktoken

    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=_WHOLE_TOKEN)


def encode_documents(docs: DataFrame, tokenizer_dir: str, key: str = "doc_id", text: str = "text",
                     queue: str = "source") -> DataFrame:
    """One row (key, queue, n_tokens, ids) per document; ``ids`` holds little-endian 16-bit token ids,
    the end id last. A null text counts as empty."""
    ship_package(docs.sparkSession)
    narrow = docs.select(F.col(key).alias("key"), F.col(queue).alias("queue"), F.coalesce(text, F.lit("")).alias("text"))

    def encode(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        encoder = load_encoder(tokenizer_dir)
        for batch in batches:
            ids = [np.array([*encode_text(encoder, t.as_py()), END_ID], dtype="<u2") for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(i) for i in ids], pa.int64()),
                 pa.array([i.tobytes() for i in ids], pa.binary())], names=["key", "queue", "n_tokens", "ids"])

    kinds = {f.name: f.dataType.simpleString() for f in narrow.schema}
    return narrow.mapInArrow(encode, f"key {kinds['key']}, queue {kinds['queue']}, n_tokens long, ids binary")


class Mixer:
    """Deficit round-robin over the source queues of one shard."""

    def __init__(self, sequence_tokens: int, piece_tokens: int):
        self.size, self.piece = sequence_tokens, piece_tokens
        self.waiting: dict = {}
        self.share: dict = {}
        self.credit: dict = {}
        self.left: dict = {}
        self.all_shares = self.earned = 0.0
        self.tokens = 0
        self.sequences = 0

    def add(self, key, queue, share: float, credit: float, ids, queue_tokens: int = 0, all_shares: float = 0.0) -> None:
        """Append a document to its source's queue. The credit carried in counts once per source.

        ``queue_tokens`` is what the source has in the whole shard and ``all_shares`` the sum of the
        shares of the shard's sources; with them, sources earn credit before their documents come."""
        if queue not in self.credit:
            self.share[queue], self.credit[queue], self.left[queue] = share, credit + share * self.earned, queue_tokens
            self.all_shares = all_shares
        self.waiting.setdefault(queue, deque()).append([key, ids, 0])
        self.tokens += len(ids)

    def fill(self, room: int) -> Iterator[tuple]:
        """Fill one sequence of ``room`` tokens; yields (key, ids, start, length, sequence, offset)."""
        coming = [q for q in self.credit if q in self.waiting or self.left[q] > 0]
        unseen = self.all_shares - sum(self.share.values())
        shares = sum(self.share[q] for q in coming) + (unseen if unseen > 1e-9 else 0.0)
        for queue in coming:
            self.credit[queue] += room * (self.share[queue] / shares if shares > 0 else 1 / len(coming))
        self.earned += room / shares if shares > 0 else 0.0
        offset = 0
        while offset < room:
            served = False
            for queue in list(self.waiting):
                document = self.waiting[queue][0]
                left = len(document[1]) - document[2]
                if self.credit[queue] >= min(self.piece, left) and offset < room:
                    yield self._take(queue, document, min(left, int(self.credit[queue]), room - offset), offset)
                    offset += self.last
                    served = True
            if not served:  # no credit covers a piece: the source owed most goes into debt for one
                queue = max(self.waiting, key=self.credit.__getitem__)
                document = self.waiting[queue][0]
                yield self._take(queue, document, min(len(document[1]) - document[2], self.piece, room - offset), offset)
                offset += self.last
        self.tokens -= room
        self.sequences += 1
        for queue in list(self.waiting)[:1]:  # another source is served first next time
            self.waiting[queue] = self.waiting.pop(queue)

    def _take(self, queue, document: list, length: int, offset: int) -> tuple:
        key, ids, start = document
        document[2] += length
        self.credit[queue] -= length
        self.left[queue] -= length
        self.last = length
        if document[2] == len(ids):
            self.waiting[queue].popleft()
            if not self.waiting[queue]:
                del self.waiting[queue]
        return key, ids, start, length, self.sequences, offset


def _shares(tokens: DataFrame, mixture: Mapping[str, float] | None) -> DataFrame:
    """(shard, queue, share, credit, queue_tokens, all_shares): target share of each source, the tokens it
    is owed when a shard begins and has in it, and the sum of the shares of the shard's sources."""
    counts = staged(tokens.groupBy("shard", "queue").agg(F.sum("n_tokens").alias("n")), "shard-counts")
    totals = counts.groupBy("queue").agg(F.sum("n").alias("queue_tokens"))
    if mixture is None:
        totals = totals.crossJoin(F.broadcast(counts.agg(F.sum("n").alias("all")))).select(
            "queue", (F.col("queue_tokens") / F.col("all")).alias("share"))
    else:
        share = F.lit(0.0)
        for name, part in mixture.items():
            share = F.when(F.col("queue").eqNullSafe(F.lit(name)), F.lit(part / sum(mixture.values()))).otherwise(share)
        totals = totals.select("queue", share.alias("share"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = counts.groupBy("shard").agg(F.sum("n").alias("shard_tokens")).select(
        "shard", F.coalesce(F.sum("shard_tokens").over(before), F.lit(0)).alias("all_before"))
    own = Window.partitionBy("queue").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    served = counts.select("shard", "queue", "n", F.coalesce(F.sum("n").over(own), F.lit(0)).alias("own_before"))
    owed = served.join(shards, "shard").alias("s").join(totals.alias("t"), F.expr("s.queue <=> t.queue"))
    return owed.selectExpr("shard AS to_shard", "s.queue AS of_queue", "share", "share * all_before - own_before AS credit",
                           "n AS queue_tokens", "sum(share) OVER (PARTITION BY shard) AS all_shares")


def pack_documents(docs: DataFrame, tokenizer_dir: str, key: str = "doc_id", text: str = "text", queue: str = "source",
                   mixture: Mapping[str, float] | None = None, sequence_tokens: int = SEQUENCE_TOKENS,
                   piece_tokens: int = PIECE_TOKENS, shard_tokens: int = SHARD_TOKENS,
                   read_ahead_tokens: int = READ_AHEAD_TOKENS) -> DataFrame:
    """Pack all documents; one row per piece: (key, start, length, doc_tokens, ids, sequence_id, offset).

    ``start`` counts the document's tokens before the piece, ``offset`` the sequence's. ``ids`` holds
    little-endian unsigned 32-bit token ids. Sequences have ``sequence_tokens`` tokens (a power of
    two); what is left at the end of a shard fills sequences of smaller powers of two, so nothing is
    padded. ``mixture`` gives target weights by source (others get what is left over); by default the
    target is each source's share of all tokens, which keeps the mixture even from first to last.
    Null sources form a queue of their own, and repeated rows are packed as often as they occur."""
    tokens = staged(encode_documents(docs, tokenizer_dir, key, text, queue), "token-ids")
    shards = max(1, -(-(tokens.agg(F.sum("n_tokens")).first()[0] or 0) // shard_tokens))
    dealt = tokens.withColumn("shard", F.pmod(F.xxhash64("key", "n_tokens"), F.lit(shards)).cast("int"))
    owed = staged(_shares(dealt, mixture), "mixture-credits")
    ready = (dealt.join(owed, (F.col("shard") == F.col("to_shard")) & F.col("queue").eqNullSafe(F.col("of_queue")))
             .select("key", "queue", "share", "credit", "ids", "queue_tokens", "all_shares", "shard")
             .repartitionById(shards, F.col("shard")).drop("shard").sortWithinPartitions(F.xxhash64("ids", "key")))
    kind = ready.schema["key"].dataType.simpleString()

    def pack(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        mixer = Mixer(sequence_tokens, piece_tokens)
        first = TaskContext.get().partitionId() << 32
        key_type = None

        def packed(least: int) -> Iterator:
            while mixer.tokens > least:
                pieces = []
                while mixer.tokens > least and len(pieces) < 4096:
                    pieces += mixer.fill(min(sequence_tokens, 1 << (mixer.tokens.bit_length() - 1)))
                keys, ids, starts, lengths, sequences, offsets = zip(*pieces)
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys, key_type), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                    pa.array([len(i) for i in ids], pa.int64()),
                    pa.array([i[s:s + n].astype("<u4").tobytes() for i, s, n in zip(ids, starts, lengths)], pa.binary()),
                    pa.array([first + s for s in sequences], pa.int64()), pa.array(offsets, pa.int64()),
                ], names=["key", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"])

        for batch in batches:
            key_type = batch.column(0).type
            for row in zip(*[column.to_pylist() for column in batch.columns]):
                mixer.add(*row[:4], np.frombuffer(row[4], dtype="<u2"), *row[5:])
                if mixer.tokens >= 2 * read_ahead_tokens:
                    yield from packed(max(read_ahead_tokens, sequence_tokens))
        yield from packed(0)

    return ready.mapInArrow(pack, f"key {kind}, start long, length long, doc_tokens long, ids binary, "
                                  "sequence_id long, offset long").withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids.
    The vocabulary is read from the folder that the environment variable TOKENIZER_DIR names."""
    packed = pack_documents(spark.read.parquet(os.path.join(data_dir, "documents.parquet")), os.environ["TOKENIZER_DIR"])
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
