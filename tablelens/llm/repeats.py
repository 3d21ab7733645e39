"""Repeated passages: runs of words that already stand elsewhere in a corpus.

Every stretch of ``min_words`` words picks one anchor, the seed of a few words whose hash is smallest in
it, so equal stretches pick equal anchors. Anchors meet by their seed. Around a common seed a match is
extended to both sides as far as the surrounding stretches agree, and what reaches ``min_words`` words
is kept as a repeat of its earliest occurrence. Overlapping stretches join to maximal repeats.

Anchors are sorted by seed and place over all tasks, so one look along the order finds earlier
occurrences and no pairs are formed: a passage in a million documents costs a million rows. A seed so
frequent that it spans tasks is settled by grouped minima of the stretches that are new to each task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.llm.staging import staged
from tablelens.session import ship_package

MIN_WORDS = 20
SEED_WORDS = 6

#: words taken together while anchors are picked, which bounds memory but for a longer single text
BLOCK_WORDS = 1 << 18

#: bytes kept of the hash of a stretch; a stretch is only compared with others around the same 64-bit seed
HASH_BYTES = 5

_BASE = 0x9E3779B97F4A7C15


def _word_hashes(text: bytes):
    """64-bit hashes of a text's words, taken a block at a time."""
    import numpy as np
    from xxhash import xxh64_intdigest

    parts = []
    while True:
        words = text.split(None, BLOCK_WORDS)
        text = words.pop() if len(words) > BLOCK_WORDS else b""
        parts.append(np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)))
        if not text:
            return np.concatenate(parts)


def _mix(values):
    """Spread the bits of 64-bit hashes."""
    import numpy as np

    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _runs(words, length: int):
    """Hashes of all runs of ``length`` neighbouring words, put together from runs of powers of two."""
    import numpy as np

    total, covered, power, size = None, 0, words, 1
    while True:
        if length & size:
            if total is None:
                total = power
            else:
                n = len(words) - covered - size + 1
                total = total[:n] * np.uint64(pow(_BASE, size, 1 << 64)) + power[covered:covered + n]
            covered += size
        if size * 2 > length:
            return _mix(total)
        power = power[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + power[size:]
        size *= 2


def _lowest(values, width: int):
    """Position of the first smallest value among every ``width`` neighbouring ones."""
    import numpy as np

    at, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        left, right = at[:-step], at[step:]
        at = np.where(values[left] <= values[right], left, right)
        size += step
    return at


def anchors(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS,
            seed_words: int = SEED_WORDS) -> DataFrame:
    """One row (seed, key, copy, first, stretches) per anchor: ``first`` is the position of the first
    stretch that picked it and ``stretches`` holds the hashes of all these neighbouring stretches.
    ``copy`` tells different texts under one key apart."""
    ship_package(docs.sparkSession)
    narrow = docs.select(F.col(key).alias("key"), F.hash(text).alias("copy"), F.col(text).cast("binary").alias("text"))

    def pick(keys, copies, hashes: list):
        import numpy as np
        import pyarrow as pa

        owner = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
        begin = np.repeat(np.cumsum([0, *map(len, hashes)])[:-1], [len(h) for h in hashes])
        words = np.concatenate(hashes)
        seeds, stretches = _runs(words, seed_words), _runs(words, min_words)
        at = _lowest(seeds, min_words - seed_words + 1)
        inside = np.flatnonzero(owner[:len(at)] == owner[min_words - 1:])
        at, home = at[inside], owner[inside]
        starts = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (home[1:] != home[:-1])])
        short = stretches[inside].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()
        bounds = np.r_[starts, len(at)].astype(np.int32) * HASH_BYTES
        return pa.RecordBatch.from_arrays([
            pa.array(seeds[at[starts]].view(np.int64)), keys.take(pa.array(home[starts])), copies.take(pa.array(home[starts])),
            pa.array((inside - begin[inside])[starts].astype(np.int32)),
            pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(short)]),
        ], names=["seed", "key", "copy", "first", "stretches"])

    def find(batches: Iterator) -> Iterator:
        for batch in batches:
            since, waiting, size = 0, [], 0
            for i, value in enumerate(batch.column(2)):
                words = _word_hashes(value.as_py() or b"")
                waiting.append(words if len(words) >= min_words else words[:0])
                size += len(waiting[-1])
                if size and (size >= BLOCK_WORDS or i == len(batch) - 1):
                    rows = slice(since, i + 1)
                    yield pick(batch.column(0)[rows], batch.column(1)[rows], waiting)
                    since, waiting, size = i + 1, [], 0

    kind = narrow.schema["key"].dataType.simpleString()
    return narrow.mapInArrow(find, f"seed long, key {kind}, copy int, first int, stretches binary")


def _settle(ordered: DataFrame, min_words: int) -> DataFrame:
    """Look along sorted anchors. Rows with a null ``seed`` are repeats (key, copy, start, stop). The first
    and the last seed of a task may go on in its neighbours: each stretch around them that is new to the
    task is returned with its ``seed`` and hash."""
    kind = ordered.schema["key"].dataType.simpleString()

    def stretches_of(table):
        """Hash, row and place of every stretch of the anchors in ``table``."""
        import numpy as np

        column = table.column("stretches").combine_chunks()
        bounds = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
        sizes = np.diff(bounds) // HASH_BYTES
        flat = np.frombuffer(column.buffers()[2], np.uint8)[bounds[0]:bounds[-1]].reshape(-1, HASH_BYTES)
        hashes = np.zeros((len(flat), 8), np.uint8)
        hashes[:, :HASH_BYTES] = flat
        row = np.repeat(np.arange(len(column)), sizes)
        place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + table.column("first").to_numpy()[row]
        return hashes.view("<u8").reshape(-1), row, place

    def result(table, row, start, stop, seed=None, stretch=None):
        import pyarrow as pa

        own = table.select(["key", "copy"]).take(pa.array(row)).combine_chunks()
        nothing = pa.nulls(len(row), pa.int64())
        columns = [*(c.combine_chunks() for c in own.columns), pa.array(start, pa.int32()), pa.array(stop, pa.int32()),
                   nothing if seed is None else pa.array(seed, pa.int64()), nothing if stretch is None else pa.array(stretch, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["key", "copy", "start", "stop", "seed", "stretch"])

    def runs(table, row, place):
        """Neighbouring stretches of an anchor that all repeat, as one passage."""
        import numpy as np

        breaks = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)])
        last = np.r_[breaks[1:], len(row)] - 1
        return result(table, row[breaks], place[breaks], place[last] + min_words)

    def open_stretches(table, seen=()):
        """For a seed that goes on in other tasks: what repeats within this task, and the first of each
        stretch in it, to be compared with theirs. ``seen`` has the stretches of earlier batches."""
        import numpy as np

        hashes, row, place = stretches_of(table)
        new = np.zeros(len(hashes), bool)
        new[np.unique(hashes, return_index=True)[1]] = True
        new &= ~np.isin(hashes, seen)
        if not new.all():
            yield runs(table, row[~new], place[~new])
        row, place, hashes = row[new], place[new], hashes[new]
        yield result(table, row, place, place + min_words, table.column("seed").to_numpy()[row], hashes.astype("i8"))

    def repeats(table):
        """Repeats among anchors whose seeds are complete in ``table``."""
        import numpy as np
        import pyarrow as pa

        seeds = table.column("seed").to_numpy()
        same = seeds[1:] == seeds[:-1]
        shared = np.flatnonzero(np.r_[False, same] | np.r_[same, False])
        if not len(shared):
            return None
        table, seeds = table.take(pa.array(shared)), seeds[shared]
        hashes, row, place = stretches_of(table)
        both = _mix(seeds.view(np.uint64)[row]) + hashes
        _, first, member = np.unique(both, return_index=True, return_inverse=True)
        again = np.flatnonzero(first[member] != np.arange(len(both)))
        if not len(again):
            return None
        return runs(table, row[again], place[again])

    def distinct(table):
        """Without the repeated rows of one document, which stand side by side."""
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        if len(table) < 2:
            return table
        differs = np.zeros(len(table) - 1, bool)
        for name in ("seed", "copy", "first", "key"):
            column = table.column(name).combine_chunks()
            one, other = column[1:], column[:-1]
            equal = pc.or_(pc.fill_null(pc.equal(one, other), False), pc.and_(pc.is_null(one), pc.is_null(other)))
            differs |= ~equal.to_numpy(zero_copy_only=False)
        return table.filter(pa.array(np.r_[True, differs]))

    def look(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        first_seed, seen, last = None, np.zeros(0, "<u8"), None  # the seed that an earlier task may have begun
        held = []  # anchors of the seed that the next batch may continue
        for batch in batches:
            if not len(batch):
                continue
            seeds = batch.column(0).to_numpy()
            if first_seed is None:
                first_seed = seeds[0]
            if seeds[0] == first_seed:
                n = int(np.searchsorted(seeds, first_seed, "right"))
                own = distinct(pa.Table.from_batches([*([last] if last else []), batch.slice(0, n)])).slice(1 if last else 0)
                last = batch.slice(n - 1, 1)
                if len(own):
                    yield from open_stretches(own, seen)
                    seen = np.union1d(seen, stretches_of(own)[0])
                batch = batch.slice(n)
                if not len(batch):
                    continue
            table = distinct(pa.Table.from_batches([*held, batch]))
            seeds = table.column("seed").to_numpy()
            end = int(np.searchsorted(seeds, seeds[-1], "left"))
            if end:
                found = repeats(table.slice(0, end))
                if found is not None:
                    yield found
            held = table.slice(end).combine_chunks().to_batches()
        if held:
            yield from open_stretches(distinct(pa.Table.from_batches(held)))

    return ordered.mapInArrow(look, f"key {kind}, copy int, start int, stop int, seed long, stretch long")


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS,
                      seed_words: int = SEED_WORDS) -> DataFrame:
    """One row (key, copy, start, stop) per maximal repeated passage, in words, ``stop`` exclusive.

    A passage is repeated if each of its words lies in a stretch of ``min_words`` words that also starts
    earlier: in a document with a smaller key, or further up in the same one. Documents without a key
    come before all others. Different texts under one key are different documents (``copy`` tells them
    apart), while rows that repeat key and text are one document. Words are what lies between ASCII
    white space. Null, empty and short texts have no passages, and no documents give an empty table."""
    place = ["key", "copy", "start"]
    ordered = anchors(docs, key, text, min_words, seed_words).orderBy("seed", "key", "copy", "first")
    found = staged(_settle(ordered, min_words), "repeats")
    spread = found.where("seed is not null").distinct()
    earliest = spread.groupBy("seed", "stretch").agg(F.min(F.struct(*place)).alias("earliest"))
    later = spread.join(earliest, ["seed", "stretch"]).where(~F.struct(*place).eqNullSafe(F.col("earliest")))
    runs = found.where("seed is null").select(*place, "stop").unionByName(later.select(*place, "stop"))
    before = Window.partitionBy("key", "copy").orderBy("start", "stop")
    reached = F.max("stop").over(before.rowsBetween(Window.unboundedPreceding, -1))
    passage = F.count(F.when(F.coalesce(reached < F.col("start"), F.lit(True)), 1)).over(
        before.rowsBetween(Window.unboundedPreceding, 0))
    return (runs.select(*place, "stop", passage.alias("passage")).groupBy("key", "copy", "passage")
            .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
            .select(F.col("key").alias(key), "copy", "start", "stop"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS,
                   seed_words: int = SEED_WORDS) -> DataFrame:
    """One row (key, text, n_words, n_removed) per row of ``docs``, its repeated passages removed: see
    :func:`repeated_passages`. The words that stay are joined by one space; a null text becomes empty."""
    passages = repeated_passages(docs, key, text, min_words, seed_words)
    cuts = passages.groupBy(F.col(key).alias("of_key"), F.col("copy").alias("of_copy")).agg(
        F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
    narrow = docs.select(F.col(key).alias("key"), F.hash(text).alias("copy"), F.col(text).cast("binary").alias("text"))
    # one way of joining at every size: texts and cuts meet in a shuffle, the small side in memory
    both = narrow.join(cuts.hint("shuffle_hash"), F.col("key").eqNullSafe(F.col("of_key")) & (F.col("copy") == F.col("of_copy")),
                       "left").select("key", "text", "starts", "stops")

    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            texts, counts, removed = [], [], []
            for value, starts, stops in zip(*(batch.column(i) for i in (1, 2, 3))):
                words = (value.as_py() or b"").split()
                counts.append(len(words))
                kept, at = [], 0
                for start, stop in sorted(zip(starts.as_py() or [], stops.as_py() or [])):
                    kept += words[at:start]
                    at = stop
                kept += words[at:]
                removed.append(len(words) - len(kept))
                texts.append(b" ".join(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.binary()).view(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                names=["key", "text", "n_words", "n_removed"])

    kind = both.schema["key"].dataType.simpleString()
    return both.mapInArrow(cut, f"key {kind}, text string, n_words long, n_removed long").withColumnsRenamed({"key": key, "text": text})


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of every document its words, how many of them repeat an earlier passage, and a digest of the rest."""
    kept = remove_repeats(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
