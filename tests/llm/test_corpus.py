"""Operators that look at a corpus as a whole, against brute-force versions on small rows.

All texts are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import random
import re
import zlib

import pytest

from tablelens.llm import divergence, repeats, resampling, simhash

SCHEMA = "doc_id long, text string, source string, lang string, key string, copy int, seed long"
WORDS = [a + b for a in ("ba", "lo", "ti", "mer", "san", "Ä") for b in ("ra", "ne", "vo", "kul", "dis", "")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(*r, "k", 1, 2) for r in rows], SCHEMA)


def odd_rows():
    """Nulls, empty and white texts, repeated rows, repeated keys, a long text and shared passages."""
    passage, line = prose(1, 60), prose(2, 19)
    rows = [(i, prose(100 + i, 30) + "\n" + passage + "\t" + prose(200 + i, i), f"s{i % 3}", "en") for i in range(20)]
    rows += [(30, passage[:200], "s1", "en"), (31, passage, "s1", "en"), (32, " ".join(["again"] * 90), "s1", None),
             (33, f"{line} {line} {line}", None, "de"), (34, None, "s1", "de"), (35, "", "s1", "de"), (36, " \n\x0b ", "s2", "de"),
             (37, prose(3, 9000), "s0", "en"), (38, prose(3, 9000)[500:20000], "s0", "en"), (None, prose(4, 50), "s0", "en"),
             (40, prose(4, 50), "s0", "en"), (41, prose(5, 70), "s0", "en"), (41, prose(5, 70), "s0", "en"),
             (42, "no break " * 30, "s0", "fr")]
    return rows


def kept_words(rows, size):
    """Each row's words without those in a window that starts earlier, by comparing all windows."""
    texts = sorted({(r[0] is not None, r[0] or 0, r[1] or "") for r in rows})
    seen, kept = set(), {}
    for has_key, key, text in texts:
        words = text.encode().split()
        drop = set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i:i + size])
            if window in seen:
                drop.update(range(i, i + size))
            seen.add(window)
        kept[key if has_key else None, text] = (len(words), len(drop), b" ".join(w for i, w in enumerate(words) if i not in drop).decode())
    return collections.Counter((r[0], *kept[r[0], r[1] or ""]) for r in rows)


@pytest.mark.parametrize("min_words,partitions", [(20, "8"), (20, "61"), (7, "3")])
def test_repeated_passages_are_removed(spark, min_words, partitions):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = odd_rows()
        got = repeats.remove_repeats(table(spark, rows), min_words=min_words).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert collections.Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in got) == kept_words(rows, min_words)


def test_repeats_of_hot_passages_and_of_small_batches(spark):
    """One passage in most documents spans tasks, and Arrow batches of a few rows cut it anywhere."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = [(i, prose(i % 5, 25) + " " + prose(50, 24), "s", "en") for i in range(150)]
        got = repeats.remove_repeats(table(spark, rows)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")
    assert collections.Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in got) == kept_words(rows, 20)


def test_repeats_of_no_documents(spark):
    assert repeats.remove_repeats(table(spark, [])).count() == 0
    got = repeats.repeated_passages(table(spark, [(1, prose(1, 40), "s", "en"), (2, "x " + prose(1, 40), "s", "en")])).collect()
    assert [(r.doc_id, r.start, r.stop) for r in got] == [(2, 1, 41)]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def compared_sources(rows, min_documents, top):
    """Distances and terms from full tables of shares."""
    counts, documents = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, source, lang in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        counts[lang or "", source or ""].update(terms)
        documents.update((lang or "", t) for t in set(terms))
    want = set()
    for lang in {g[0] for g in counts}:
        kept = [t for (of, t), n in documents.items() if of == lang and n >= min_documents]
        groups = {s: c for (of, s), c in counts.items() if of == lang}
        whole = sum(groups.values(), collections.Counter())

        def share(counter, kept=kept):
            total = sum(counter[t] for t in kept)
            return {t: 1 + 10**9 * (counter[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = {s: share(c) for s, c in groups.items()}, share(whole)
        for s in groups:
            pairs = [(o, sum(abs(p[s][t] - p[o][t]) for t in kept)) for o in groups if o != s]
            terms = [(t, p[s][t] - q[t]) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                want |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(items[:limit])}
    return want


@pytest.mark.parametrize("blocks", [(64, 8192), (2, 5)])
def test_source_divergence(spark, blocks):
    rows = odd_rows() + [(500 + i, prose(i, 40), f"t{i % 7}", "en") for i in range(40)] + [(600, "rare", "none", "en")]
    got = divergence.source_divergence(table(spark, rows), min_documents=4, top_terms=6, block_sources=blocks[0], block_terms=blocks[1])
    found = [tuple(r) for r in got.collect()]
    assert set(found) == compared_sources(rows, 4, 6) and len(found) == len(set(found))
    assert divergence.source_divergence(table(spark, [])).count() == 0


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    return words, [zlib.crc32(f.encode()) % 10000 for f in [*words, *map(" ".join, itertools.pairwise(words))]]


def test_resampling(spark):
    rows = odd_rows() + [(700 + i, prose(i, 25), "s", "en") for i in range(30)] + [(800, "ü1 X9-x9_É " * 30 + "\0", "s", "en")]
    target = [prose(1, 60), None, "", "Ba1 lo2"]
    bench = spark.createDataFrame([(t,) for t in target], "body string")
    own = collections.Counter(b for r in rows for b in features(r[1])[1])
    aim = collections.Counter(b for t in target for b in features(t)[1])
    all_own, all_aim = own.total() + 10000, aim.total() + 10000
    want, able = [], []
    for i, (key, text, *_) in enumerate(rows):
        words, buckets = features(text)
        gains = [math.floor(1000 * math.log((aim[b] + 1) * all_own / ((own[b] + 1) * all_aim))) for b in buckets]
        h = int(hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want.append([key, len(buckets), weight, score, None])
        if len(words) >= 20:
            able.append(i)
    able.sort(key=lambda i: (-want[i][3], want[i][0] is not None, want[i][0] or 0))
    for place, i in enumerate(able[:len(able) * 25 // 100]):
        want[i][4] = place + 1
    got = resampling.resample(table(spark, rows), bench, target_text="body").collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter(map(tuple, want))
    assert resampling.resample(table(spark, []), bench, target_text="body").count() == 0


def test_checksums_of_word_pairs_are_composed():
    buckets = 4294967291
    for text in ("a b", "é " + "x" * 70000 + " y", "one  two"):
        words = text.split()
        ((single, pairs),) = resampling.text_buckets([text], buckets)
        assert single.tolist() == [zlib.crc32(w.encode()) % buckets for w in words]
        assert pairs.tolist() == [zlib.crc32(f"{a} {b}".encode()) % buckets for a, b in itertools.pairwise(words)]


def test_close_fingerprints_meet_without_broadcasts(spark):
    """A small table of fingerprints has many variants, which must not be gathered on the driver."""
    rng = random.Random(3)
    centres = [rng.getrandbits(63) for _ in range(40)]
    prints = sorted({c ^ sum(1 << b for b in rng.sample(range(63), n)) for c in centres for n in (0, 2, 3, 5)})
    links = simhash.close_pairs(spark.createDataFrame([(p,) for p in prints], "fp long"))
    assert "Broadcast" not in links._jdf.queryExecution().sparkPlan().toString()
    want = [(a, b) for a, b in itertools.combinations(prints, 2) if (a ^ b).bit_count() <= 3]
    assert sorted(set(map(tuple, links.collect()))) == want


def test_crowded_fingerprints_meet_without_broadcasts(spark):
    """The points around fingerprints are thousands of times as many and must not be gathered on the driver."""
    prints = [(1 << i) | (1 << j) for i, j in itertools.combinations(range(9), 2)] + [(1 << 40) - 1]
    links = simhash._dense_links(spark.createDataFrame([(p,) for p in prints], "fp long"))
    assert "Broadcast" not in links._jdf.queryExecution().sparkPlan().toString()
    groups = simhash.connected_components(links, "a", "b").groupBy("component").count().collect()
    assert [r["count"] for r in groups] == [len(prints) - 1]
