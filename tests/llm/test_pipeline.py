"""The whole pipeline on a few documents. Texts and the credential are made up for the test."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline

SYLLABLES = [a + b for a in "bdfgklmnprstvz" for b in ("a", "e", "i", "o", "u", "an", "er", "il")]


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def test_pipeline_drops_masks_and_packs(spark, tmp_path):
    texts = {n: prose(n) for n in range(40)}
    item = prose(1000, 30)
    secret = "AKIA" + "Q7ZX2M9KD4VT1B8N"
    texts |= {100: texts[3], 101: texts[4] + "\n", 102: "too short", 103: "again and again " * 60, 104: None,
              105: prose(105, 60) + " " + item + " " + prose(106, 60), 107: prose(107, 60) + " " + secret + " " + prose(108, 60)}
    rows = [(n, text, "en", f"site{n % 2}", len(text or "")) for n, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    pieces = defaultdict(list)
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = {n: tokenizer.decode([i for _, ids in sorted(parts) for i in ids][:-1], skip_special_tokens=False) for n, parts in pieces.items()}

    kept = set(packed)
    assert len(kept & {3, 100}) == len(kept & {4, 101}) == 1
    assert kept - {3, 100, 4, 101} == set(range(40)) - {3, 4} | {107}
    assert all(packed[n] == texts[n] for n in kept if n != 107)
    assert secret not in packed[107] and packed[107].startswith(prose(107, 60)) and packed[107].endswith(prose(108, 60))
