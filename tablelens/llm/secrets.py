"""Secret scans: known credential formats, and strings that look random to character Markov models.

Credential assignments, access keys and long hex strings are found by pattern. Other long strings of
identifier characters are scored by two first-order character models, one of random strings and one
of ordinary identifiers; stretches that the random model explains much better are reported too,
wherever in a path or a longer name they stand. The models are trained from labelled strings. Everything runs as built-in column expressions.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.samples import sample_keys

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: a run of fewer characters fails, and so does every part of it: the minimum can stand in the pattern
ACCESS = r"(AKIA[A-Z0-9]{14,})"
HEX = r"([0-9a-f]{16,})"
MIN_ASSIGNED = 12
KINDS = ("assign", "access", "hex", "random")

#: strings that the Markov models judge, and the log-likelihood ratio (in nats) that makes one random
CANDIDATE = r"([A-Za-z0-9+/_=-]{20,})"
MIN_RATIO = 15.0
#: a random stretch, with the rest of the parts between separators that it touches, is at least this long
MIN_STRETCH = 16

#: documents whose words make up the labelled training strings
TRAINING_DOCUMENTS = 500

#: a text is scanned in pieces of whole lines, at least this many characters each; no secret spans lines
PIECE_CHARS = 4_000

#: replaces a secret in a cleaned text
MASK = "[SECRET]"

_SPANS = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"

#: printable ASCII from space on; anything else counts as the last code
_CODES = 96


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def _code(char: Column) -> Column:
    code = F.ascii(char) - 32
    return F.when((code >= 0) & (code < _CODES - 1), code).otherwise(_CODES - 1)


def _pairs(value: Column) -> Column:
    """Numbers of the neighbouring character pairs of a string."""
    codes = F.transform(F.filter(F.split(value, ""), lambda c: c != ""), _code)
    return _let(codes, lambda c: F.filter(
        F.zip_with(c, F.slice(c, 2, F.size(c)), lambda a, b: a * _CODES + b), lambda x: x.isNotNull()))


def labelled_strings(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Training strings (value, random) built from the words of at most ``documents`` documents.

    Neighbouring words joined the ways programmers join them are ordinary identifiers, and so are
    numbered names, dates and lines of separators; digests of the words, written in hex and in both
    alphabets of base 64, are random strings."""
    chosen = sample_keys(docs, key, documents)
    words = F.regexp_extract_all(F.col(text), F.lit(r"([A-Za-z]{2,})"), 1)
    pairs = (docs.where(F.col(key).isin(chosen) & F.col(text).isNotNull())
             .select(F.explode(_let(words, lambda w: F.arrays_zip(w.alias("a"), F.slice(w, 2, F.size(w)).alias("b")))).alias("p"))
             .select("p.a", "p.b").where("a is not null and b is not null"))
    digest = F.sha2(F.concat_ws(" ", "a", "b"), 256)
    ordinary = [F.concat_ws("_", F.lower("a"), F.lower("b")), F.concat(F.initcap("a"), F.initcap("b")),
                F.concat_ws("-", "a", "b"), F.concat_ws("_", F.upper("a"), F.upper("b"), F.length("b")),
                F.concat_ws("/", "a", "b"), F.concat("a", "b")]
    number = F.abs(F.hash("a", "b") % 1_000_000)
    padded, kind = F.lpad((number % 1000).cast("string"), 6, "0"), number % 5
    day = (F.date_add(F.lit("1990-01-01").cast("date"), (number % 18_000).cast("int"))).cast("string")
    rule = F.substring(F.lit("--__//==++-=+-_-/-=_"), (F.floor(number / 5) % 10 * 2 + 1).cast("int"), F.lit(2))
    ordinary.append(F.when(kind == 0, F.concat_ws("_", F.lower("a"), padded, number)).when(kind == 1, F.concat_ws("-", day, F.lower("b")))
                    .when(kind == 2, F.concat_ws("/", F.lower("a"), F.translate(day, "-", "/"), F.translate(day, "-", "")))
                    .when(kind == 3, F.concat_ws("_", F.lower("a"), F.translate(day, "-", ""), padded)).otherwise(F.repeat(rule, F.lit(8))))
    base64 = F.base64(F.unhex(digest))
    random = [digest, F.upper(digest), F.when(number % 2 == 0, base64).otherwise(F.translate(base64, "+/", "-_"))]
    strings = [F.struct(v.alias("value"), F.lit(r).alias("random")) for r, vs in ((False, ordinary), (True, random)) for v in vs]
    return pairs.select(F.explode(F.array(*strings)).alias("s")).select("s.*")


def train_ratios(strings: DataFrame) -> list[float]:
    """Log-likelihood ratio, random to ordinary, of every pair of neighbouring characters, from rows
    (value, random). Pairs are counted by Spark; at most two times 96 by 96 counts reach the driver.
    Both models are smoothed towards the one distribution of characters that all strings have in common,
    so pairs that neither has seen tell little, and without strings nothing is reported."""
    counts = strings.select("random", F.explode(_pairs(F.col("value"))).alias("pair")).groupBy("random", "pair").count()
    seen = {label: [0] * (_CODES * _CODES) for label in (False, True)}
    for row in counts.where("random is not null").collect():
        seen[row["random"]][row["pair"]] += row["count"]
    common = [1 / _CODES + sum(sum(n[second::_CODES]) / max(sum(n), 1) for n in seen.values()) for second in range(_CODES)]
    common = [c / sum(common) for c in common]
    ratios = []
    for first in range(_CODES):
        own = slice(first * _CODES, (first + 1) * _CODES)
        total = {label: sum(seen[label][own]) + _CODES for label in seen}
        ratios += [math.log((r + _CODES * c) / total[True]) - math.log((o + _CODES * c) / total[False])
                   for r, o, c in zip(seen[True][own], seen[False][own], common)]
    return ratios


def _located(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """Structs (start, rank, kind, end, value) of a pattern's matches, in code points, end exclusive.
    The pattern's last group is the value; ``keep`` tells from it which matches count."""
    values = F.regexp_extract_all(text, F.lit(pattern), pattern.count("(") - pattern.count("(?"))
    none = F.array().cast(_SPANS)
    found = F.arrays_zip(F.split(text, pattern, -1).alias("before"),
                         F.regexp_extract_all(text, F.lit(pattern), 0).alias("match"), values.alias("value"))

    def step(state, x):
        start = state["at"] + F.length(x["before"])
        end = start + F.length(x["match"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"),
                        end.alias("end"), x["value"].alias("value"))
        wanted = keep(x["value"]) if keep else F.lit(True)
        return F.struct(end.alias("at"), F.when(wanted & x["match"].isNotNull(), F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    first = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    some = F.exists(values, keep) if keep else F.size(values) > 0
    return F.when(some, F.aggregate(found, first, step, lambda state: state["spans"])).otherwise(none)


def _random_stretches(run: Column, table: Column) -> Column:
    """The spans inside the span ``run`` that look random.

    The ratios of the pairs are summed from left to right. A stretch begins where the sum was last
    zero and ends at its highest point, once the sum is back at zero or ``MIN_RATIO`` below that point.
    It is widened to the separators around it, so that a secret is reported whole, but a neighbouring part
    of which it covers less than half is left out."""
    value = run["value"]
    none = F.array().cast("array<struct<start:int,end:int>>")

    def state(found, at, start, total, top, end):
        return F.struct(found.alias("found"), at.alias("at"), start.alias("start"), total.alias("total"),
                        top.alias("top"), end.alias("end"))

    def closed(s):
        return F.when(s["top"] >= MIN_RATIO, F.concat(s["found"], F.array(F.struct(s["start"].alias("start"), s["end"].alias("end"))))
                      ).otherwise(s["found"])

    def step(s, pair):
        at = s["at"] + 1
        return _let(s["total"] + F.get(table, pair), lambda total: F.when(
            (total <= 0) | (total <= s["top"] - MIN_RATIO), state(closed(s), at, at, F.lit(0.0), F.lit(0.0), at)).when(
            total > s["top"], state(s["found"], at, s["start"], total, total, at + 1)).otherwise(
            state(s["found"], at, s["start"], total, s["top"], s["end"])))

    first = state(none, F.lit(0), F.lit(0), F.lit(0.0), F.lit(0.0), F.lit(0))
    stretches = F.aggregate(_pairs(value), first, step, closed)

    def widened(s):
        left, right = F.substring(value, F.lit(1), s["start"]), F.substr(value, s["start"] + 1)
        begun, rest = F.length(F.regexp_extract(left, "[A-Za-z0-9+]*$", 0)), F.regexp_extract(right, "^([A-Za-z0-9+]*)[/_=-]*", 0)
        start = F.when((begun > F.length(rest)) & (s["start"] + F.length(rest) < s["end"]), s["start"] + F.length(rest)
                       ).otherwise(s["start"] - begun)
        left, right = F.substring(value, F.lit(1), s["end"]), F.substr(value, s["end"] + 1)
        ended, last = F.length(F.regexp_extract(right, "^[A-Za-z0-9+]*", 0)), F.regexp_extract(left, "[/_=-]*[A-Za-z0-9+]*$", 0)
        end = F.when((ended > F.length(last)) & (s["end"] - F.length(last) > s["start"]), s["end"] - F.length(last)
                     ).otherwise(s["end"] + F.length(F.regexp_extract(right, "^[A-Za-z0-9+]*=*", 0)))
        return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))

    def joined(spans, s):
        last = F.get(spans, F.size(spans) - 1)
        return F.when((F.size(spans) > 0) & (s["start"] < last["end"]), F.concat(
            F.slice(spans, 1, F.size(spans) - 1), F.array(F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))))
        ).otherwise(F.concat(spans, F.array(s)))

    whole = F.aggregate(F.transform(stretches, widened), none, joined)
    return F.transform(F.filter(whole, lambda s: s["end"] - s["start"] >= MIN_STRETCH), lambda s: F.struct(
        (run["start"] + s["start"]).alias("start"), run["rank"].alias("rank"), run["kind"].alias("kind"),
        (run["start"] + s["end"]).alias("end"), F.substring(value, s["start"] + 1, s["end"] - s["start"]).alias("value")))


def _pieces(text: Column) -> Column:
    """The text in pieces that end with a line, so that work grows with its length and not with the
    square of the number of its secrets. Null texts have none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"(?s:.{{1,{PIECE_CHARS}}})[^\n]*\n?"), 0)


def find_secrets(text: Column, ratios: list[float]) -> Column:
    """Spans of a text as structs (start, rank, kind, end, value), in order of start and kind.

    Matches of one kind never overlap. A ``random`` span is a stretch of a long string, outside all other
    spans, that the random model explains better by at least ``MIN_RATIO`` nats. A null or empty text has none."""
    found = F.transform(_pieces(text), lambda piece: F.struct(F.length(piece).alias("length"), _spans(piece, ratios).alias("spans")))

    def step(state, piece):
        moved = F.transform(piece["spans"], lambda s: s.withField("start", s["start"] + state["at"]).withField("end", s["end"] + state["at"]))
        return F.struct((state["at"] + piece["length"]).alias("at"), F.concat(state["parts"], F.array(moved)).alias("parts"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("parts"))
    return F.aggregate(found, first, step, lambda state: F.flatten(state["parts"]))


def _spans(text: Column, ratios: list[float]) -> Column:
    """The spans within one piece of a text."""
    table = F.split(F.lit(",".join(f"{r:.3f}" for r in ratios)), ",").cast("array<double>")
    known = F.concat(
        _located(text, ASSIGN, "assign", lambda v: F.length(v) >= MIN_ASSIGNED),
        F.when(text.contains("AKIA"), _located(text, ACCESS, "access")).otherwise(F.array().cast(_SPANS)),
        _located(text, HEX, "hex"))

    def with_random(spans):
        # what is a known secret as a whole needs no second opinion
        runs = F.filter(_located(text, CANDIDATE, "random"), lambda run: ~F.exists(
            spans, lambda s: (s["start"] <= run["start"]) & (run["end"] <= s["end"])))
        return _let(runs, lambda left: F.when(F.size(left) == 0, F.sort_array(spans)).otherwise(F.sort_array(F.concat(spans, F.filter(
            F.flatten(F.transform(left, lambda run: _random_stretches(run, table))),
            lambda x: ~F.exists(spans, lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"])))))))

    return _let(known, with_random)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, ratios: list[float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the number of spans of each kind, all spans as text, and a digest of
    those found by pattern alone, which does not change when the models are retrained."""
    found = docs.select(F.col(key), find_secrets(F.col(text), ratios).alias("found"))

    def number(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"] != "random")
    return found.select(key, number("assign"), number("access"), number("hex"),
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"),
                        number("random"))


def mask_secrets(docs: DataFrame, ratios: list[float], text: str = "text", mask: str = MASK) -> DataFrame:
    """All rows of ``docs`` with every secret in their text replaced by ``mask``; overlapping spans
    are replaced as one. Texts without secrets, null texts included, and other columns are unchanged."""
    def clean(piece):
        def step(state, s):
            before = F.substring(piece, state["at"] + 1, s["start"] - state["at"])
            return F.when(s["start"] >= state["at"], F.struct(s["end"].alias("at"), F.concat(state["out"], before, F.lit(mask)).alias("out"))
                          ).otherwise(F.struct(F.greatest(s["end"], state["at"]).alias("at"), state["out"].alias("out")))

        return _let(_spans(piece, ratios), lambda spans: F.when(F.size(spans) > 0, F.aggregate(
            spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
            lambda state: F.concat(state["out"], F.substr(piece, state["at"] + 1)))).otherwise(piece))

    return docs.withColumn(text, F.when(F.col(text).isNotNull(), F.array_join(F.transform(_pieces(F.col(text)), clean), "")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, the character models trained on a sample of the same documents."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return scan_secrets(docs, train_ratios(labelled_strings(docs)))
