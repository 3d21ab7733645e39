"""URL filters that follow redirects: a block on one address also holds for its aliases.

Allow and block rules name a host (with all its subdomains) and the start of a path; the longest
fitting rule decides. Pages that no rule fits are judged by the addresses they are equivalent to:
redirects and canonical links are edges, and the connected components of those edges are one page
under several addresses. Everything runs as built-in column expressions.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.components import connected_components
from tablelens.llm.staging import staged

#: (verdict, host, start of the path)
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: tags that send a reader or a crawler to another address
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty
    for a null url or one without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """The url as a node of the alias graph: without its scheme and fragment, which never tell two
    resources apart, and with the host lower-cased; null where there is no ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(url.contains("://"), F.concat(host_of(url), F.when(rest == "", F.lit("/")).otherwise(rest)))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """Struct (verdict, rule) of the longest rule that fits, null if none does. Of rules of equal
    length an allow rule wins."""
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[0] != "allow"))
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, domain, prefix in reversed(ordered):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(domain + prefix).alias("rule"))).otherwise(found)
    return found


def alias_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(source, target) addresses for every canonical link and every refresh redirect in the pages.

    References are decoded and resolved against the page's own url when they start with ``//`` or
    ``/``; other relative references are resolved against its folder."""
    page = F.col(url)
    targets = F.array(*[F.regexp_extract(F.col(html), pattern, 1) for pattern in (_CANONICAL, _REFRESH)])
    found = pages.select(page.alias("url"), F.explode(targets).alias("to")).where("to <> ''")
    to = F.replace(F.col("to"), F.lit("&amp;"), F.lit("&"))
    scheme = F.regexp_extract("url", r"(?s)^(.*?://)", 1)
    site = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_replace(F.concat(site, path_of(F.col("url"))), r"(?<![:/])/[^/]*$", "")
    whole = (F.when(to.contains("://"), to).when(to.startswith("//"), F.concat(F.regexp_replace(scheme, "//$", ""), to))
             .when(to.startswith("/"), F.concat(site, to)).otherwise(F.concat(folder, F.lit("/"), to)))
    return found.select(address_of(F.col("url")).alias("source"), address_of(whole).alias("target"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
               key: str = "page_id", url: str = "url") -> DataFrame:
    """Return (key, host, path, rule, verdict) for every row of ``pages``.

    A fitting rule decides. Without one, a page takes the decision of its aliases, the addresses
    connected to it by ``links`` (source, target): allow if a rule allows any of them, else block if
    a rule blocks any, else allow. Link targets take part even if they are not in ``pages``. Null
    and malformed urls have an empty host and path and are allowed."""
    def ruled(address):
        parts = F.concat(F.lit("http://"), address)
        return longest_rule(host_of(parts), path_of(parts), rules)["verdict"]

    groups = staged(connected_components(links, "source", "target"), "alias-groups")
    decided = groups.select("component", ruled(F.col("node")).alias("verdict")).groupBy("component").agg(
        F.when(F.max(F.col("verdict") == "allow"), F.lit("allow"))
        .when(F.max(F.col("verdict") == "block"), F.lit("block")).alias("alias_verdict"))
    aliases = staged(groups.join(decided.where("alias_verdict = 'block'"), "component").select("node"), "blocked-aliases")
    judged = pages.select(F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"),
                          address_of(F.col(url)).alias("address"))
    judged = judged.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    judged = judged.join(aliases.distinct(), judged["address"] == aliases["node"], "left")
    verdict = F.coalesce("found.verdict", F.when(F.col("node").isNotNull(), "block").otherwise("allow"))
    return judged.select(key, "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block verdict of every page's url, aliases declared in the pages' HTML included."""
    pages = spark.read.parquet(os.path.join(data_dir, "pages.parquet"))
    return judge_urls(pages, alias_links(pages))
