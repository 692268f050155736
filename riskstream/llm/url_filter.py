"""Judge page URLs by host and path rules and by a list of blocked URLs.

The list is first tested with a blocked Bloom filter: each URL owns a few
bits of a single 64-bit word, so a test reads one word. Only pages that pass
it meet the list itself in an exact join, which removes the false positives.
Everything is Spark SQL expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URLS_PER_WORD = 6      # with 4 bits each, about 1 in 80 other URLs passes
_BROADCAST_WORDS = 1 << 22


class Rule(NamedTuple):
    """``verdict`` for a host and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"),
         Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow"))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and for text without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


def canonical_url(url: Column) -> Column:
    """Host and path without a leading ``www.`` or ``m.``, an ``.html`` ending or a closing slash.

    Scheme, query and fragment don't count. Null when there is no host.
    """
    host, path = url_parts(url)
    short = F.regexp_replace(path, r"(\.html|/)$", "")
    return F.when(host != "", F.concat(F.regexp_replace(host, r"^(www|m)\.", ""), short))


def _fits(host: Column, path: Column, rule: Rule) -> Column:
    return ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)


def _word_and_bits(key: Column, words: int) -> tuple[Column, Column]:
    """The filter word that a URL belongs to and its four bits in it."""
    place, bits = F.xxhash64(key), F.xxhash64(key, F.lit(1))
    mask = F.lit(0).cast("long")
    for i in range(4):
        bit = F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return F.pmod(place, F.lit(words)), mask


def judge_urls(pages: DataFrame, listed: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict``.

    The longest rule that fits decides (``rule`` is its host and path). Where
    none fits, ``rule`` is null and the page is blocked if its canonical URL is
    among those of ``listed.url``, else allowed. Null URLs and URLs without a
    host are allowed; repeated pages and listed URLs, an empty list and further
    columns make no difference.
    """
    host, path = url_parts(F.col("url"))
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):  # the longest is asked first
        fits = _fits(F.col("host"), F.col("path"), r)
        rule = F.when(fits, r.host + r.path).otherwise(rule)
        verdict = F.when(fits, r.verdict).otherwise(verdict)
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"), canonical_url(F.col("url")).alias("key"))
              .select("*", rule.alias("rule"), verdict.alias("verdict")))

    keys = listed.select(canonical_url(F.col("url")).alias("key")).where("key is not null").distinct()
    words = keys.count() // _URLS_PER_WORD + 1
    word, bits = _word_and_bits(F.col("key"), words)
    bloom = keys.groupBy(word.alias("word")).agg(F.bit_or(bits).alias("held"))
    if words <= _BROADCAST_WORDS:  # 16 bytes a word; a larger filter is joined by shuffle
        bloom = F.broadcast(bloom)
    # A page that needs no test still gets some word, so that a shuffled join stays even.
    spread, _ = _word_and_bits(F.coalesce("key", F.col("page_id").cast("string"), F.lit("")), words)
    tested = judged.withColumn("word", spread).join(bloom, "word", "left").withColumn(
        "maybe", F.coalesce(F.col("rule").isNull() & (F.col("held").bitwiseAND(bits) == bits), F.lit(False)))
    exact = tested.where("maybe").join(keys.withColumn("listed", F.lit(True)), "key", "left")
    out = ["page_id", "host", "path", "rule", "verdict"]
    return (tested.where("not maybe").withColumn("verdict", F.coalesce("verdict", F.lit("allow"))).select(out)
            .unionByName(exact.withColumn("verdict", F.when(F.col("listed"), "block").otherwise("allow")).select(out)))
