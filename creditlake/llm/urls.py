"""URL filters: exact membership in lists of hosts and paths, by a cascade of Bloom filters.

The first filter holds the listed keys.  The second holds those keys of the corpus that the first
takes for listed by mistake, the third the listed keys that the second takes for such mistakes, and
so on until none is left.  As every key that the corpus can ask for took part, the answer is exact,
and pages are judged without a join.  Every level hashes anew, so about half of its keys stay out of the
next one; the first is so strict that its mistakes are no more than the list, whatever the corpus.

A key is a host or a parent domain followed by the start of a path (``example.net/en/``), or a single
word of a host name (``casino``).  The longest rule that fits decides; without a rule, a page is
blocked when its host holds a blocked word.

Odd input: a NULL URL or one without ``://`` has an empty host and path and is allowed; an empty path
fits no rule; repeated rows are judged alike; of equally long rules, a blocking one wins; rules that are
NULL or hold no ``/`` fit nothing.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.bitsets import Bloom, bloom
from creditlake.llm.texts import stored

#: Host and path, and what happens to pages below them.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Words between dots and hyphens of host names whose pages are blocked unless a rule says otherwise.
BLOCKED_WORDS = ("adult", "ads", "bets", "casino", "escort", "gambling", "pills", "poker", "porn", "spam", "viagra", "xxx")


def with_host_and_path(pages: DataFrame) -> DataFrame:
    parts = "(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(pages["url"], F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.select("page_id", F.translate(F.regexp_extract(url, parts, 1), upper, upper.lower()).alias("host"), F.regexp_extract(url, parts, 2).alias("path"))


def rule_keys(lengths: list[int]) -> Column:
    """All keys under which a rule for the page could be listed: domains by starts of the path of the given ``lengths``."""
    labels = F.split("host", "\\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]), lambda p: p.isNotNull())
    return F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda p: F.concat(d, p))))


def host_words() -> Column:
    return F.filter(F.split("host", "[.-]"), lambda w: w != "")


def cascade(universe: DataFrame, listed: DataFrame) -> list[Bloom]:
    """Filters that tell the ``listed`` keys from all others of ``universe`` (columns ``key``; distinct)."""
    inside = stored(universe.join(listed, "key", "left_semi"), "listed-keys")
    outside, levels = universe.join(listed, "key", "left_anti"), []
    # Of so many others, no more than half as many as are listed pass; later levels let half of them pass.
    hashes = max(1, math.ceil(math.log2(2 * max(1, universe.count()) / max(1, inside.count()))))
    while not inside.isEmpty():
        level = bloom(inside.select(_hash(F.col("key"), len(levels)).alias("h")), "h", 1.5 * hashes, hashes)
        passed = outside.filter(level.has(_hash(F.col("key"), len(levels))))
        inside, outside, hashes = stored(passed, "passed-keys"), inside, 1
        levels.append(level)
    return levels


def _hash(key: Column, level: int) -> Column:
    return F.xxhash64(key, F.lit(level))


def is_listed(levels: list[Bloom], key: Column) -> Column:
    return reduce(lambda deeper, k: levels[k].has(_hash(key, k)) & ~deeper, reversed(range(len(levels))), F.lit(False))


def _longest(keys: Column, levels: list[Bloom]) -> Column:
    found = F.filter(keys, lambda k: is_listed(levels, k))
    return F.array_max(F.transform(found, lambda k: F.struct(F.length(k).alias("n"), k.alias("rule"))))


def judge_pages(pages: DataFrame, rules: DataFrame, blocked_words: DataFrame) -> DataFrame:
    """Host, path, deciding rule and verdict of every row of ``pages``.

    rules: ``rule, verdict`` (``block`` or ``allow``); blocked_words: ``word``.
    """
    rules = rules.filter("instr(rule, '/') > 0")
    lengths = sorted(r.n for r in rules.select((F.length("rule") - F.instr("rule", "/") + 1).alias("n")).distinct().collect())
    placed = with_host_and_path(pages).select("*", rule_keys(lengths or [1]).alias("keys"), host_words().alias("words"))
    distinct = {c: stored(placed.select(F.explode(c).alias("key")).distinct(), "url-keys") for c in ("keys", "words")}
    block, allow = (cascade(distinct["keys"], rules.filter(F.col("verdict") == verdict).select(F.col("rule").alias("key"))) for verdict in ("block", "allow"))
    words = cascade(distinct["words"], blocked_words.select(F.col("word").alias("key")))
    found = placed.select(
        "page_id", "host", "path", _longest(F.col("keys"), block).alias("block"), _longest(F.col("keys"), allow).alias("allow"),
        F.exists("words", lambda w: is_listed(words, w)).alias("bad_word"),
    )
    blocks = F.col("block").isNotNull() & (F.col("allow").isNull() | (F.col("block")["n"] >= F.col("allow")["n"]))
    return found.select(
        "page_id", "host", "path", F.when(blocks, F.col("block")["rule"]).otherwise(F.col("allow")["rule"]).alias("rule"),
        F.when(blocks | (F.col("allow").isNull() & F.col("bad_word")), "block").otherwise("allow").alias("verdict"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    one = spark.range(1)
    rules = one.select(F.inline(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict")) for r, v in RULES.items()])))
    words = one.select(F.explode(F.array(*map(F.lit, BLOCKED_WORDS))).alias("word"))
    return judge_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"), rules, words)
