"""Secret scans through a trigram index.

Each rule's regular expression yields a Boolean trigram query: sets of three-letter strings of which
one set must occur whole in any text that the rule matches.  The index lists, for the trigrams the
queries name, the texts that hold them; intersecting its lists leaves the candidates, and only on
those does the rule's expression run.  A rule without such trigrams (plain hexadecimal runs) scans
every text.

Odd input: a NULL text counts as empty and has no secrets; texts are judged one by one, whatever
their ids; spans of different kinds may overlap and are all reported.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants, _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.texts import documents, sent_if_small, stored, whole_text


@dataclass(frozen=True)
class Rule:
    """``pattern`` means the same to Java and to Python; matches whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
RULES = BASE_RULES + MORE_RULES


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; a match holds all of at least one set.  An empty set: nothing is sure."""

    def follow(nodes, paths: set[tuple[str, frozenset[str]]]) -> set[tuple[str, frozenset[str]]]:
        """Extends each path, a current literal run and the trigrams so far, by ``nodes``."""
        for op, value in nodes:
            if op is _constants.LITERAL:
                paths = {(run[-2:] + chr(value).lower(), seen | ({run[-2:] + chr(value).lower()} if len(run) >= 2 else set())) for run, seen in paths}
            elif op is _constants.SUBPATTERN:
                paths = follow(value[-1], paths)
            elif op is _constants.BRANCH:
                paths = {p for branch in value[1] for p in follow(branch, paths)}
            elif op is _constants.MAX_REPEAT and value[:2] == (0, 1):
                paths = paths | follow(value[2], paths)
            elif op is _constants.MAX_REPEAT and value[0] > 0:
                paths = {("", seen) for _, seen in follow(value[2], paths)}
            else:
                paths = {("", seen) for _, seen in paths}
        return paths

    sets = {seen for _, seen in follow(_parser.parse(pattern), {("", frozenset())})}
    return sorted((s for s in sets if not any(t < s for t in sets)), key=sorted)


def candidates(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``(text_key, kinds)``: texts that the index leaves for the rules with a trigram query."""
    queries = [(r.kind, n, sorted(s)) for r in rules for n, s in enumerate(trigram_query(r.pattern)) if all(trigram_query(r.pattern))]
    grams = sorted({g for _, _, s in queries for g in s})
    low = F.lower("text").alias("low")
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(g)), F.lit(g)) for g in grams]))
    index = stored(texts.select("text_key", low).select("text_key", F.explode(held).alias("gram")).distinct(), "trigram-index")
    terms = [F.struct(F.lit(k).alias("kind"), F.lit(n).alias("n"), F.lit(len(s)).alias("size"), F.array(*map(F.lit, s)).alias("grams")) for k, n, s in queries]
    asked = index.select("text_key", "gram", F.explode(F.array(*terms)).alias("q")).filter(F.array_contains("q.grams", F.col("gram")))
    whole = asked.groupBy("text_key", "q.kind", "q.n", "q.size").agg(F.count("*").alias("found")).filter("found = size")
    return whole.groupBy("text_key").agg(F.collect_set("kind").alias("kinds"))


def _spans(rule: Rule, order: int) -> Column:
    """Start and end of the rule's matches, from the lengths of the matches and of what lies between them."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    found = F.arrays_zip(
        F.transform(F.split(text, rule.pattern), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("value"),
    )
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.coalesce(x["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        spans = F.when(x["value"] >= rule.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    spans = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])
    return F.when(text.rlike(rule.pattern), spans).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` as column ``row``, its ``text``, and ``spans``: start, rank, end and kind, in order."""
    texts = docs.select(F.struct("*").alias("row"), whole_text(docs["text"]).alias("text")).withColumn("text_key", F.xxhash64("text"))
    left = sent_if_small(stored(candidates(texts, rules), "secret-candidates"))
    joined = texts.join(left, "text_key", "left")
    spans = []
    for order, rule in enumerate(rules):
        found = _spans(rule, order)
        if all(trigram_query(rule.pattern)):
            found = F.when(F.array_contains("kinds", F.lit(rule.kind)), found).otherwise(F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>"))
        spans.append(found)
    return joined.select("row", "text", F.array_sort(F.concat(*spans)).alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; ``n_chars`` follows the text."""

    def add(state: Column, x: Column) -> Column:
        between = F.substring(F.col("text"), state["at"] + 1, x["start"] - state["at"])
        inside = x["start"] < state["at"]
        out = F.when(inside, state["out"]).otherwise(F.concat(state["out"], between, F.lit(mask)))
        return F.struct(F.greatest(state["at"], x["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("spans", start, add, lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    found = find_secrets(docs).select("row", F.when(F.size("spans") > 0, clean).alias("clean"))
    changed = {"text": F.coalesce("clean", "row.text"), "n_chars": F.when(F.col("clean").isNotNull(), F.length("clean")).otherwise(F.col("row.n_chars"))}
    return found.select(*[(changed[c].cast(t) if c in changed else F.col("row")[c]).alias(c) for c, t in docs.dtypes])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    spans = F.col("spans")
    kinds = F.transform(spans, lambda x: x["kind"])
    count = [(F.size(kinds) - F.size(F.array_remove(kinds, r.kind))).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES]
    base = F.filter(spans, lambda x: x["rank"] < len(BASE_RULES))
    return find_secrets(documents(spark, tables_dir)).select(
        F.col("row.doc_id").alias("doc_id"), *count, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans")
    )
