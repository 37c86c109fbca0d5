"""Quality rules: text statistics, and robust multivariate outliers among them.

Per language and source, a minimum-covariance-determinant estimate describes how the statistics of
ordinary documents lie: starting from medians, each step keeps the share ``CORE_SHARE`` of documents
nearest to the current centre and takes mean and covariance from those alone, so that junk cannot
widen the estimate.  A document is an outlier when its Mahalanobis distance exceeds what the
chi-square law allows for ordinary ones.

The estimates are sums and quantiles per group (partial aggregates over rounded values, so one huge
source costs no more memory than a small one).  They are stored between the steps: Spark then knows how
small they are and sends them to the documents, so no task receives a whole source.

Odd input: a NULL text counts as empty; rows are judged one by one, so repeated rows or NULL ids give
repeated verdicts; NULL languages and sources form groups of their own; groups under ``LEAST_GROUP``
documents that pass the fixed rules are pooled by language, then altogether, and what is still smaller
is judged by the estimate over its whole language or, where that is small too, over all documents.
Only when fewer than ``LEAST_GROUP`` documents pass altogether do the fixed rules decide alone.
"""

from __future__ import annotations

from functools import reduce
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.texts import documents, stored, whole_text, words

WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

LEAST_GROUP = 100
CORE_SHARE = 0.75
STEPS = 3
#: Share of ordinary documents that the chi-square law puts beyond the cut.
TAIL = 1e-6
#: Statistics, with the smallest standard deviation that counts as real variation.
VECTOR = {"x_length": 0.05, "x_symbols": 0.05, "x_upper": 0.05, "x_marks": 0.05}
#: Words of ordinary text added to every ratio, so that short texts do not scatter widely.
PRIOR_WORDS = 30


def chi_square(q: float, p: int) -> float:
    """Quantile of the chi-square law with ``p`` degrees of freedom (Wilson and Hilferty)."""
    return p * (1 - 2 / (9 * p) + NormalDist().inv_cdf(q) * (2 / (9 * p)) ** 0.5) ** 3


def _only(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def _covered_words(placed: Column) -> Column:
    """Words covered by windows that occur twice or more; ``placed``: sorted pairs of hash and position."""
    twice = F.filter(
        placed,
        lambda x, k: (x["h"] == F.get(placed, k - 1)["h"]) | (x["h"] == F.get(placed, k + 1)["h"]),
    )
    return F.aggregate(
        F.sort_array(F.transform(twice, lambda x: x["i"])),
        F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
        lambda s, i: F.struct((s["words"] + F.least(F.lit(WINDOW), i - s["last"])).alias("words"), i.alias("last")),
        lambda s: s["words"],
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` as column ``row``, its ``lang`` and ``source``, the base statistics and the vector."""
    text, w, lines = F.col("text"), F.col("w"), F.col("lines")
    split = docs.select(F.struct("*").alias("row"), "lang", "source", whole_text(docs["text"]).alias("text")).select(
        "*", words(text).alias("w"), F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \\t-\\r]")).alias("lines")
    )
    hashed = split.select(
        "*",
        F.when(
            F.size(w) >= WINDOW,
            F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])),
        ).otherwise(F.array().cast("array<bigint>")).alias("windows"),
    )
    windows = F.col("windows")
    placed = F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    counted = hashed.select("*", placed.alias("placed")).select(
        "row", "lang", "source",
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _only(text, "#*$%&|<>").cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.coalesce(_covered_words(F.col("placed")), F.lit(0)).cast("long").alias("n_repeat_words"),
        _only(text, "\\p{Lu}").alias("upper"),
        _only(text, "!?|=_~^+").alias("marks"),
    )
    n = F.col("n_words") + PRIOR_WORDS
    vector = {
        "x_length": F.log((F.col("word_chars") + 5 * PRIOR_WORDS) / n),
        "x_symbols": F.sqrt(F.col("n_symbols") / n),
        "x_upper": F.sqrt(F.col("upper") / n),
        "x_marks": F.sqrt(F.col("marks") / n),
    }
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return counted.select(
        "row", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), *[F.round(x, 3).alias(k) for k, x in vector.items()],
    )


def _with_factor(moments: DataFrame, p: int) -> DataFrame:
    """Adds the lower triangular factor ``l00, l10, l11, ...`` of the covariance ``c00, c10, c11, ...``."""
    for i in range(p):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") - reduce(lambda s, k: s + F.col(f"l{i}{k}") * F.col(f"l{j}{k}"), range(j), F.lit(0.0))
            moments = moments.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    return moments


def _distance(p: int) -> Column:
    """Squared Mahalanobis distance of the vector, by forward substitution with the joined factor."""
    y: list[Column] = []
    for i, x in enumerate(VECTOR):
        rest = reduce(lambda s, k: s + F.col(f"l{i}{k}") * y[k], range(i), F.lit(0.0))
        y.append((F.col(x) - F.col(f"m{i}") - rest) / F.col(f"l{i}{i}"))
    return reduce(lambda a, b: a + b, [v * v for v in y])


def _moments(grouped, p: int) -> DataFrame:
    """Means and covariances of the rows of each group, widened by the least deviations."""
    x, floor = list(VECTOR), list(VECTOR.values())
    means = [F.avg(x[i]).alias(f"m{i}") for i in range(p)]
    covariances = [
        (F.covar_pop(x[i], x[j]) + (floor[i] ** 2 if i == j else 0.0)).alias(f"c{i}{j}") for i in range(p) for j in range(i + 1)
    ]
    return _with_factor(grouped.agg(*means, *covariances), p)


def _group(kind: str, *columns: str) -> Column:
    return F.to_json(F.struct(F.lit(kind).alias("kind"), *columns))


def grouped_key(statistics: DataFrame) -> DataFrame:
    """``(lang, source, grp)``: the group whose estimate judges each pair, a wider one where few documents pass the fixed rules."""
    pairs = statistics.groupBy("lang", "source").agg(F.count_if(~F.col("base_failed")).alias("n"))
    small = F.when(F.col("n") < LEAST_GROUP, F.col("n")).otherwise(0)
    by_lang = pairs.groupBy(F.col("lang").alias("pooled_lang")).agg(F.sum(small).alias("pooled"), F.sum("n").alias("spoken"))
    left = by_lang.agg(F.sum(F.when(F.col("pooled") < LEAST_GROUP, F.col("pooled"))).alias("left"))
    joined = pairs.join(by_lang, F.col("lang").eqNullSafe(F.col("pooled_lang"))).crossJoin(left)
    group = (
        F.when(F.col("n") >= LEAST_GROUP, _group("pair", "lang", "source"))
        .when(F.col("pooled") >= LEAST_GROUP, _group("small of language", "lang"))
        .when(F.col("left") >= LEAST_GROUP, _group("small"))
        .when(F.col("spoken") >= LEAST_GROUP, _group("language", "lang"))
        .otherwise(_group("all"))
    )
    return joined.select("lang", "source", group.alias("grp"))


def group_members(keys: DataFrame) -> DataFrame:
    """``(lang, source, grp)``: the pairs whose documents each group in ``keys`` is estimated from."""
    groups = F.array_distinct(F.array("grp", _group("language", "lang"), _group("all")))
    return keys.select("lang", "source", F.explode(groups).alias("grp")).join(keys.select("grp").distinct(), "grp", "left_semi")


def fit_groups(statistics: DataFrame) -> DataFrame:
    """The estimate of every group: ``lang, source``, centre, factor and the scale of its distances.

    One row per pair of language and source; ``statistics`` should be a stored table, as each step reads it.
    """
    p = len(VECTOR)
    keys = stored(grouped_key(statistics), "outlier-groups")
    members = stored(group_members(keys), "outlier-members")
    on = F.col("s.lang").eqNullSafe(F.col("k.lang")) & F.col("s.source").eqNullSafe(F.col("k.source"))
    rows = statistics.filter(~F.col("base_failed")).alias("s").join(members.alias("k"), on).select("grp", *VECTOR)
    medians = rows.groupBy("grp").agg(
        F.count("*").alias("n"), *[F.percentile(x, F.lit(0.5)).alias(f"m{i}") for i, x in enumerate(VECTOR)]
    )
    start = [F.lit(v if i == j else 0.0).alias(f"l{i}{j}") for i, v in enumerate(VECTOR.values()) for j in range(i + 1)]
    model = stored(medians.filter(F.col("n") >= LEAST_GROUP).select("grp", *[f"m{i}" for i in range(p)], *start), "outlier-estimates")
    # Rounding bounds the number of distinct values, so the quantile is exact in little memory.
    near = F.round(F.log1p(_distance(p)), 3)
    for step in range(STEPS + 1):
        reach = rows.join(model, "grp").groupBy("grp").agg(F.percentile(near, F.lit(CORE_SHARE)).alias("reach"))
        model = stored(model.join(reach, "grp"), "outlier-estimates")
        if step < STEPS:
            core = rows.join(model, "grp").filter(near <= F.col("reach"))
            model = stored(_moments(core.groupBy("grp"), p), "outlier-estimates")
    scale = F.greatest(F.lit(1.0), F.expm1("reach") / chi_square(CORE_SHARE, p))
    factors = [f"l{i}{j}" for i in range(p) for j in range(i + 1)]
    fitted = keys.join(model, "grp").select(
        F.col("lang").alias("fit_lang"), F.col("source").alias("fit_source"),
        *[f"m{i}" for i in range(p)], *factors, scale.alias("scale"),
    )
    return stored(fitted, "outlier-estimates")


def judge(statistics: DataFrame, fitted: DataFrame) -> DataFrame:
    """``statistics`` with ``distance`` (squared; NULL without an estimate) and ``kept``."""
    on = F.col("lang").eqNullSafe(F.col("fit_lang")) & F.col("source").eqNullSafe(F.col("fit_source"))
    p = len(VECTOR)
    judged = statistics.join(fitted, on, "left").withColumn("distance", _distance(p) / F.col("scale"))
    ordinary = F.coalesce(F.col("distance") <= chi_square(1 - TAIL, p), F.lit(True))
    return judged.withColumn("kept", F.when(F.col("base_failed"), False).otherwise(ordinary)).drop(*fitted.columns)


def keep_ordinary(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the fixed rules and are no outliers, with the columns of ``docs``."""
    statistics = stored(text_statistics(docs), "text-statistics")
    return judge(statistics, fit_groups(statistics)).filter("kept").select("row.*")


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    statistics = text_statistics(documents(spark, tables_dir))
    statistics = stored(statistics.select(F.col("row.doc_id").alias("doc_id"), *statistics.drop("row").columns), "text-statistics")
    return judge(statistics, fit_groups(statistics)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
