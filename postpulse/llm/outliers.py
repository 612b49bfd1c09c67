"""Quality rules: fixed limits, then robust multivariate outliers per language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.storage import read_documents, stored

WHITE = r"[ \t-\r]+"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
D = len(STATISTICS)
LOW_BITS = (1 << 31) - 1
SALTS = 32
CHI2_MEDIAN = 4.3515  # of a chi-squared variable with five degrees of freedom


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the five statistics of each whole text; null texts have no words.

    Repeated three-word windows are found inside each row: window hashes are sorted together
    with their positions, and only windows whose hash has an equal neighbour are looked at again.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    inner = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    df = docs.withColumns({
        "_hashes": F.transform(F.when(inner == "", F.array().cast("array<string>"))
                               .otherwise(F.split(inner, WHITE)), lambda w: F.xxhash64(w)),
        "_lines": lines,
        "word_chars": F.length(F.regexp_replace(text, WHITE, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long")})

    def window(i: Column) -> Column:
        return F.xxhash64(F.get("_hashes", i), F.get("_hashes", i + 1), F.get("_hashes", i + 2))

    def twins(sorted_col: str, key) -> Column:
        """Elements whose key equals that of a neighbour."""
        def same(x: Column, i: Column) -> Column:
            return F.coalesce(key(F.get(sorted_col, i - 1)) == key(x), F.lit(False)) | F.coalesce(
                key(F.get(sorted_col, i + 1)) == key(x), F.lit(False))
        return F.filter(sorted_col, same)

    df = df.withColumns({
        "n_words": F.size("_hashes").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.sort_array(F.transform(
            F.slice("_hashes", F.lit(1), F.greatest(F.size("_hashes") - 2, F.lit(0))),
            lambda _, i: window(i).bitwiseAND(F.lit(~LOW_BITS)).bitwiseOR(i.cast("long"))))})
    df = df.withColumn("_near", F.array_sort(F.transform(
        twins("_windows", lambda x: F.shiftright(x, 31)),
        lambda x: F.struct(window(x.bitwiseAND(F.lit(LOW_BITS)).cast("int")).alias("h"),
                           x.bitwiseAND(F.lit(LOW_BITS)).alias("at")))))
    df = df.withColumn("_starts", F.sort_array(F.transform(twins("_near", lambda x: x["h"]), lambda x: x["at"])))
    return df.withColumn("n_repeat_words", F.aggregate(F.transform(
        "_starts", lambda x, i: F.least(F.lit(3), F.coalesce(F.get("_starts", i + 1) - x, F.lit(3))).cast("long")),
        F.lit(0).cast("long"), lambda a, b: a + b)).drop("_hashes", "_lines", "_windows", "_near", "_starts")


def transformed() -> list[Column]:
    """The statistics on scales where ordinary documents spread evenly."""
    words = F.col("n_words")
    return [F.log1p(words), F.log((F.col("word_chars") + 5) / (words + 1)),
            *(F.log(F.col(c) / (words + 50) + 0.05) for c in STATISTICS[2:])]


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Join what is known of each group to its rows, a large group's in many parts."""
    salted = groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.join(salted, ["lang", "source", "salt"])


def _moments(rows: DataFrame) -> DataFrame:
    """Count, mean and covariance of ``x`` per group."""
    sums = [F.avg(F.col("x")[i]).alias(f"m{i}") for i in range(D)]
    products = [F.covar_pop(F.col("x")[i], F.col("x")[j]).alias(f"c{i}{j}") for i in range(D) for j in range(i + 1)]
    return rows.groupBy("lang", "source").agg(F.count("*").alias("n"), *sums, *products)


def _whitened(groups: DataFrame) -> DataFrame:
    """Per group, the mean, the inverse of the covariance's Cholesky factor, and half its log determinant."""
    for i in range(D):
        for j in range(i + 1):
            known = sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            rest = F.col(f"c{i}{j}") - known
            groups = groups.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    for i in range(D):
        for j in range(i, -1, -1):
            known = sum((F.col(f"l{i}{k}") * F.col(f"w{k}{j}") for k in range(j, i)), F.lit(0.0))
            groups = groups.withColumn(f"w{i}{j}", ((1.0 if i == j else 0.0) - known) / F.col(f"l{i}{i}"))
    return groups.select("lang", "source", F.array(*(f"m{i}" for i in range(D))).alias("mean"),
                         sum(F.log(f"l{i}{i}") for i in range(D)).alias("volume"),
                         *(F.array(*(f"w{i}{j}" for j in range(i + 1))).alias(f"row{i}") for i in range(D)))


def _distances(rows: DataFrame, shapes: DataFrame) -> DataFrame:
    """Add each row's squared Mahalanobis distance from its group's centre."""
    parts = [sum(F.col(f"row{i}")[j] * (F.col("x")[j] - F.col("mean")[j]) for j in range(i + 1)) for i in range(D)]
    return (_with_group(rows, shapes)
            .withColumn("distance", sum(p * p for p in parts))
            .drop("mean", "volume", *(f"row{i}" for i in range(D))))


def _starts(rows: DataFrame, floor: float) -> list[DataFrame]:
    """Two first guesses at each group's centre and spread, neither moved far by outliers.

    Both are centred on the medians. One takes the statistics as independent, with their median
    deviations. The other adds how they vary together, from each row's direction alone.
    """
    middle = rows.groupBy("lang", "source").agg(
        F.array(*(F.percentile_approx(F.col("x")[i], 0.5) for i in range(D))).alias("mid"))
    spread = stored(_with_group(rows, middle).groupBy("lang", "source").agg(
        *(F.first("mid")[i].alias(f"m{i}") for i in range(D)),
        *((F.pow(1.4826 * F.percentile_approx(F.abs(F.col("x")[i] - F.col("mid")[i]), 0.5), F.lit(2.0)) + floor
           if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i in range(D) for j in range(i + 1))), "shapes")
    scaled = [(F.col("x")[i] - F.col(f"m{i}")) / F.sqrt(f"c{i}{i}") for i in range(D)]
    length = F.greatest(F.sqrt(sum(u * u for u in scaled)), F.lit(1e-9))
    aimed = _with_group(rows, spread).withColumn("way", F.array(*(u / length for u in scaled)))
    together = stored(aimed.groupBy("lang", "source").agg(
        *(F.first(f"m{i}").alias(f"m{i}") for i in range(D)),
        *((D * F.avg(F.col("way")[i] * F.col("way")[j]) * F.sqrt(F.first(f"c{i}{i}") * F.first(f"c{j}{j}"))
           + (floor if i == j else 0.0)).alias(f"c{i}{j}") for i in range(D) for j in range(i + 1))), "shapes")
    return [_whitened(spread), _whitened(together)]


def _concentrated(rows: DataFrame, shapes: DataFrame, share: float, rounds: int, floor: float, prior: int) -> DataFrame:
    """Estimate centre and covariance anew from the nearest ``share`` of each group, ``rounds`` times."""
    for _ in range(rounds):
        measured = _distances(rows, shapes)
        limits = measured.groupBy("lang", "source").agg(F.percentile_approx("distance", share).alias("limit"))
        nearest = _with_group(measured, limits).where("distance <= limit")
        groups = stored(_moments(nearest), "shapes")
        n = F.col("n")
        common = groups.agg(*(F.sum(n * F.col(c)) / F.sum(n) for c in groups.columns[3:])).toDF(
            *(f"all_{c}" for c in groups.columns[3:]))
        shapes = _whitened(groups.join(F.broadcast(common)).select("lang", "source", *(
            ((n * F.col(c) + prior * F.col(f"all_{c}")) / (n + prior)
             + (floor if c[0] == "c" and c[1] == c[2] else 0.0)).alias(c) for c in groups.columns[3:])))
    return shapes


def robust_shapes(rows: DataFrame, share: float, rounds: int, floor: float, prior: int) -> DataFrame:
    """Minimum covariance determinant estimate per group.

    From each start on, rounds keep the ``share`` of a group's rows that lie nearest and estimate
    anew from them. Of the results a group gets the one with the smallest determinant. Small
    groups lean on the estimate over all rows, which counts as ``prior`` rows. ``floor`` is the
    least variance.
    """
    results = [_concentrated(rows, start, share, rounds, floor, prior) for start in _starts(rows, floor)]
    shape = [c for c in results[0].columns if c not in ("lang", "source")]
    best = results[0].union(results[1]).groupBy("lang", "source").agg(
        F.min_by(F.struct(*shape), "volume").alias("best"))
    return stored(best.select("lang", "source", "best.*"), "shapes")


def judge_quality(docs: DataFrame, share: float = 0.5, rounds: int = 3, floor: float = 0.1,
                  prior: int = 200, cutoff: float = 40.0) -> DataFrame:
    """Reject documents that break a base rule or lie far from their language and source.

    A document fails the base rules with fewer than 50 words, or if over half of its words lie
    in repeated three-word windows. The others are compared with the robust centre and spread
    of their group, estimated from the nearest ``share`` of the documents that passed. At a half,
    junk can't enter the estimate while it is the smaller part. Squared distances are scaled down where
    their median exceeds that of a normal distribution, and those over ``cutoff`` are rejected.

    Returns ``doc_id``, the five statistics, ``base_failed``, ``kept`` and ``distance`` (null
    where the base rules failed), one row per input row. Null texts have no words; null
    languages and sources are groups of their own; other columns are ignored.
    """
    groups = [F.coalesce(F.col(c).cast("string"), F.lit("\0")).alias(c) for c in ("lang", "source")]
    measured = text_measures(docs.select("doc_id", *groups, "text")).drop("text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = stored(measured.withColumns({
        "base_failed": failed, "x": F.array(*transformed()),
        "salt": F.pmod(F.xxhash64("doc_id", "word_chars"), F.lit(SALTS)).cast("int")}), "measures")
    passed = measured.where("not base_failed")
    shapes = robust_shapes(passed.select("lang", "source", "salt", "x"), share, rounds, floor, prior)
    placed = _distances(passed, shapes)
    scales = placed.groupBy("lang", "source").agg(
        F.greatest(F.percentile_approx("distance", 0.5) / CHI2_MEDIAN, F.lit(1.0)).alias("scale"))
    placed = _with_group(placed, scales).withColumn("distance", F.col("distance") / F.col("scale"))
    columns = ["doc_id", *STATISTICS, "base_failed"]
    return placed.select(*columns, (F.col("distance") <= cutoff).alias("kept"), "distance").unionByName(
        measured.where("base_failed").select(*columns, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance")))


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return judge_quality(read_documents(spark, base_dir))
