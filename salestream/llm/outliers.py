"""Quality rules: robust multivariate outliers among text statistics.

Each text becomes a short vector of transformed statistics. For every language and source a
minimum-covariance-determinant estimate finds the centre and spread of the most
concentrated part of its texts, which outliers cannot distort. A text is rejected when its
Mahalanobis distance from that centre is too large. Everything is DataFrame aggregations
and joins on narrow rows; the texts themselves are read once.
"""

from __future__ import annotations

from functools import reduce
from operator import add
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestream.llm.tables import materialize, small
from salestream.llm.text import with_statistics

#: Texts of a group that the estimate may rest on: the most concentrated three quarters.
CORE_SHARE = 0.75
#: Least spread along any statistic. Most groups have none at all in, say, repeated lines.
LEAST_SPREAD = 0.05
#: Pseudo-counts that keep the ratios of short texts near the middle.
PRIOR_WORDS, PRIOR_CHARS, PRIOR_LINES = 20, 100, 5
#: Estimates of up to so many groups are sent to all tasks, so that no group's rows have to meet in one.
BROADCAST_GROUPS = 100_000


def quality_vector() -> list[Column]:
    """Word length, symbols, repeated lines and repeated passages, each on a stable scale."""
    n = lambda name: F.col(name).cast("double")
    return [
        F.log((n("word_chars") + PRIOR_CHARS) / (n("n_words") + PRIOR_WORDS)),
        F.sqrt(n("n_symbols") / (n("word_chars") + PRIOR_CHARS)),
        n("n_dup_lines") / (n("n_lines") + PRIOR_LINES),
        n("n_repeat_words") / (n("n_words") + PRIOR_WORDS),
    ]


def chi_square_quantile(probability: float, freedom: int) -> float:
    """Wilson and Hilferty's approximation."""
    z = NormalDist().inv_cdf(probability)
    return freedom * (1 - 2 / (9 * freedom) + z * (2 / (9 * freedom)) ** 0.5) ** 3


def total(terms: list[Column]) -> Column:
    return reduce(add, terms)


def inverse_factor(cov: list[list[Column]], df: DataFrame) -> DataFrame:
    """Add ``inverse``, the inverse of the covariance's Cholesky factor by rows, and its log-determinant."""
    d = len(cov)
    for i in range(d):
        for j in range(i + 1):
            rest = cov[i][j] - total([F.lit(0.0), *(F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j))])
            df = df.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(LEAST_SPREAD**2))) if i == j else rest / F.col(f"l{j}{j}"))
    for i in range(d):
        for j in range(i + 1):
            inner = total([F.lit(0.0), *(F.col(f"l{i}{k}") * F.col(f"m{k}{j}") for k in range(j, i))])
            df = df.withColumn(f"m{i}{j}", (1.0 if i == j else 0.0 - inner) / F.col(f"l{i}{i}"))
    cells = F.array(*[F.col(f"m{i}{j}") for i in range(d) for j in range(i + 1)])
    spread = total([F.log(F.col(f"l{i}{i}")) for i in range(d)])
    return df.select("grp", "start", "centre", cells.alias("inverse"), spread.alias("spread"))


def squared_distance(d: int) -> Column:
    gap = [F.col("x")[j] - F.col("centre")[j] for j in range(d)]
    cell = lambda i, j: F.col("inverse")[i * (i + 1) // 2 + j]
    return total([F.pow(total([cell(i, j) * gap[j] for j in range(i + 1)]), F.lit(2)) for i in range(d)])


def moments(df: DataFrame, d: int) -> DataFrame:
    """Centre and inverse factor of each group's rows, for each start."""
    x = lambda i: F.col("x")[i]
    sums = df.groupBy("grp", "start").agg(
        F.array(*[F.avg(x(i)) for i in range(d)]).alias("centre"),
        *[F.avg(x(i) * x(j)).alias(f"s{i}{j}") for i in range(d) for j in range(i + 1)],
    )
    ridge = lambda i, j: LEAST_SPREAD**2 if i == j else 0.0
    cov = [[F.col(f"s{i}{j}") - F.col("centre")[i] * F.col("centre")[j] + ridge(i, j) for j in range(i + 1)] for i in range(d)]
    return inverse_factor(cov, sums)


def first_estimates(rows: DataFrame, d: int, groups: int) -> DataFrame:
    """Two starts per group: medians with absolute deviations, and the same with joint signs.

    The second takes its correlations from values squashed by ``tanh``, which bounds what
    any outlier adds.
    """
    middle = rows.groupBy("grp").agg(F.array(*[F.percentile_approx(F.col("x")[i], 0.5) for i in range(d)]).alias("centre"))
    near = rows.join(small(middle, groups, BROADCAST_GROUPS), "grp")
    gap = lambda i: F.col("x")[i] - F.col("centre")[i]
    width = near.groupBy("grp", "centre").agg(
        F.array(*[1.4826 * F.percentile_approx(F.abs(gap(i)), 0.5) + LEAST_SPREAD for i in range(d)]).alias("width")
    )
    squashed = lambda i: F.tanh(gap(i) / F.col("width")[i])
    joint = rows.join(small(width, groups, BROADCAST_GROUPS), "grp").groupBy("grp", "centre", "width").agg(
        *[F.avg(squashed(i) * squashed(j)).alias(f"r{i}{j}") for i in range(d) for j in range(i + 1)]
    )
    own = lambda i: F.col(f"r{i}{i}") + 1e-3
    joint = joint.withColumn("start", F.explode(F.array(F.lit(0), F.lit(1))))

    def cell(i: int, j: int) -> Column:
        scale = F.col("width")[i] * F.col("width")[j]
        return scale if i == j else F.when(F.col("start") == 1, scale * F.col(f"r{i}{j}") / F.sqrt(own(i) * own(j))).otherwise(0.0)

    return inverse_factor([[cell(i, j) for j in range(i + 1)] for i in range(d)], joint)


def group_names(groups: list[str]) -> list[Column]:
    """Names of a row's groups, from that of all rows to the one with equal values in all columns."""
    values = [F.col(c).cast("string").alias(f"c{i}") for i, c in enumerate(groups)]
    return [F.lit("all"), *(F.concat(F.lit(str(k)), F.to_json(F.struct(*values[:k]))) for k in range(1, len(groups) + 1))]


def group_of(groups: list[str], least: int) -> Column:
    """Name the group that judges a row: all columns, or fewer of them where rows are too few."""
    return reduce(lambda wider, k: F.when(F.col(f"_n{k[0]}") >= least, k[1]).otherwise(wider), list(enumerate(group_names(groups)))[1:], F.lit("all"))


def robust_outliers(
    rows: DataFrame, vector: list[Column], groups: list[str], usable: Column | None = None,
    steps: int = 3, least: int = 200, probability: float = 0.999999,
) -> DataFrame:
    """Add ``distance``, the squared robust distance from the row's group, and ``outlier``.

    ``rows`` should be a narrow, stored table, since it is read several times. Groups are the
    combinations of ``groups``; null is a value like any other. A group with fewer than
    ``least`` rows is judged by the next wider one (its first column alone, then all rows),
    whose estimate rests on all of its rows, also those that smaller groups judge.
    Only ``usable`` rows shape the estimates; all rows are judged. Distances are scaled so
    that a group's median is that of a chi-square variable, and rows beyond the quantile
    ``probability`` are outliers. An empty table stays empty. Existing columns named
    ``distance`` and ``outlier`` are replaced.
    """
    d, usable = len(vector), F.lit(True) if usable is None else usable
    rows = rows.drop("distance", "outlier", "x", "grp", "start", "centre", "inverse", "spread")
    sizes = rows.where(usable).groupBy(*groups).agg(F.count("*").alias("_n"))
    for k in range(1, len(groups) + 1):
        part = sizes.groupBy(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(groups[:k])]).agg(F.sum("_n").alias(f"_n{k}"))
        rows = rows.join(part, reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_g{i}")) for i, c in enumerate(groups[:k])]), "left")
        rows = rows.drop(*[f"_g{i}" for i in range(k)])
    rows = rows.withColumn("grp", group_of(groups, least)).withColumn("x", F.array(*vector)).drop(*[f"_n{k}" for k in range(1, len(groups) + 1)])
    rows = materialize(rows, "vectors")
    judges = materialize(rows.select("grp").distinct(), "judges")
    n_groups = judges.count()
    near = lambda table: small(table, n_groups, BROADCAST_GROUPS)
    core = rows.where(usable).select(F.explode(F.array(*group_names(groups))).alias("grp"), "x")
    core = materialize(core.join(near(judges), "grp", "left_semi"), "core")
    estimate = materialize(first_estimates(core, d, n_groups), "estimate")
    for _ in range(steps):
        judged = core.join(near(estimate), "grp").select("grp", "start", "x", squared_distance(d).alias("distance"))
        reach = judged.groupBy("grp", "start").agg(F.percentile_approx("distance", CORE_SHARE).alias("reach"))
        closest = judged.join(near(reach), ["grp", "start"]).where("distance <= reach")
        estimate = materialize(moments(closest, d), "estimate")
    best = estimate.groupBy("grp").agg(F.min_by(F.struct("centre", "inverse"), F.struct("spread", "start")).alias("best")).select("grp", "best.*")
    middle = core.join(near(best), "grp").groupBy("grp").agg(F.percentile_approx(squared_distance(d), 0.5).alias("middle"))
    scale = F.greatest(F.col("middle") / chi_square_quantile(0.5, d), F.lit(1.0))
    judged = rows.join(near(best.join(middle, "grp")), "grp", "left").withColumn("distance", F.coalesce(squared_distance(d) / scale, F.lit(0.0)))
    judged = judged.withColumn("outlier", F.col("distance") > chi_square_quantile(probability, d))
    return judged.drop("x", "grp", "centre", "inverse", "middle")


def judge_quality(documents: DataFrame, keep: list[str], groups: list[str], text: str = "text") -> DataFrame:
    """Judge every text by two plain rules and by its robust distance.

    Returns the columns ``keep`` and ``groups``, the statistics, ``base_failed`` (fewer than
    10 words, or over 20% of words in repeated passages), ``distance``, ``outlier`` and
    ``kept``. Null and empty texts have no words and fail. Repeated rows are judged alike.
    """
    columns = list(dict.fromkeys([*keep, *groups]))
    counted = with_statistics(documents.select(*columns, F.col(text).alias("_whole")), "_whole")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = materialize(
        counted.select(*columns, "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", failed.alias("base_failed")),
        "statistics",
    )
    judged = robust_outliers(rows, quality_vector(), groups, ~F.col("base_failed"))
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.col("outlier"))
