"""Gradebook: clamp, profile, scale, impute and grade score tables.

Score columns are ``Hw1..Hw5`` and ``Exam1..Exam4``. Their parameters (expected mean and
spread, maximum points, weight) come from a small parameter table with one row per column; it is
read once on the driver, where it becomes literal expressions, so no step joins or shuffles on
it. Everything per student is a narrow projection; only summaries aggregate.

All rounding here is half to even on the double value.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normkit.functions.numeric import round_half_even
from normkit.functions.text import first_space_split, strip_ws

HOMEWORK = ["Hw1", "Hw2", "Hw3", "Hw4", "Hw5"]
EXAMS = ["Exam1", "Exam2", "Exam3", "Exam4"]
SCORE_COLUMNS = HOMEWORK + EXAMS
FLAG = "AI_ISSUE"
NUMBER_PATTERN = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)$"

# Default parameters per score column, Hw1..Hw5 then Exam1..Exam4.
DEFAULT_EXPECTED_MEAN = [35, 75, 25, 45, 45, 75, 25, 45, 35]
DEFAULT_EXPECTED_STD = [9, 15, 7, 10, 5, 20, 8, 9, 10]
DEFAULT_MAX_POINTS = [50, 100, 40, 60, 50, 100, 50, 60, 50]
DEFAULT_WEIGHT = [0.05, 0.05, 0.05, 0.05, 0.05, 0.2, 0.2, 0.2, 0.15]

# Letter grades: the lowest rounded grade for each letter; anything lower is F.
LETTER_THRESHOLDS = [("A", 80), ("B", 70), ("C", 50), ("D", 40)]


@dataclass(frozen=True)
class ScoreParams:
    expected_mean: dict[str, float]
    expected_std: dict[str, float]
    max_points: dict[str, float]
    weight: dict[str, float]

    @staticmethod
    def defaults() -> "ScoreParams":
        def z(vals):
            return {c: float(v) for c, v in zip(SCORE_COLUMNS, vals)}

        return ScoreParams(z(DEFAULT_EXPECTED_MEAN), z(DEFAULT_EXPECTED_STD), z(DEFAULT_MAX_POINTS), z(DEFAULT_WEIGHT))

    @staticmethod
    def from_table(params: DataFrame) -> "ScoreParams":
        """Read a ``column_name, expected_mean, expected_std, max_points, weight`` table.

        Only the nine score columns are read and ``column_name`` is unique, so at most nine rows
        reach the driver.
        """
        rows = params.filter(F.col("column_name").isin(SCORE_COLUMNS)).collect()
        by = {r["column_name"]: r for r in rows}
        missing = [c for c in SCORE_COLUMNS if c not in by]
        if missing:
            raise ValueError(f"score parameters missing for {missing}")
        return ScoreParams(
            {c: float(by[c]["expected_mean"]) for c in SCORE_COLUMNS},
            {c: float(by[c]["expected_std"]) for c in SCORE_COLUMNS},
            {c: float(by[c]["max_points"]) for c in SCORE_COLUMNS},
            {c: float(by[c]["weight"]) for c in SCORE_COLUMNS},
        )


def derive_usernames(roster: DataFrame, name_col: str = "full_name", key: str = "row_key") -> DataFrame:
    """``row_key, username, first_name, last_name`` from a full name.

    The name is stripped and split on single spaces: the first piece is the first name, the rest
    the last name. The username is the first two letters of the first name in lower case and a
    number from 1000 to 9998 taken from the row key (``1000 + row_key mod 8999``: stable across runs
    and partitionings, not unique).
    """
    first, rest = first_space_split(F.col(name_col))
    number = (F.lit(1000) + F.pmod(F.col(key), F.lit(8999))).cast("string")
    present = F.col(name_col).isNotNull()
    return roster.select(
        key,
        F.when(present, F.concat(F.lower(first.substr(1, 2)), number)).alias("username"),
        F.when(present, first).alias("first_name"),
        F.when(present, rest).alias("last_name"),
    )


def clip_scores(raw: DataFrame, params: ScoreParams, key: str = "row_key") -> DataFrame:
    """Clamp each score to ``[0, max_points]`` and round to whole points; null stays null."""
    def clip(c: str) -> Column:
        v = F.col(c).cast("double")
        return round_half_even(F.least(F.greatest(v, F.lit(0.0)), F.lit(params.max_points[c])), 0)

    return raw.select(key, *[F.when(F.col(c).isNotNull(), clip(c)).alias(c) for c in SCORE_COLUMNS])


def profile_scores(clipped: DataFrame, params: ScoreParams) -> DataFrame:
    """Mean and sample spread of every score column next to the expected values, in one pass."""
    aggs = []
    for c in SCORE_COLUMNS:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__std")]
    one = clipped.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__mean").alias("m"),
                F.col(f"{c}__std").alias("s"),
                F.lit(params.expected_mean[c]).alias("mt"),
                F.lit(params.expected_std[c]).alias("st"),
            )
            for c in SCORE_COLUMNS
        ]
    )
    return one.select(F.inline(rows)).select(
        "column_name",
        round_half_even(F.col("m"), 2).alias("mean"),
        round_half_even(F.col("s"), 2).alias("std"),
        round_half_even(F.col("mt"), 2).alias("mean_theoretical"),
        round_half_even(F.col("st"), 2).alias("std_theoretical"),
        round_half_even(F.abs(F.col("m") - F.col("mt")), 2).alias("abs_mean_diff"),
        round_half_even(F.abs(F.col("s") - F.col("st")), 2).alias("abs_std_diff"),
    )


def _percent(c: str, params: ScoreParams) -> Column:
    return round_half_even(F.col(c) / F.lit(params.max_points[c]) * F.lit(100.0), 0).alias(c)


def scale_scores(clipped: DataFrame, users: DataFrame, params: ScoreParams, key: str = "row_key") -> DataFrame:
    """Percentages of each column's maximum, attached to the roster by row key (full outer join)."""
    joined = clipped.join(users, key, "full_outer")
    return joined.select(key, "username", "first_name", "last_name", *[_percent(c, params) for c in SCORE_COLUMNS])


def weighted_grade_expr(weights: dict[str, float]) -> Column:
    """Weighted sum in grouped form: consecutive columns of equal weight share one multiplication,
    ``0.05 * (Hw1 + ... + Hw5) + 0.2 * (Exam1 + Exam2 + Exam3) + 0.15 * Exam4`` by default, then
    rounded half to even. A null term gives a null grade."""
    groups: list[tuple[float, list[str]]] = []
    for c in SCORE_COLUMNS:
        if groups and groups[-1][0] == weights[c]:
            groups[-1][1].append(c)
        else:
            groups.append((weights[c], [c]))
    total = None
    for w, cols in groups:
        s = F.col(cols[0])
        for c in cols[1:]:
            s = s + F.col(c)
        term = F.lit(w) * s
        total = term if total is None else total + term
    return round_half_even(total, 0)


def letter_grade_expr(grade: Column) -> Column:
    """A from 80, B from 70, C from 50, D from 40, otherwise (and for a null grade) F."""
    expr = None
    for letter, low in LETTER_THRESHOLDS:
        expr = F.when(grade >= low, F.lit(letter)) if expr is None else expr.when(grade >= low, F.lit(letter))
    return expr.otherwise(F.lit("F"))


def grade_from_points(raw: DataFrame, roster: DataFrame, params: ScoreParams, key: str = "row_key") -> DataFrame:
    """Grades straight from raw points, for rows that have scores: clamp, percent, weight, letter."""
    clipped = clip_scores(raw, params, key)
    users = derive_usernames(roster, key=key)
    pct = clipped.join(users, key, "left").select(key, "first_name", "last_name", *[_percent(c, params) for c in SCORE_COLUMNS])
    graded = pct.withColumn("Grade", weighted_grade_expr(params.weight))
    return graded.select(key, "first_name", "last_name", "Grade", letter_grade_expr(F.col("Grade")).alias("LetterGrade"))


def _flag_count() -> Column:
    """``AI_Count``: how many score cells are exactly ``AI_ISSUE``."""
    flagged = F.filter(F.array(*[F.col(c) for c in SCORE_COLUMNS]), lambda x: x == FLAG)
    return F.size(flagged).cast("bigint").alias("AI_Count")


def flagged_rows(book: DataFrame) -> DataFrame:
    """Rows with at least one cell exactly ``AI_ISSUE``, with how many cells carry it."""
    return (
        book.select("row_no", "username", "first_name", "last_name", _flag_count())
        .filter(F.col("AI_Count") > 0)
    )


def impute_row_mean(book: DataFrame, carry: Sequence[Column] = ()) -> DataFrame:
    """Score cells as numbers: ``AI_ISSUE`` is 0; a blank (null, empty or spaces) takes the mean
    of the same row's other values in its group (homework or exams), zeros included, or stays
    null if the group has none; then every score is rounded. Rows with any other text are left
    out. ``carry`` adds named columns made from the raw cells."""
    def cell(c: str) -> tuple[Column, Column]:
        raw = F.col(c)
        trimmed = strip_ws(raw)
        blank = raw.isNull() | (trimmed == "")
        value = F.when(raw == FLAG, F.lit(0.0)).when(~blank & trimmed.rlike(NUMBER_PATTERN), trimmed.cast("double"))
        invalid = ~blank & (raw != FLAG) & ~trimmed.rlike(NUMBER_PATTERN)
        return value, invalid

    parsed = {c: cell(c) for c in SCORE_COLUMNS}
    any_invalid = F.lit(False)
    for c in SCORE_COLUMNS:
        any_invalid = any_invalid | parsed[c][1]
    df = book.filter(~any_invalid).select(
        "row_no", "username", "first_name", "last_name", *carry, *[parsed[c][0].alias(c) for c in SCORE_COLUMNS]
    )
    kept = [c for c in df.columns if c not in SCORE_COLUMNS]

    def group_mean(cols: list[str]) -> Column:
        present = F.filter(F.array(*[F.col(c) for c in cols]), lambda x: x.isNotNull())
        total = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x)
        return F.try_divide(total, F.size(present).cast("double"))

    means = {"hw": group_mean(HOMEWORK), "ex": group_mean(EXAMS)}
    df = df.withColumn("_hw_mean", means["hw"]).withColumn("_ex_mean", means["ex"])
    filled = [
        round_half_even(F.coalesce(F.col(c), F.col("_hw_mean" if c in HOMEWORK else "_ex_mean")), 0).alias(c)
        for c in SCORE_COLUMNS
    ]
    return df.select(*kept, *filled)


def weighted_grade(book: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    w = weights or ScoreParams.defaults().weight
    return impute_row_mean(book).select("row_no", weighted_grade_expr(w).alias("Grade"))


def letter_grade(book: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    return weighted_grade(book, weights).select("row_no", "Grade", letter_grade_expr(F.col("Grade")).alias("LetterGrade"))


def grade_sheet(book: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Each row's flagged cells, grade and letter in one pass."""
    w = weights or ScoreParams.defaults().weight
    graded = impute_row_mean(book, [_flag_count()]).withColumn("Grade", weighted_grade_expr(w))
    return graded.select(
        "row_no", "username", "first_name", "last_name", "AI_Count", "Grade", letter_grade_expr(F.col("Grade")).alias("LetterGrade")
    )


def gradebook_outliers(book: DataFrame, most: float = 2.0, weights: dict[str, float] | None = None) -> DataFrame:
    """Rows whose grade lies more than ``most`` sample standard deviations from the class mean."""
    graded = grade_sheet(book, weights).select("row_no", "username", "first_name", "last_name", "Grade")
    mean, std = graded.agg(F.avg("Grade"), F.stddev_samp("Grade")).first()
    if not std:  # fewer than two grades, or all equal
        return graded.withColumn("deviations", F.lit(None).cast("double")).filter(F.lit(False))
    away = F.col("Grade") - F.lit(mean)
    return graded.withColumn("deviations", away / F.lit(std)).filter(F.abs(away) > F.lit(most * std))


REPORT_NUMBERS = SCORE_COLUMNS + ["Grade"]


def grade_report(book: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Imputed scores with grade and letter per row (``row_label = 'student'``), then ``mean`` and
    ``std`` rows over the ten numeric columns, rounded to whole numbers."""
    w = weights or ScoreParams.defaults().weight
    imputed = impute_row_mean(book)
    graded = imputed.withColumn("Grade", weighted_grade_expr(w)).withColumn(
        "LetterGrade", letter_grade_expr(F.col("Grade"))
    )
    students = graded.select(F.lit("student").alias("row_label"), *graded.columns)
    aggs = []
    for c in REPORT_NUMBERS:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__std")]
    summary = graded.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(label).alias("row_label"), *[round_half_even(F.col(f"{c}__{label}"), 0).alias(c) for c in REPORT_NUMBERS])
            for label in ("mean", "std")
        ]
    )
    summary_rows = summary.select(F.inline(rows))
    out_cols = ["row_label", "row_no", "username", "first_name", "last_name", *REPORT_NUMBERS, "LetterGrade"]
    return students.unionByName(summary_rows, allowMissingColumns=True).select(*out_cols)
