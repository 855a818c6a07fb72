"""Students and gradebook rules on hand-made rows (all names and scores are made up)."""

from __future__ import annotations

import pytest

from normkit.plans import gradebook as gb

RECORDS = [
    (1, "Van Dyke, Ann", "CS", "algo (2016), algo (2017), ml (2018)", "80, 90, 70"),
    (2, "Plato", "cs ", "algo (2016)", "55"),
    (3, None, None, "ml (2018), db (2019)", "60"),
    (4, "Lee, Bo", "CS", "ml (2018), db (2019)", "77.5, 80"),
    (5, "Kim, Al", "CS", "ml (2018), db (2019), x (2020)", "1, 2"),
    (6, "Ray,  Jo ", None, None, "5"),
]


@pytest.fixture(scope="module")
def records(spark):
    return spark.createDataFrame(RECORDS, "StudentID bigint, Name string, Degree string, Exams string, Scores string")


def test_impute_example(spark):
    row = (1, "ab1234", "A", "B", "80", "AI_ISSUE", " ", "90", "80", None, None, None, None)
    cols = "row_no bigint, username string, first_name string, last_name string, " + ", ".join(f"{c} string" for c in gb.SCORE_COLUMNS)
    book = spark.createDataFrame([row], cols)
    out = gb.impute_row_mean(book).first()
    assert (out["Hw2"], out["Hw3"]) == (0.0, 62.0)
    assert out["Exam1"] is None
    graded = gb.letter_grade(book).first()
    assert graded["Grade"] is None and graded["LetterGrade"] == "F"


def test_scaling_rounds_half_to_even(spark):
    params = gb.ScoreParams.defaults()
    eights = gb.ScoreParams(params.expected_mean, params.expected_std, {c: 8.0 for c in gb.SCORE_COLUMNS}, params.weight)
    raw = spark.createDataFrame([(1, 1.0, 3.0, -2.0, 9.5, 4.5, None, 0.5, 1.5, 2.5)], "row_key bigint, " + ", ".join(f"{c} double" for c in gb.SCORE_COLUMNS))
    clipped = gb.clip_scores(raw, eights)
    c = clipped.first()
    assert [c[x] for x in gb.SCORE_COLUMNS] == [1.0, 3.0, 0.0, 8.0, 4.0, None, 0.0, 2.0, 2.0]
    users = spark.createDataFrame([(1, "Ann Lee")], "row_key bigint, full_name string")
    scaled = gb.scale_scores(clipped, gb.derive_usernames(users), eights).first()
    assert (scaled["Hw1"], scaled["Hw2"]) == (12.0, 38.0)
    assert scaled["username"] == "an1001"
