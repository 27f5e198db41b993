"""Exam-attempt analyses against DuckDB statements on the stored topic archive."""

import pytest

from actimetry.jobs import assessments as jobs
from actimetry.jobs import oracle_sql

NAMES = [
    "attempt_count",
    "distinct_exam_count",
    "attempts_per_exam",
    "attempts_for_exam",
    "most_common_exams",
    "least_common_exams",
    "perfect_attempt_share",
    "questions_with_options",
    "question_position_results",
    "answer_options_flat",
    "exam_score_table",
    "exam_question_results_wide",
    "exam_raw_archive",
    "exam_message_reconciliation",
    "exam_schema_discovery",
    "exam_topic_peek",
    "exam_question_quality",
    "exam_attempts_curated",
    "exam_duplicate_deliveries",
]


def test_name_preview_takes_names_of_attempts(spark, sf_medium):
    preview = [r.exam_name for r in jobs.exam_name_preview(spark, sf_medium).collect()]
    names = {r.exam_name for r in jobs._attempts(spark, sf_medium).select("exam_name").collect()}
    assert len(preview) == 10
    assert set(preview) <= names
