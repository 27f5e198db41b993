"""Exam-attempt analyses over the ``exam_messages`` topic archive of a folder.

Jobs that store a dataset write it to a new folder under the session's
``spark.checkpoint.dir`` and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from actimetry.plans import assessments as a
from actimetry.sinks.locations import fresh_location
from actimetry.sources.tables import EXAM_MESSAGES, table_path
from actimetry.sources.topics import read_topic, topic_peek

EXAM_TOPIC = "exams"

# Exam used by the single-exam count when none is named.
DEFAULT_EXAM = "Hands-on Shell Scripting"


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_topic(spark, EXAM_TOPIC, parquet_path=table_path(folder, EXAM_MESSAGES))


def _attempts(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    return a.parse_attempts(_log(spark, folder), fields or None)


NAME = "exam_name"
IDS = ("user_exam_id", "exam_name")


def exam_name_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Any ``n`` exam names of attempts, repeats allowed; a preview, not a ranking."""
    return a.exam_name_preview(_attempts(spark, folder, NAME), n=10)


def attempt_count(spark: SparkSession, folder: str) -> DataFrame:
    """``attempt_count``: attempts with a non-NULL exam name."""
    return a.attempt_count(_attempts(spark, folder, NAME))


def distinct_exam_count(spark: SparkSession, folder: str) -> DataFrame:
    """``distinct_exam_count``: distinct non-NULL exam names."""
    return a.distinct_exam_count(_attempts(spark, folder, NAME))


def attempts_per_exam(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts per exam name, largest first; NULL names form a group counted as 0."""
    return a.attempts_per_exam(_attempts(spark, folder, NAME))


def attempts_for_exam(spark: SparkSession, folder: str, exam: str = DEFAULT_EXAM) -> DataFrame:
    """Attempts of exam ``exam`` (exact match); no row when there are none."""
    return a.attempts_for_exam(_attempts(spark, folder, NAME), exam)


def most_common_exams(spark: SparkSession, folder: str) -> DataFrame:
    """Every exam group tied at the highest attempt count."""
    return a.most_common_exams(_attempts(spark, folder, NAME))


def least_common_exams(spark: SparkSession, folder: str) -> DataFrame:
    """Every exam group tied at the lowest attempt count (a NULL-name group counts 0)."""
    return a.least_common_exams(_attempts(spark, folder, NAME))


def questions_with_options(spark: SparkSession, folder: str) -> DataFrame:
    """``question_option``: questions whose ``options`` array is present (empty counts)."""
    return a.questions_with_options(_attempts(spark, folder, "sequences.questions.options.id"))


def perfect_attempt_share(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage of attempts whose ``counts.all_correct`` is true; NULL without attempts."""
    return a.perfect_attempt_share(_attempts(spark, folder, "sequences.counts.all_correct"))


def question_position_results(spark: SparkSession, folder: str) -> DataFrame:
    """Questions per (position, user_result); NULL results are their own value."""
    return a.question_position_results(_attempts(spark, folder, "sequences.questions.user_result"))


def answer_options_flat(spark: SparkSession, folder: str) -> DataFrame:
    """One row per non-NULL answer option of every non-NULL question, with positions."""
    return a.answer_options_flat(
        _attempts(spark, folder, *IDS, "sequences.questions.id", "sequences.questions.options")
    )


def exam_raw_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every exam message as unparsed UTF-8 text in a new Parquet dataset."""
    return a.land_raw_attempts(_log(spark, folder), fresh_location(spark, "exam_raw_archive"))


def exam_score_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write :func:`attempt_scores` as a new Parquet dataset and return it read back."""
    return a.store_attempt_scores(
        _attempts(spark, folder, *IDS, "sequences.counts"), fresh_location(spark, "exam_score_table")
    )


def exam_question_results_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Write :func:`question_results_wide` as a new Parquet dataset and return it read back."""
    return a.store_question_results_wide(
        _attempts(spark, folder, *IDS, "sequences.questions.user_result"),
        fresh_location(spark, "exam_question_results_wide"),
        n=6,
    )


def exam_message_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Messages against parsed and named attempts, in one pass over the topic."""
    return a.message_reconciliation(_log(spark, folder))


def exam_schema_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``(path, json_type)`` in exam messages that are one JSON object, with the messages holding it."""
    return a.schema_discovery(_log(spark, folder))


def exam_topic_peek(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 exam messages by partition, then offset, as text."""
    return topic_peek(_log(spark, folder), n=20)


def exam_attempts_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Store the parsed attempts, nesting included, as a new Parquet dataset."""
    return a.land_attempts(_log(spark, folder), fresh_location(spark, "exam_attempts"))


def exam_inferred_schema(spark: SparkSession, folder: str) -> DataFrame:
    """One row: ``schema``, the type that covers every message that is one JSON object."""
    return a.inferred_schema(_log(spark, folder))


def exam_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts per exam and band of delay between their creation and their message."""
    return a.late_arrivals(_log(spark, folder))


def exam_question_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How hard every exam question is, and how well it separates strong from weak exam takers."""
    return a.question_quality(
        _attempts(spark, folder, NAME, "sequences.questions.id", "sequences.questions.user_result")
    )


def exam_attempts_curated(spark: SparkSession, folder: str) -> DataFrame:
    """A new typed table with one row per exam attempt; unusable messages are stored beside it."""
    return a.curate_attempts(
        _log(spark, folder),
        fresh_location(spark, "exam_attempts_curated"),
        fresh_location(spark, "exam_messages_set_aside"),
    )


def exam_duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts delivered more than once and the longest time between two deliveries in a row."""
    return a.duplicate_deliveries(_log(spark, folder))


def exam_attempts_inferred_land(spark: SparkSession, folder: str) -> DataFrame:
    """Store whole attempts with every key that any message holds; returns them read back, as JSON text."""
    # A session of its own leaves the caller's settings alone: keys may differ only in case, or repeat.
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    exact.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return a.land_whole_attempts(_log(exact, folder), fresh_location(spark, "exam_attempts_whole"))
