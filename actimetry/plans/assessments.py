"""Exam-attempt analyses over messages of the exam topic.

An attempt is a message whose value is one JSON object (see
:data:`actimetry.schemas.ATTEMPT`); redelivered copies stay separate
attempts, since the topic carries no person id and the analyses count
attempts. ``exam_name`` is compared exactly and a NULL name is its own group.

Each message is parsed once with a declared schema (``from_json``): no
schema inference pass and no Python worker. Long-lived pipelines should land
the parsed attempts as Parquet once (:func:`land_attempts`) and point the
analyses at that dataset, whose nested columns Parquet then prunes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actimetry.functions.jsonfns import (
    decoded_value,
    is_one_object,
    is_parsed_object,
    parse_json_objects,
    parse_object,
    parse_once,
)
from actimetry.functions.jsonpaths import paths_in_batches
from actimetry.sources.json_inference import inferred_schema as inferred_json_schema
from actimetry.sources.json_inference import read_whole_objects
from actimetry.operators.ranking import rows_at_extreme
from actimetry.operators.shares import percentage_expr
from actimetry.schemas import ATTEMPT, prune_schema
from actimetry.sinks.datasets import write_new_parquet

COUNT_FIELDS = ("all_correct", "correct", "incomplete", "incorrect", "submitted", "total", "unanswered")


def parse_attempts(log: DataFrame, fields: tuple[str, ...] | None = None) -> DataFrame:
    """Attempts: the messages of ``log`` whose value is one JSON object, parsed.

    ``fields`` (dotted paths such as ``"sequences.counts"``) limits parsing to
    what an analysis reads; other values are skipped, not built. Every
    message is still checked to be one JSON object.
    """
    schema = ATTEMPT if fields is None else prune_schema(ATTEMPT, fields)
    return parse_json_objects(log, schema)


def land_raw_attempts(log: DataFrame, path: str) -> DataFrame:
    """Archive every message as unparsed UTF-8 text in a new Parquet dataset at ``path``.

    One row per message, broken or repeated ones included; only ``value`` is
    kept. Fails if ``path`` exists. Returns the archive read back.
    """
    return write_new_parquet(log.select(decoded_value().alias("value")), path)


def land_attempts(log: DataFrame, path: str) -> DataFrame:
    """Store the parsed attempts, nesting included, as a new Parquet dataset."""
    return write_new_parquet(parse_attempts(log), path)


def inferred_schema(log: DataFrame) -> DataFrame:
    """One row: ``schema``, the type that covers every message that is one JSON object.

    For checking the declared attempt schema against what the topic carries.
    """
    return inferred_json_schema(log)


def exam_name_preview(attempts: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` exam names of attempts, repeats allowed; a preview, not a ranking."""
    return attempts.select("exam_name").limit(n)


def attempt_count(attempts: DataFrame) -> DataFrame:
    """``attempt_count``: attempts with a non-NULL exam name."""
    return attempts.agg(F.count("exam_name").alias("attempt_count"))


def distinct_exam_count(attempts: DataFrame) -> DataFrame:
    """``distinct_exam_count``: distinct non-NULL exam names."""
    return attempts.agg(F.count_distinct("exam_name").alias("distinct_exam_count"))


def _per_exam(attempts: DataFrame) -> DataFrame:
    # count(exam_name) makes the NULL group's count 0.
    return attempts.groupBy("exam_name").agg(F.count("exam_name").alias("exam_count"))


def attempts_per_exam(attempts: DataFrame) -> DataFrame:
    """Attempts per exam name, largest first; NULL names form a group counted as 0."""
    return _per_exam(attempts).orderBy(F.desc("exam_count"), F.asc_nulls_first("exam_name"))


def attempts_for_exam(attempts: DataFrame, exam: str) -> DataFrame:
    """Attempts of exam ``exam`` (exact match); no row when there are none."""
    return _per_exam(attempts.where(F.col("exam_name") == exam))


def most_common_exams(attempts: DataFrame) -> DataFrame:
    """Every exam group tied at the highest attempt count."""
    return rows_at_extreme(_per_exam(attempts), "exam_count", "max")


def least_common_exams(attempts: DataFrame) -> DataFrame:
    """Every exam group tied at the lowest attempt count (a NULL-name group counts 0)."""
    return rows_at_extreme(_per_exam(attempts), "exam_count", "min")


def questions_with_options(attempts: DataFrame) -> DataFrame:
    """``question_option``: questions whose ``options`` array is present (empty counts).

    Counted inside each attempt with a higher-order filter, so no row is
    generated per question.
    """
    questions = F.col("sequences.questions")
    with_options = F.when(
        questions.isNotNull(), F.size(F.filter(questions, lambda q: q["options"].isNotNull()))
    )
    return attempts.agg(F.coalesce(F.sum(with_options), F.lit(0)).cast("long").alias("question_option"))


def perfect_attempt_share(attempts: DataFrame) -> DataFrame:
    """Percentage of attempts whose ``counts.all_correct`` is true; NULL without attempts."""
    return attempts.agg(percentage_expr(F.col("sequences.counts.all_correct")).alias("percentage"))


def _questions(attempts: DataFrame, *keep: str) -> DataFrame:
    """One row per non-NULL question with its zero-based position."""
    return attempts.select(
        *keep, F.posexplode("sequences.questions").alias("question_position", "question")
    ).where(F.col("question").isNotNull())


def question_position_results(attempts: DataFrame) -> DataFrame:
    """Questions per (position, user_result); NULL results are their own value."""
    return (
        _questions(attempts)
        .groupBy(
            F.col("question_position").cast("int").alias("position"),
            F.col("question.user_result").alias("user_result"),
        )
        .agg(F.count(F.lit(1)).alias("question_count"))
    )


def answer_options_flat(attempts: DataFrame) -> DataFrame:
    """One row per non-NULL answer option of every non-NULL question, with positions."""
    options = _questions(attempts, "user_exam_id", "exam_name").select(
        "user_exam_id",
        "exam_name",
        F.col("question_position").cast("int").alias("question_position"),
        F.col("question.id").alias("question_id"),
        F.posexplode("question.options").alias("option_position", "option"),
    )
    return options.where(F.col("option").isNotNull()).select(
        "user_exam_id",
        "exam_name",
        "question_position",
        "question_id",
        F.col("option_position").cast("int").alias("option_position"),
        F.col("option.id").alias("option_id"),
        F.col("option.checked").alias("checked"),
        F.col("option.correct").alias("correct"),
        F.col("option.at").alias("at"),
        F.col("option.submitted").alias("submitted"),
    )


def attempt_scores(attempts: DataFrame) -> DataFrame:
    """Flat score table: the attempt's ids and its ``sequences.counts`` as given."""
    return attempts.select(
        "user_exam_id",
        "exam_name",
        *[F.col(f"sequences.counts.{c}").alias(c) for c in COUNT_FIELDS],
    )


def store_attempt_scores(attempts: DataFrame, path: str) -> DataFrame:
    """Write :func:`attempt_scores` as a new Parquet dataset and return it read back."""
    return write_new_parquet(attempt_scores(attempts), path)


def question_results_wide(attempts: DataFrame, n: int = 6) -> DataFrame:
    """``user_result`` of the first ``n`` question positions as columns ``question_0`` ...

    A missing position, a NULL question or a missing result gives NULL; later
    questions are left out. ``get`` returns NULL past the end of the array.
    """
    questions = F.col("sequences.questions")
    return attempts.select(
        "user_exam_id",
        "exam_name",
        *[F.get(questions, i).getField("user_result").alias(f"question_{i}") for i in range(n)],
    )


def store_question_results_wide(attempts: DataFrame, path: str, n: int = 6) -> DataFrame:
    """Write :func:`question_results_wide` as a new Parquet dataset and return it read back."""
    return write_new_parquet(question_results_wide(attempts, n), path)


def message_reconciliation(log: DataFrame) -> DataFrame:
    """Messages against parsed and named attempts, in one pass over the topic; only a text is a name."""
    # A variant keeps the JSON type, which a string column would lose.
    schema = T.StructType([T.StructField("exam_name", T.VariantType()), T.StructField("user_exam_id", T.StringType())])
    parsed_log = parse_once(log, parse_object(decoded_value(), schema))
    named = F.schema_of_variant(F.col("doc.exam_name")) == "STRING"
    return parsed_log.withColumn("parsed", is_parsed_object(F.col("doc"))).agg(
        F.count(F.lit(1)).alias("message_count"),
        F.count_if(F.col("parsed")).alias("parsed_count"),
        F.count_if(~F.col("parsed")).alias("unparseable_count"),
        F.count_if(F.col("parsed") & named).alias("named_attempt_count"),
        F.count_distinct(F.when(F.col("parsed"), F.col("doc.user_exam_id"))).alias("distinct_user_exam_ids"),
    )


def schema_discovery(log: DataFrame) -> DataFrame:
    """Every ``(path, json_type)`` found in messages that are one JSON object, with
    ``message_count``, the number of messages holding it."""
    text = F.when(F.is_valid_utf8(decoded_value()), decoded_value())
    objects = log.select(text.alias("value")).where(is_one_object(F.col("value")))
    pairs = objects.mapInPandas(paths_in_batches, "path string, json_type string, messages long")
    return pairs.groupBy("path", "json_type").agg(F.sum("messages").alias("message_count"))


def late_arrivals(log: DataFrame) -> DataFrame:
    """Attempts per exam and band of delay between their creation and their message.

    ``exam_share`` is the part of the exam's attempts in the band. A delay on
    a bound belongs to the later band; an attempt without a creation time in
    plain decimal seconds is ``unknown``.
    """
    attempts = parse_json_objects(log, prune_schema(ATTEMPT, ["exam_name", "keen_created_at"]), keep=("timestamp",))
    created = F.when(F.col("keen_created_at").rlike(r"^[0-9]+(\.[0-9]+)?$"), F.col("keen_created_at").try_cast("decimal(38,9)"))
    delay = F.unix_micros("timestamp").cast("decimal(38,9)") / 1_000_000 - created
    band = F.when(delay.isNull(), "unknown").otherwise("7 days or more")
    for hours, name in ((7 * 24, "1 to 7 days"), (24, "1 hour to 1 day"), (1, "under 1 hour")):
        band = F.when(delay < hours * 3600, name).otherwise(band)
    counted = attempts.groupBy("exam_name", band.alias("delay_band")).agg(F.count(F.lit(1)).alias("attempt_count"))
    of_exam = F.sum("attempt_count").over(Window.partitionBy("exam_name"))
    return counted.withColumn("exam_share", F.col("attempt_count") / of_exam)


def question_quality(attempts: DataFrame) -> DataFrame:
    """How hard every question of an exam is, and whether strong exam takers get it right.

    ``correct_share`` is the part of right answers. An answer's rest score is
    the share of right ones among the attempt's other answers; its mean over
    right and over wrong answers tells whether the question separates strong
    from weak attempts. Rest scores are computed inside each attempt, so only
    sums per question are shuffled.
    """
    right = lambda answer: F.coalesce(answer["user_result"] == "correct", F.lit(False))
    answers = attempts.select(
        "exam_name", F.filter("sequences.questions", lambda answer: answer.isNotNull()).alias("answers")
    ).select(
        "exam_name",
        F.size("answers").alias("answered"),
        F.size(F.filter("answers", right)).alias("all_right"),
        F.explode("answers").alias("answer"),
    )
    own = F.col("right").cast("int")
    rest = F.when(F.col("answered") > 1, (F.col("all_right") - own) / (F.col("answered") - 1))
    return (
        answers.where(F.col("answer.id").isNotNull())
        .withColumn("right", right(F.col("answer")))
        .groupBy("exam_name", F.col("answer.id").alias("question_id"))
        .agg(
            F.count(F.lit(1)).alias("answer_count"),
            F.avg(own).alias("correct_share"),
            F.avg(F.when(F.col("right"), rest)).alias("rest_score_if_right"),
            F.avg(F.when(~F.col("right"), rest)).alias("rest_score_if_wrong"),
        )
    )


#: The last microsecond that dates of four-digit years can hold.
LAST_MICROS = 253_402_300_799_999_999


def _epoch_time(text: Column) -> Column:
    """Decimal epoch seconds as a timestamp, cut to microseconds; NULL for other text."""
    parts = r"^(\d{1,12})(?:\.(\d+))?$"
    fraction = F.rpad(F.substring(F.regexp_extract(text, parts, 2), 1, 6), 6, "0")
    micros = F.concat(F.regexp_extract(text, parts, 1), fraction).try_cast("long")
    return F.when(text.rlike(parts) & (micros <= LAST_MICROS), F.timestamp_micros(micros))


def _utc_time(text: Column) -> Column:
    """Text such as ``2024-01-06T14:04:46.117Z`` as a timestamp; NULL for other text."""
    return F.when(text.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z$"), text.try_cast("timestamp"))


#: Columns of the curated table of attempts.
CURATED_COLUMNS = (
    "user_exam_id",
    "base_exam_id",
    "exam_name",
    "started_at",
    "created_at",
    "arrived_at",
    "max_attempts",
    "certification",
    "delivery_count",
)
#: As a variant the id keeps its JSON type: only a text is an id.
_ID = T.StructField("user_exam_id", T.VariantType())


def _user_exam_id(doc: str) -> Column:
    value = F.col(f"{doc}.user_exam_id")
    return F.when(F.schema_of_variant(value) == "STRING", F.nullif(F.try_variant_get(value, "$", "string"), F.lit("")))


def unusable_messages(log: DataFrame) -> DataFrame:
    """``partition``, ``offset`` and unchanged ``value`` of messages that are no attempt with a ``user_exam_id``."""
    parsed = parse_once(log, parse_object(decoded_value(), T.StructType([_ID])), ("partition", "offset", "value"))
    return parsed.where(_user_exam_id("doc").isNull()).select("partition", "offset", "value")


def attempt_deliveries(log: DataFrame) -> DataFrame:
    """One typed row for each message that is an attempt: the curated columns with its ``partition`` and ``offset``.

    Values that can't be read as their type are NULL.
    """
    fields = [f for f in ATTEMPT.fields if f.name not in ("sequences", "user_exam_id")]
    schema = T.StructType([*fields, _ID])
    copies = parse_once(log, parse_object(decoded_value(), schema), ("timestamp", "partition", "offset"))
    attempts = copies.select("*", _user_exam_id("doc").alias("user_exam_id")).where(F.col("user_exam_id").isNotNull())
    whole = F.regexp_extract("doc.max_attempts", r"^(-?\d+)(?:\.0+)?$", 1)
    certification = F.col("doc.certification")
    return attempts.select(
        "user_exam_id",
        "doc.base_exam_id",
        "doc.exam_name",
        _utc_time(F.col("doc.started_at")).alias("started_at"),
        _epoch_time(F.col("doc.keen_created_at")).alias("created_at"),
        F.col("timestamp").alias("arrived_at"),
        "partition",
        "offset",
        whole.try_cast("int").alias("max_attempts"),
        F.when(certification.isin("true", "false"), certification == "true").alias("certification"),
        F.lit(1).cast("long").alias("delivery_count"),
    )


def merge_deliveries(rows: DataFrame) -> DataFrame:
    """One row for each ``user_exam_id``, from its earliest delivery by time, partition and offset; counts add up."""
    arrival = F.struct("arrived_at", "partition", "offset")
    values = F.struct(*[c for c in rows.columns if c not in ("user_exam_id", "delivery_count")])
    merged = rows.groupBy("user_exam_id").agg(
        F.min_by(values, arrival).alias("first"), F.sum("delivery_count").alias("delivery_count")
    )
    return merged.select("user_exam_id", "first.*", "delivery_count").select(*rows.columns)


def curate_attempts(log: DataFrame, path: str, set_aside_path: str) -> DataFrame:
    """Store one typed row per ``user_exam_id`` at ``path``, and the messages without one at ``set_aside_path``.

    Of redelivered copies the earliest counts (by message time, then partition
    and offset); ``delivery_count`` tells how many there were. Values that
    can't be read as their type are NULL. Messages set aside keep partition,
    offset and their bytes. Both datasets are new; the first is returned read back.
    """
    write_new_parquet(unusable_messages(log), set_aside_path)
    return write_new_parquet(merge_deliveries(attempt_deliveries(log)).select(*CURATED_COLUMNS), path)


def duplicate_deliveries(log: DataFrame) -> DataFrame:
    """Attempts delivered more than once, with the longest time between successive deliveries.

    ``first_arrived_at`` and ``last_arrived_at`` are the earliest and latest
    message times. Deliveries at one time leave no gap.
    """
    copies = attempt_deliveries(log).select("user_exam_id", "arrived_at")
    # Equal times are one step of the sequence, so an attempt repeated at once costs one row.
    moments = copies.groupBy("user_exam_id", "arrived_at").agg(F.count(F.lit(1)).alias("copies"))
    before = F.lag("arrived_at").over(Window.partitionBy("user_exam_id").orderBy("arrived_at"))
    gap = (F.unix_micros("arrived_at") - F.unix_micros(before)) / 1_000_000
    return (
        moments.withColumn("gap", F.coalesce(gap, F.lit(0.0)))
        .groupBy("user_exam_id")
        .agg(
            F.sum("copies").alias("delivery_count"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
            F.max("gap").alias("longest_gap_seconds"),
        )
        .where("delivery_count > 1")
    )


def land_whole_attempts(log: DataFrame, path: str) -> DataFrame:
    """Store every attempt with the nested type found in the messages, as a new dataset at ``path``.

    Keys that nobody foresaw become columns like all others; only keys whose value is null may be lost.
    The session of ``log`` decides whether keys may differ only in case (``spark.sql.caseSensitive``) and
    whether attempts with a repeated key are read, by its last value (``spark.sql.variant.allowDuplicateKeys``).
    Returns ``partition, offset, attempt``, the last as JSON text, read back.
    """
    stored = write_new_parquet(read_whole_objects(log, "attempt", ("partition", "offset")), path)
    return stored.select("partition", "offset", F.to_json("attempt").alias("attempt"))
