"""Game-event pipeline: requests become events, events are parsed, enriched,
split by type, stored, published as a catalog table and summarised per player.

An event is a message of the events topic whose value is one JSON object.
Columns ``Accept``, ``Host``, ``event_type``, ``item`` and ``item_type`` hold
the payload keys of the same exact (case-sensitive) name and ``User_Agent``
holds ``User-Agent``; a missing key or JSON null gives NULL. ``Host`` is the
player. Old-shape events keep their compound ``event_type`` (for example
``purchase_sword``) with NULL items. ``timestamp`` is the message time as UTC
text; a payload key of that name is ignored.

The topic is parsed once per job with ``from_json`` on a declared schema;
every further step is a built-in expression, so the whole pipeline runs in
the JVM with whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actimetry.functions.jsonfns import (
    decoded_value,
    merge_maps,
    parse_json_objects,
    parse_object,
    parse_once,
    set_json_field,
    to_json_with_nulls,
    top_level_keys,
)
from actimetry.functions.timeparts import MICROS_PER_MINUTE, MICROS_PER_SECOND, utc_text
from actimetry.operators.profile import profile_columns
from actimetry.operators.runs import merge_successive
from actimetry.operators.scans import keyed_last_before, keyed_prefix_scan
from actimetry.schemas import GAME_EVENT
from actimetry.sinks.datasets import create_external_table, overwrite_parquet
from actimetry.sinks.locations import fresh_location

EVENT_COLUMNS = ("Accept", "Host", "User_Agent", "event_type", "item", "item_type")
ENRICHED_COLUMNS = ("Accept", "Cache_Control", "Host", "User_Agent", "event_type", "item", "item_type", "timestamp")

# Routes of the game API: path -> (event_type, item, item_type) of a GET.
ROUTES = {
    "/": ("default", None, None),
    "/purchase_a_wooden_sword": ("purchase", "sword", "wood"),
    "/purchase_a_wooden_shield": ("purchase", "shield", "wood"),
    "/upgrade_to_metal_sword": ("upgrade", "sword", "metal"),
    "/upgrade_to_metal_shield": ("upgrade", "shield", "metal"),
    "/sell_a_metal_sword": ("sell", "sword", "metal"),
    "/sell_a_metal_shield": ("sell", "shield", "metal"),
    "/ditch_a_wooden_sword": ("ditch", "sword", "wood"),
    "/ditch_a_wooden_shield": ("ditch", "shield", "wood"),
}

# Routes of the two-route variant of the API: path -> event_type of a GET.
SIMPLE_ROUTES = {
    "/": "default",
    "/purchase_a_sword": "purchase_sword",
}

# Event types stored in their own datasets, and the dataset names.
TYPE_DATASETS = {
    "purchase": "purchases",
    "upgrade": "upgrades",
    "sell": "sales",
    "ditch": "ditch",
    "default": "default_hits",
}

DEFAULT_HOST = "player7.netwave.example"

PLAYER_SUMMARIES = """
WITH counted AS (
  SELECT Host, event_type, item, item_type, count(*) AS frequency
  FROM all_events GROUP BY Host, event_type, item, item_type
)
SELECT Host,
       sum(frequency) AS event_count,
       transform(sort_array(collect_set(struct(event_type))), x -> x.event_type) AS event_types,
       sort_array(collect_set(struct(item, item_type))) AS items,
       sort_array(collect_list(struct(event_type, item, item_type, frequency)) FILTER (
         WHERE event_type IS NOT NULL AND item IS NOT NULL AND item_type IS NOT NULL)) AS activities
FROM counted GROUP BY Host
"""

# Actions on an item that a later delete of the same item can cancel.
CANCELLABLE = ("purchase", "upgrade", "sell", "ditch")


# ------------------------------------------------------------ requests → events


def _route_table(spark, routes: Mapping[str, tuple], columns: str) -> DataFrame:
    rows = [(path, *values) for path, values in routes.items()]
    return spark.createDataFrame(rows, columns)


def requests_to_events(requests: DataFrame, routes: Mapping[str, tuple] = ROUTES) -> DataFrame:
    """``request_id, event``: the event each logged request emits, merged with its headers.

    A GET on a known path emits the route's event; a DELETE emits
    ``event_type = delete`` with the route's item fields; other methods and
    paths emit nothing. The event map holds every header plus ``event_type``,
    ``item`` and ``item_type`` (NULL values kept); a header of one of those
    names wins. The route table is a constant of a few rows, broadcast to the
    request log.
    """
    table = _route_table(
        requests.sparkSession, routes, "path string, route_type string, route_item string, route_item_type string"
    )
    matched = requests.where(F.col("method").isin("GET", "DELETE")).join(F.broadcast(table), "path")
    event_type = F.when(F.col("method") == "DELETE", F.lit("delete")).otherwise(F.col("route_type"))
    fields = F.create_map(
        F.lit("event_type"), event_type,
        F.lit("item"), F.col("route_item"),
        F.lit("item_type"), F.col("route_item_type"),
    )
    return matched.select("request_id", merge_maps(fields, F.col("headers")).alias("event"))


def requests_to_simple_events(requests: DataFrame, routes: Mapping[str, str] = SIMPLE_ROUTES) -> DataFrame:
    """:func:`requests_to_events` for the two-route variant: events carry no item keys."""
    table = requests.sparkSession.createDataFrame(list(routes.items()), "path string, route_type string")
    matched = requests.where(F.col("method").isin("GET", "DELETE")).join(F.broadcast(table), "path")
    event_type = F.when(F.col("method") == "DELETE", F.lit("delete")).otherwise(F.col("route_type"))
    fields = F.create_map(F.lit("event_type"), event_type)
    return matched.select("request_id", merge_maps(fields, F.col("headers")).alias("event"))


def event_messages(events: DataFrame, offset: Column | str = "request_id") -> DataFrame:
    """Keyless messages for the events topic: ``value`` is the event as UTF-8 JSON.

    NULL values are written as explicit ``null``. ``offset`` gives each
    message its position when the topic is archived as Parquet.
    """
    offset_col = F.col(offset) if isinstance(offset, str) else offset
    return events.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(to_json_with_nulls(F.col("event")), "UTF-8").alias("value"),
        offset_col.cast("long").alias("offset"),
    )


# ---------------------------------------------------------------- topic → events


def parse_events(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Events of the topic: the six event columns, plus envelope columns in ``keep``."""
    parsed = parse_json_objects(log, GAME_EVENT, keep=("timestamp", *keep))
    return parsed.select(
        *keep,
        "Accept",
        "Host",
        F.col("`User-Agent`").alias("User_Agent"),
        "event_type",
        "item",
        "item_type",
        utc_text("timestamp").alias("message_time"),
    )


def decode_events(log: DataFrame) -> DataFrame:
    """The six event columns of every message that is one JSON object."""
    return parse_events(log).select(*EVENT_COLUMNS)


def timed_events(log: DataFrame) -> DataFrame:
    """Events with the message time as ``timestamp`` text: the rows of the event table."""
    return parse_events(log).select(*EVENT_COLUMNS, F.col("message_time").alias("timestamp"))


def enrich_events(events: DataFrame) -> DataFrame:
    """Mark every event ``Cache_Control = no-cache`` (replacing any payload value)."""
    return events.withColumn("Cache_Control", F.lit("no-cache")).select(*ENRICHED_COLUMNS)


def no_cache_messages(log: DataFrame) -> DataFrame:
    """Message text with ``Cache-Control`` set to ``no-cache``, every other payload key kept.

    Works on the raw JSON, for consumers that re-publish the messages rather
    than read columns. Returns ``partition, offset, value``; messages that are
    not one JSON object are left out.
    """
    # From a one-element generator, so the edit is not repeated in the filter.
    edited = log.select(
        "partition",
        "offset",
        F.explode(F.array(set_json_field(decoded_value(), "Cache-Control", "no-cache"))).alias("value"),
    )
    return edited.where(F.col("value").isNotNull())


def land_enriched_events(log: DataFrame, path: str) -> DataFrame:
    """Enrich every event and overwrite the all-events dataset at ``path``; returns it read back."""
    return overwrite_parquet(enrich_events(timed_events(log)), path)


def land_all_keys(log: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with every event, one column for each payload key that the topic carries.

    The keys come from the messages themselves, so headers that nobody foresaw
    are kept. Values other than text are stored as JSON text; the last value of
    a repeated key counts; a payload key ``timestamp`` gives way to the message
    time. Returns ``partition``, ``offset``, ``timestamp`` and the map ``event`` of
    what each event holds, read back. Keys may differ only in case, so the
    session of ``log`` must have ``spark.sql.caseSensitive`` set.
    """
    found = key_inventory(log).where(F.col("key_name") != "timestamp").orderBy("key_name")
    keys = [r.key_name for r in found.collect()]
    # The envelope's own columns stay in a struct, whose name no key has.
    envelope = "message"
    while envelope in keys:
        envelope = f"_{envelope}"
    place = ("partition", "offset")
    schema = T.StructType([T.StructField(key, T.StringType()) for key in keys])
    events = parse_once(log, parse_object(decoded_value(), schema), ("timestamp", *place)).where(F.col("doc").isNotNull())
    columns = [F.struct(*place).alias(envelope), utc_text("timestamp").alias("timestamp")]
    stored = overwrite_parquet(events.select(*columns, *(["doc.*"] if keys else [])), path)
    entries = [F.struct(F.lit(key).alias("key"), F.col(_quoted(key)).alias("value")) for key in keys]
    event = F.map_from_entries(F.filter(F.array(*entries), lambda entry: entry["value"].isNotNull())) if keys else F.create_map()
    return stored.select(f"{envelope}.*", "timestamp", event.cast("map<string,string>").alias("event"))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _typed(events: DataFrame, datasets: Mapping[str, str]) -> DataFrame:
    names = F.create_map(*[F.lit(x) for pair in datasets.items() for x in pair])
    return events.where(F.col("event_type").isin(*datasets)).select(
        F.element_at(names, F.col("event_type")).alias("dataset"), *events.columns
    )


def split_events_by_type(events: DataFrame, root: str, datasets: Mapping[str, str] = TYPE_DATASETS) -> DataFrame:
    """Store each event type of ``datasets`` as its own Parquet dataset under ``root``.

    One pass writes every subset (``root/dataset=<name>``, partitioned by the
    dataset name); the static overwrite first clears ``root``, so a type that
    disappears leaves no stale rows. Every subset gets a file with the schema
    alone, so an empty one exists too. Events of other types (``delete``, compound old-shape
    types, NULL) go nowhere. Returns the datasets read back, ``dataset`` first.
    """
    typed = _typed(events, datasets)
    # Static, whatever the session says: a dynamic overwrite keeps folders that get no rows.
    typed.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("dataset").parquet(root)
    spark = events.sparkSession
    empty = spark.createDataFrame([], events.schema)
    for name in datasets.values():
        empty.write.mode("append").parquet(f"{root}/dataset={name}")
    stored = spark.read.schema(typed.schema).parquet(root)
    return stored.select("dataset", *events.columns)


def land_non_default_events(log: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with every event whose type is not exactly ``default``.

    NULL or missing types are kept. Returns the dataset read back.
    """
    events = timed_events(log)
    return overwrite_parquet(events.where(~F.col("event_type").eqNullSafe("default")), path)


def publish_event_table(log: DataFrame, name: str, path: str) -> DataFrame:
    """Publish every event as external catalog table ``name`` stored as Parquet at ``path``.

    The table keeps the payload's own column name ``User-Agent``. Fails if
    the table exists. Returns the table's rows with ``User_Agent``.
    """
    events = timed_events(log).withColumnRenamed("User_Agent", "User-Agent")
    table = create_external_table(events, name, path)
    return table.withColumnRenamed("User-Agent", "User_Agent")


# ------------------------------------------------------------ player summaries


def distinct_hosts(events: DataFrame) -> DataFrame:
    """Distinct players (``Host``), NULL kept as one row."""
    return events.select(F.col("Host").alias("host")).distinct()


def host_events(events: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """All events of player ``host`` (exact match), repeats kept."""
    return events.where(F.col("Host") == host)


def host_event_count(events: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """``event_count``: events of player ``host``."""
    return events.agg(F.count_if(F.col("Host") == host).alias("event_count"))


def host_event_types(events: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Distinct ``event_type`` values of player ``host``, NULL kept."""
    return host_events(events, host).select("event_type").distinct()


def host_items(events: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Distinct ``(item, item_type)`` pairs of player ``host``, ``(NULL, NULL)`` included."""
    return host_events(events, host).select("item", "item_type").distinct()


def event_profile(events: DataFrame) -> DataFrame:
    """Profile of each column of the event table (see :mod:`actimetry.operators.profile`)."""
    labelled = events.select(*EVENT_COLUMNS, "timestamp").withColumnRenamed("User_Agent", "User-Agent")
    return profile_columns(labelled, ["Accept", "Host", "User-Agent", "event_type", "item", "item_type", "timestamp"])


def activity_frequency(events: DataFrame) -> DataFrame:
    """Events per (player, action, item, item type), leaving out events with a NULL in any of them."""
    keys = ["Host", "event_type", "item", "item_type"]
    return (
        events.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("frequency"))
        .orderBy(*keys)
    )


def key_inventory(log: DataFrame) -> DataFrame:
    """Messages holding each top-level key, over messages that are one JSON object."""
    keys = log.select(F.explode(top_level_keys(decoded_value())).alias("key_name"))
    return keys.groupBy("key_name").agg(F.count(F.lit(1)).alias("message_count"))


def player_summaries(spark: SparkSession, path: str) -> DataFrame:
    """What each player did, from the all-events dataset at ``path``.

    The dataset is offered to SQL as the view ``all_events``. One row for each
    ``Host`` (events without one form a row): its events, its distinct event
    types and items, and how often each complete activity occurred. Lists are
    in ascending order, NULL first.
    """
    spark.read.parquet(path).createOrReplaceTempView("all_events")
    # Equal activities are counted first, so a busy player brings few rows to its list.
    return spark.sql(PLAYER_SUMMARIES)


def event_spans(events: DataFrame, gap_minutes: int) -> DataFrame:
    """Spans of play (``Host, first, last, event_count, action_count``): the events of one gap-long slot of the clock.

    These always share a session. So however busy a player is, ordering sees
    one row for each slot.
    """
    at = F.col("event_time")
    single = events.where(F.col("Host").isNotNull()).select(
        "Host",
        at.alias("first"),
        at.alias("last"),
        F.lit(1).alias("event_count"),
        F.coalesce((F.col("event_type") != "default").cast("int"), F.lit(0)).alias("action_count"),
    )
    return _spans_by_slot(single, gap_minutes)


def _spans_by_slot(spans: DataFrame, gap_minutes: int) -> DataFrame:
    slot = F.floor(F.unix_micros("first") / (gap_minutes * MICROS_PER_MINUTE))
    return (
        spans.groupBy("Host", slot.alias("slot"))
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("event_count").alias("event_count"),
            F.sum("action_count").alias("action_count"),
        )
        .drop("slot")
    )


def merge_spans(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Spans that overlap or lie at most ``gap_minutes`` apart, merged into sessions; sessions are spans, too."""
    earlier = Window.partitionBy("Host").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    # An early span can reach beyond the ones after it.
    reach = F.max(F.unix_micros("last")).over(earlier)
    return merge_successive(
        _spans_by_slot(spans, gap_minutes),
        ["Host"],
        lambda before: F.unix_micros("first") - reach <= gap_minutes * MICROS_PER_MINUTE,
        ["event_count", "action_count"],
    )


def session_columns(spans: DataFrame) -> DataFrame:
    """Merged spans as sessions: ``Host, session_start, session_end, event_count, action_count``."""
    return spans.select(
        "Host", F.col("first").alias("session_start"), F.col("last").alias("session_end"), "event_count", "action_count"
    )


def player_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of play of every ``Host``: its events with at most ``gap_minutes`` from one to the next.

    ``events`` are those of :func:`message_events`. ``action_count`` leaves out
    events without a type and ``default`` hits.
    """
    return session_columns(merge_spans(event_spans(events, gap_minutes), gap_minutes))


# ------------------------------------------------------------- applying deletes


def message_events(log: DataFrame) -> DataFrame:
    """Events with the message identity and time: ``topic, partition, offset, event_time``,
    the six event columns and ``timestamp`` text."""
    events = parse_events(log, keep=("topic", "partition", "offset", "timestamp"))
    return events.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("event_time"),
        *EVENT_COLUMNS,
        F.col("message_time").alias("timestamp"),
    )


def without_retries(events: DataFrame, log: DataFrame, seconds: int = 2) -> DataFrame:
    """``events`` of :func:`message_events` without producer retries in ``log``, so that a delete sent twice cancels one action.

    A retry repeats the text of another message at most ``seconds`` after it
    (a retry of a retry is one, too). Players repeat themselves later than that.
    Messages are compared by a hash of their text, in slots of time: each one is
    listed in its own slot and, as a possible original, in the next. So no text is shuffled.
    """
    place = ("topic", "partition", "offset")
    width = seconds * MICROS_PER_SECOND
    at = F.unix_micros("timestamp")
    listed = (
        log.where(F.col("value").isNotNull())
        .select(*place, at.alias("at"), F.xxhash64("value").alias("text"), F.explode(F.array(F.lit(0), F.lit(1))).alias("later"))
        .withColumn("slot", F.floor(F.col("at") / width) + F.col("later"))
        # A stored message may itself be there twice; that is no retry.
        .distinct()
    )
    before = F.lag("at").over(Window.partitionBy("text", "slot").orderBy("at", *place))
    retries = listed.withColumn("before", before).where((F.col("later") == 0) & (F.col("at") - F.col("before") <= width))
    return events.join(retries.select(*place), [*place], "left_anti").select(events.columns)


def stage_events(events: DataFrame) -> DataFrame:
    """Write the parsed events once as Parquet in the shared checkpoint folder.

    The range sampling of the scans, the scans themselves and any second
    branch then read the stored rows instead of parsing the topic again.
    """
    spark = events.sparkSession
    staged = fresh_location(spark, "events-for-deletes")
    events.write.parquet(staged)
    return spark.read.parquet(staged)


def item_events(events: DataFrame) -> DataFrame:
    """Deletes, and the actions they can cancel: events of a known player and item."""
    return events.where(
        F.col("Host").isNotNull()
        & F.col("item").isNotNull()
        & F.col("item_type").isNotNull()
        & F.col("event_type").isin("delete", *CANCELLABLE)
    )


def mark_cancelled_actions(events: DataFrame, chunks: int | None = None) -> DataFrame:
    """Item actions of :func:`message_events` with ``cancelled``: whether a later delete undid it.

    Per player and item (``Host, item, item_type``), in message time order
    (then topic, partition and offset), a ``delete`` cancels the latest earlier
    action that is not cancelled yet, like popping a stack; a delete with
    nothing left to cancel does nothing. With a running sum that adds 1 per
    action and subtracts 1 per delete, an action is cancelled exactly when
    the running sum later drops below its own value, so the stack never has
    to be replayed row by row. The running sums come from
    :func:`actimetry.operators.scans.keyed_prefix_scan`, which splits busy
    players across tasks.
    """
    keys = ["Host", "item", "item_type"]
    matchable = item_events(events).withColumn(
        "_step", F.when(F.col("event_type") == "delete", F.lit(-1)).otherwise(F.lit(1))
    )
    scanned = keyed_prefix_scan(matchable, keys, ["event_time", "topic", "partition", "offset"], "_step", chunks)
    actions = scanned.where(F.col("_step") == 1)
    return actions.select(
        *events.columns,
        F.coalesce(F.col("later_min") < F.col("prefix_sum"), F.lit(False)).alias("cancelled"),
    )


def apply_deletes(events: DataFrame, chunks: int | None = None) -> DataFrame:
    """The event log after deletes take effect: deletes and the actions they cancel are removed.

    Default hits, old-shape events and events without a player or item pass
    through unchanged.
    """
    events = stage_events(events)
    marked = mark_cancelled_actions(events, chunks)
    kept_actions = marked.where(~F.col("cancelled")).select(*events.columns)
    matchable = (
        F.col("Host").isNotNull()
        & F.col("item").isNotNull()
        & F.col("item_type").isNotNull()
        & F.col("event_type").isin(*CANCELLABLE)
    )
    others = events.where(~F.col("event_type").eqNullSafe("delete") & ~F.coalesce(matchable, F.lit(False)))
    return kept_actions.unionByName(others).drop("event_time", "topic")


def delete_audit(events: DataFrame, chunks: int | None = None) -> DataFrame:
    """For every delete of a player's item, the action it cancelled, if any.

    Returns ``partition, offset, Host, item, item_type, timestamp`` of the
    delete and ``cancelled_partition, cancelled_offset`` of the action it
    undid (NULL when there was nothing left to cancel). With running sums as
    in :func:`mark_cancelled_actions`, a delete whose running sum is ``s``
    cancels the latest earlier action whose running sum is ``s + 1``; that
    lookup is :func:`actimetry.operators.scans.keyed_last_before` per
    (player, item, level), which keeps busy players spread over tasks.
    """
    keys = ["Host", "item", "item_type"]
    order = ["event_time", "topic", "partition", "offset"]
    matchable = item_events(events).withColumn(
        "_step", F.when(F.col("event_type") == "delete", F.lit(-1)).otherwise(F.lit(1))
    )
    scanned = keyed_prefix_scan(matchable, keys, order, "_step", chunks)
    is_delete = F.col("_step") == -1
    levelled = scanned.select(
        *keys,
        *order,
        "timestamp",
        "_step",
        F.when(is_delete, F.col("prefix_sum") + 1).otherwise(F.col("prefix_sum")).alias("_level"),
        F.when(~is_delete, F.struct(F.col("partition").alias("p"), F.col("offset").alias("o"))).alias("_action"),
    )
    found = keyed_last_before(levelled, [*keys, "_level"], order, "_action", chunks)
    return found.where(F.col("_step") == -1).select(
        "partition",
        "offset",
        *keys,
        "timestamp",
        F.col("last_before.p").alias("cancelled_partition"),
        F.col("last_before.o").alias("cancelled_offset"),
    )
