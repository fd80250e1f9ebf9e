"""Spark listener events read from a message topic: counts, task durations, applications.

Input is listener_messages(topic, kafka_partition, msg_offset, msg_key,
append_time, value), one JSON listener event per value. A message's event is
its top-level "Event" string; a null, blank, truncated or non-object value has
no event. Every message counts on its own: replays are never removed, and
tasks have no unique key. The application of a message is its msg_key.

Scale notes: JSON parsing is the dominant cost, so each query first keeps only
messages whose raw text can hold the event names it needs (an exact, cheap
substring test; see functions.events.mentions_any) and parses only the fields
it reads. Per-application and per-stage aggregates carry a partial step, so
the one long-running application that produces a large share of all messages
is pre-aggregated in every task before the shuffle; joins back to per-group
figures use the aggregated (small) side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.events import (
    APPLICATION_END, APPLICATION_START, EXECUTOR_ADDED, EXECUTOR_REMOVED, JOB_END, JOB_START, STANDARD_EVENT_TYPES,
    TASK_END, TASK_START, mentions_any, parse_events)
from logweave.operators.relational import (
    above_average, count_difference, fill_missing_counts, filter_contains, missing_keys, row_count, truncated_mean)
from logweave.session import stored

QUANTILE_ACCURACY = 10000


def parse_messages(messages: DataFrame, fields: list[str] | None = None,
                   only: tuple[str, ...] | None = None) -> DataFrame:
    """Messages with parsed event fields added (see functions.events.EVENT_FIELDS) and `parsed`.

    With `only`, messages that cannot be one of those event types are dropped
    before parsing, and the rest are kept only if their event is one of them.
    Messages that already carry the parsed fields (see parsed_messages) are
    not parsed again.
    """
    if "parsed" in messages.columns:
        return messages.filter(F.col("event").isin(*only)) if only else messages
    if only:
        messages = messages.filter(mentions_any("value", only))
    parsed = parse_events(messages, "value", fields)
    return parsed.filter(F.col("event").isin(*only)) if only else parsed


def parsed_messages(messages: DataFrame) -> DataFrame:
    """Every message with all event fields parsed, to store once as a columnar table.

    Every listener query accepts this table in place of the raw messages and
    then reads only the columns it needs, so a data set analysed many times
    pays for JSON parsing once.
    """
    return parse_messages(messages)


# ---- ingest -----------------------------------------------------------------

EVENT_COLUMNS = ["event", "stage_id", "task_id", "launch_time", "finish_time"]


def listener_events(messages: DataFrame) -> DataFrame:
    """The flat events table: one row per message, unparseable ones with null event fields."""
    parsed = parse_messages(messages, EVENT_COLUMNS)
    return parsed.select("topic", "kafka_partition", "msg_offset", "msg_key", "append_time", *EVENT_COLUMNS)


def malformed_listener_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value is null or not one JSON object: kafka_partition, msg_offset, msg_key, value."""
    if "parsed" not in messages.columns:
        messages = parse_events(messages.select("kafka_partition", "msg_offset", "msg_key", "value"), "value", [])
    return messages.filter(~F.col("parsed")).select("kafka_partition", "msg_offset", "msg_key", "value")


def write_listener_events(messages: DataFrame, events_path: str, quarantine_path: str) -> None:
    """Write the flat events table and the quarantine of unparseable messages (both Parquet)."""
    _write_apart(messages, ["topic", "kafka_partition", "msg_offset", "msg_key", "append_time", *EVENT_COLUMNS],
                 ["kafka_partition", "msg_offset", "msg_key", "value"], events_path, quarantine_path)


def write_event_logs(lines: DataFrame, events_path: str, quarantine_path: str) -> None:
    """Write event-log lines (app_id, value) as events, one row per line, and unparseable lines apart.

    A line that is not one JSON object keeps its row, with only app_id, and is
    also in the quarantine with its text.
    """
    _write_apart(lines, ["app_id", *EVENT_COLUMNS], ["app_id", "value"], events_path, quarantine_path)


def _write_apart(rows: DataFrame, columns: list[str], rejected: list[str], events_path: str, quarantine_path: str) -> None:
    """Parse each row once into a table that keeps only unparseable texts, and write both results from it."""
    parsed = parse_messages(rows, EVENT_COLUMNS).withColumn("value", F.when(~F.col("parsed"), F.col("value")))
    parsed = stored(parsed.select(*dict.fromkeys([*columns, *rejected]), "parsed"), "parsed")
    parsed.select(*columns).write.mode("overwrite").parquet(events_path)
    parsed.filter(~F.col("parsed")).select(*rejected).write.mode("overwrite").parquet(quarantine_path)


# ---- counts -----------------------------------------------------------------

def application_count(messages: DataFrame) -> DataFrame:
    """num_apps: messages whose event is exactly the application-start event."""
    return row_count(parse_messages(messages, ["event"], only=(APPLICATION_START,)), "num_apps")


def application_count_substring(messages: DataFrame) -> DataFrame:
    """num_apps: messages whose raw text mentions the application-start event name anywhere."""
    return row_count(filter_contains(messages, "value", [APPLICATION_START]), "num_apps")


def event_type_counts(messages: DataFrame) -> DataFrame:
    """Messages per event (null for messages without one), the eleven standard types shown at zero."""
    counts = parse_messages(messages, ["event"]).groupBy("event").agg(F.count(F.lit(1)).alias("cnt"))
    return fill_missing_counts(counts, "event", STANDARD_EVENT_TYPES)


def running_task_count(messages: DataFrame) -> DataFrame:
    """running_tasks: task starts minus task ends (not paired by id, so possibly negative)."""
    tasks = parse_messages(messages, ["event"], only=(TASK_START, TASK_END))
    return count_difference(tasks, F.col("event") == TASK_START, F.col("event") == TASK_END, "running_tasks")


def running_tasks_per_application(messages: DataFrame) -> DataFrame:
    tasks = parse_messages(messages, ["event"], only=(TASK_START, TASK_END))
    return tasks.groupBy(F.col("msg_key").alias("app_id")).agg(
        (F.count_if(F.col("event") == TASK_START) - F.count_if(F.col("event") == TASK_END)).alias("running_tasks"))


def event_type_counts_per_application(messages: DataFrame) -> DataFrame:
    parsed = parse_messages(messages, ["event"])
    return parsed.groupBy(F.col("msg_key").alias("app_id"), "event").agg(F.count(F.lit(1)).alias("cnt"))


# ---- task durations -----------------------------------------------------------

TASK_FIELDS = ["event", "stage_id", "task_id", "launch_time", "finish_time", "executor_id", "host", "failed",
               "end_reason"]


def task_ends(messages: DataFrame) -> DataFrame:
    """Task-end messages with their task fields and duration_ms (null unless both times are present)."""
    ends = parse_messages(messages, TASK_FIELDS, only=(TASK_END,))
    return ends.withColumn("duration_ms", F.col("finish_time") - F.col("launch_time"))


def task_durations(messages: DataFrame) -> DataFrame:
    return (task_ends(messages).filter(F.col("duration_ms").isNotNull())
            .select("kafka_partition", "msg_offset", "msg_key", "stage_id", "task_id", "launch_time",
                    "finish_time", "duration_ms"))


def average_task_duration(messages: DataFrame) -> DataFrame:
    """avg_duration_ms: sum of defined durations div their count (0 when none)."""
    mean = truncated_mean(F.sum("duration_ms"), F.count("duration_ms"), F.lit(0).cast("bigint"))
    return task_ends(messages).agg(mean.alias("avg_duration_ms"))


def tasks_longer_than_average(messages: DataFrame) -> DataFrame:
    """Every task end whose duration is strictly above the truncated mean of all durations."""
    ends = task_ends(messages).filter(F.col("duration_ms").isNotNull())
    return above_average(ends, "duration_ms").select("stage_id", "task_id", "launch_time", "duration_ms")


def stage_task_summary(messages: DataFrame) -> DataFrame:
    """Per (application, stage): task ends, failures, truncated mean and maximum duration."""
    ends = task_ends(messages).filter(F.col("stage_id").isNotNull())
    return ends.groupBy(F.col("msg_key").alias("app_id"), "stage_id").agg(
        F.count(F.lit(1)).alias("task_ends"),
        F.count_if(F.col("failed")).alias("failed_tasks"),
        truncated_mean(F.sum("duration_ms"), F.count("duration_ms")).alias("avg_duration_ms"),
        F.max("duration_ms").alias("max_duration_ms"))


def tasks_longer_than_stage_average(messages: DataFrame) -> DataFrame:
    """Task ends slower than the truncated mean of their own (application, stage).

    The per-stage means are an aggregate (one row per stage) joined back on a
    null-safe application key; adaptive execution broadcasts it when its
    measured size allows and otherwise splits skewed partitions.
    """
    ends = (task_ends(messages).filter(F.col("stage_id").isNotNull() & F.col("duration_ms").isNotNull())
            .select(F.col("msg_key").alias("app_id"), "stage_id", "task_id", "launch_time", "duration_ms"))
    means = ends.groupBy("app_id", "stage_id").agg(
        truncated_mean(F.sum("duration_ms"), F.count("duration_ms")).alias("m"))
    joined = ends.join(means.withColumnRenamed("app_id", "m_app").withColumnRenamed("stage_id", "m_stage"),
                       ends["app_id"].eqNullSafe(F.col("m_app")) & (ends["stage_id"] == F.col("m_stage")))
    return (joined.filter(F.col("duration_ms") > F.col("m"))
            .select("app_id", "stage_id", "task_id", "launch_time", "duration_ms"))


def task_failure_reasons(messages: DataFrame) -> DataFrame:
    return (task_ends(messages).groupBy(F.col("end_reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("task_ends")))


def executor_host_task_summary(messages: DataFrame) -> DataFrame:
    return task_ends(messages).groupBy("host").agg(
        F.count(F.lit(1)).alias("task_ends"),
        F.count_if(F.col("failed")).alias("failed_tasks"),
        F.coalesce(F.sum("duration_ms"), F.lit(0)).cast("bigint").alias("total_duration_ms"))


def approx_task_duration_percentiles(messages: DataFrame,
                                     quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate duration percentiles; rank error at most 1/10000 of the durations, values from the data."""
    ends = task_ends(messages).filter(F.col("duration_ms").isNotNull())
    q = ends.agg(F.percentile_approx("duration_ms", list(quantiles), QUANTILE_ACCURACY).alias("q"))
    return q.select(F.inline(F.array(*[
        F.struct(F.lit(p).cast("double").alias("quantile"), F.col("q")[i].cast("bigint").alias("duration_ms"))
        for i, p in enumerate(quantiles)])))


# ---- tasks and applications -------------------------------------------------

def unfinished_tasks(messages: DataFrame) -> DataFrame:
    """Tasks (application, stage, task id) with a start and no end; launch_time = earliest start.

    One grouping per task key over starts and ends together, so the messages
    are read once and no join is needed.
    """
    tasks = (parse_messages(messages, ["event", "stage_id", "task_id", "launch_time"], only=(TASK_START, TASK_END))
             .filter(F.col("msg_key").isNotNull() & F.col("stage_id").isNotNull() & F.col("task_id").isNotNull()))
    started = F.col("event") == TASK_START
    per_task = tasks.groupBy(F.col("msg_key").alias("app_id"), "stage_id", "task_id").agg(
        F.min(F.when(started, F.col("launch_time"))).alias("launch_time"),
        F.count_if(started).alias("starts"), F.count_if(~started).alias("ends"))
    return (per_task.filter((F.col("starts") > 0) & (F.col("ends") == 0))
            .select("app_id", "stage_id", "task_id", "launch_time"))


def application_runtimes(messages: DataFrame) -> DataFrame:
    """Every announced application: name and user of its earliest start, last end, run time.

    Starts are keyed by their App ID and ends by their message key, so one
    grouping over both reads the messages once and needs no join.
    """
    apps = parse_messages(messages, ["event", "app_id", "app_name", "app_user", "app_timestamp"],
                          only=(APPLICATION_START, APPLICATION_END))
    is_start = F.col("event") == APPLICATION_START
    keyed = apps.select(F.when(is_start, F.col("app_id")).otherwise(F.col("msg_key")).alias("key"), "*").filter(
        F.col("key").isNotNull())
    first = F.min(F.when(is_start, F.struct(
        F.col("app_timestamp").isNull().alias("a"), F.col("app_timestamp").alias("ts"),
        F.col("app_name").isNull().alias("b"), F.col("app_name").alias("name"),
        F.col("app_user").isNull().alias("c"), F.col("app_user").alias("user"))))
    per_app = keyed.groupBy("key").agg(
        first.alias("s"), F.max(F.when(~is_start, F.col("app_timestamp"))).alias("end_ms"),
        F.count_if(is_start).alias("starts"))
    return (per_app.filter(F.col("starts") > 0)
            .select(F.col("key").alias("app_id"), F.col("s.name").alias("app_name"),
                    F.col("s.user").alias("app_user"), F.col("s.ts").alias("start_ms"), "end_ms",
                    (F.col("end_ms") - F.col("s.ts")).alias("duration_ms")))


def task_time_by_application(messages: DataFrame) -> DataFrame:
    """Per application: its task ends and their total time, and `first`, its earliest start with the user.

    Starts are keyed by their App ID and task ends by their message key, so a
    start claims its application's tasks wherever it stands among them. Works on
    a batch or, as a running aggregation, on a stream.
    """
    events = parse_messages(messages, ["event", "app_id", "app_user", "app_timestamp", "launch_time", "finish_time"],
                            only=(APPLICATION_START, TASK_END))
    is_start = F.col("event") == APPLICATION_START
    start = F.struct(F.col("app_timestamp").isNull().alias("undated"), F.col("app_timestamp").alias("ts"),
                     F.col("app_user").isNull().alias("unnamed"), F.col("app_user").alias("user"))
    return (events.filter(~is_start | F.col("app_id").isNotNull())
            .groupBy(F.when(is_start, F.col("app_id")).otherwise(F.col("msg_key")).alias("app"))
            .agg(F.min(F.when(is_start, start)).alias("first"), F.count_if(~is_start).alias("task_ends"),
                 F.sum(F.when(~is_start, F.col("finish_time") - F.col("launch_time"))).alias("total_ms")))


def charge_users(applications: DataFrame) -> DataFrame:
    """Sum task_time_by_application by user; applications without a known user share a null one."""
    return (applications.filter(F.col("task_ends") > 0).groupBy(F.col("first.user").alias("app_user"))
            .agg(F.sum("task_ends").alias("task_ends"),
                 F.coalesce(F.sum("total_ms"), F.lit(0)).cast("bigint").alias("total_duration_ms")))


def task_time_per_user(messages: DataFrame) -> DataFrame:
    """Task ends and total task time of the applications that each user started."""
    return charge_users(task_time_by_application(messages))


def merge_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Spans (begin, end) of each key joined where they touch or overlap."""
    earlier = Window.partitionBy(*keys).orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(*keys).orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, 0)
    starts = F.coalesce(F.col("begin") > F.max("end").over(earlier), F.lit(True)).cast("int")
    return (spans.withColumn("starts", starts).withColumn("number", F.sum("starts").over(so_far))
            .groupBy(*keys, "number").agg(F.min("begin").alias("begin"), F.max("end").alias("end")).drop("number"))


SPAN_HOUR_MS = 3_600_000


def application_idle_time(messages: DataFrame) -> DataFrame:
    """Per application (message key): first_ms, last_ms, busy_ms, idle_ms and longest_idle_ms.

    An application is busy while any task runs. Its time reaches from its first known
    time to its last: those of its tasks, its start and its end. Tasks are merged hour
    by hour of their launch first, so an application that ran most of all tasks is
    spread over many, and only what is left of every hour is merged again.
    """
    events = parse_messages(messages, ["event", "launch_time", "finish_time", "app_timestamp"],
                            only=(APPLICATION_START, APPLICATION_END, TASK_END)).filter(F.col("msg_key").isNotNull())
    tasks = (events.filter((F.col("event") == TASK_END) & (F.col("finish_time") > F.col("launch_time")))
             .select(F.col("msg_key").alias("app_id"), F.floor(F.col("launch_time") / SPAN_HOUR_MS).alias("hour"),
                     F.col("launch_time").alias("begin"), F.col("finish_time").alias("end")))
    busy = merge_spans(merge_spans(tasks, ["app_id", "hour"]).drop("hour"), ["app_id"])
    before = F.lag("end").over(Window.partitionBy("app_id").orderBy("begin"))
    named = events.filter(F.col("event").isin(APPLICATION_START, APPLICATION_END) & F.col("app_timestamp").isNotNull())
    # A start or end is a span without length, and no gap is known before it.
    known = busy.withColumn("gap", F.col("begin") - before).withColumn("busy", F.lit(True)).unionByName(
        named.select(F.col("msg_key").alias("app_id"), F.col("app_timestamp").alias("begin"), F.col("app_timestamp").alias("end"),
                     F.lit(None).cast("bigint").alias("gap"), F.lit(False).alias("busy")))
    at_work = lambda column: F.when(F.col("busy"), column)
    times = known.groupBy("app_id").agg(
        F.min("begin").alias("first_ms"), F.max("end").alias("last_ms"),
        F.coalesce(F.sum(at_work(F.col("end") - F.col("begin"))), F.lit(0)).alias("busy_ms"), F.max("gap").alias("gap"),
        F.min(at_work(F.col("begin"))).alias("first_task"), F.max(at_work(F.col("end"))).alias("last_task"))
    whole = F.col("last_ms") - F.col("first_ms")
    longest = F.when(F.col("first_task").isNull(), whole).otherwise(
        F.greatest(F.col("first_task") - F.col("first_ms"), F.col("last_ms") - F.col("last_task"), F.coalesce("gap", F.lit(0))))
    return times.select("app_id", "first_ms", "last_ms", "busy_ms", (whole - F.col("busy_ms")).alias("idle_ms"),
                        longest.alias("longest_idle_ms"))


def task_facts(messages: DataFrame) -> DataFrame:
    """What the messages so far say about each task, for batches and streams alike.

    One row per (app_id, stage_id, task_id) with counts of starts and ends, the smallest
    launch time, and the durations of its ends. The end of an application is a row
    without stage and task, and messages that say nothing about tasks are one row with
    nulls only; every row holds the latest append time of its messages.
    """
    told = (TASK_START, TASK_END, APPLICATION_END)
    brief = messages.select("msg_key", "append_time", F.when(mentions_any("value", told), F.col("value")).alias("value"))
    events = parse_messages(brief, ["event", "stage_id", "task_id", "launch_time", "finish_time"])
    about = F.col("event").isin(*told)
    of_task = about & (F.col("event") != APPLICATION_END) & F.col("msg_key").isNotNull()
    is_start, is_end = F.col("event") == TASK_START, F.col("event") == TASK_END
    took = F.when(is_end, F.col("finish_time") - F.col("launch_time"))
    return (events.groupBy(F.when(about, F.col("msg_key")).alias("app_id"), F.when(of_task, F.col("stage_id")).alias("stage_id"),
                           F.when(of_task, F.col("task_id")).alias("task_id"))
            .agg(F.count_if(is_start).alias("starts"), F.count_if(is_end).alias("ends"),
                 F.min(F.when(is_start, F.col("launch_time"))).alias("launch_time"),
                 F.sum(took).alias("total_ms"), F.count(took).alias("timed"),
                 F.count_if(F.col("event") == APPLICATION_END).alias("app_ends"), F.max("append_time").alias("last_append")))


def overdue_of(facts: DataFrame) -> DataFrame:
    """Tasks of `task_facts` that have run for longer than their stage's mean: see overdue_tasks."""
    now = facts.agg(F.unix_millis(F.max("last_append"))).first()[0]
    means = (facts.groupBy("app_id", "stage_id").agg(truncated_mean(F.sum("total_ms"), F.sum("timed")).alias("stage_mean_ms"))
             .filter(F.col("stage_mean_ms").isNotNull()))
    ended = facts.filter("app_ends > 0").select("app_id").distinct()
    running = facts.filter("starts > 0 AND ends = 0 AND app_id IS NOT NULL AND stage_id IS NOT NULL AND task_id IS NOT NULL")
    return (missing_keys(running, ended, "app_id").join(means, ["app_id", "stage_id"])
            .withColumn("running_ms", F.lit(now).cast("bigint") - F.col("launch_time")).filter("running_ms > stage_mean_ms")
            .select("app_id", "stage_id", "task_id", "launch_time", "running_ms", "stage_mean_ms"))


def overdue_tasks(messages: DataFrame) -> DataFrame:
    """Tasks that still run although their stage's ended tasks took less time on average.

    A task runs if it has started and neither it nor its application has ended,
    whatever the order of the messages. running_ms is the time from its first launch to
    the latest append time of any message.
    """
    return overdue_of(stored(task_facts(messages), "task-facts"))


def executor_utilization(messages: DataFrame) -> DataFrame:
    """Per announced executor: when it ran, its cores, and the share of its core time spent on tasks.

    An executor runs until it is removed, else until its application ends, else
    until the application's last task ends. One grouping per executor reads the
    messages once; the application's own figures are then spread over its
    executors' rows. The share is null unless the executor had core time.
    """
    events = (parse_messages(messages, ["event", "named_executor_id", "total_cores", "app_timestamp", "executor_id",
                                        "launch_time", "finish_time"],
                             only=(EXECUTOR_ADDED, EXECUTOR_REMOVED, APPLICATION_END, TASK_END))
              .filter(F.col("msg_key").isNotNull()))
    of = lambda event, column: F.when(F.col("event") == event, F.col(column))
    busy = F.col("finish_time") - F.col("launch_time")
    executor = F.coalesce(of(EXECUTOR_ADDED, "named_executor_id"), of(EXECUTOR_REMOVED, "named_executor_id"),
                          of(TASK_END, "executor_id"))
    per_executor = events.groupBy(F.col("msg_key").alias("app_id"), executor.alias("executor_id")).agg(
        F.count_if(F.col("event") == EXECUTOR_ADDED).alias("added"),
        F.min(of(EXECUTOR_ADDED, "app_timestamp")).alias("added_ms"),
        F.max(of(EXECUTOR_ADDED, "total_cores")).alias("cores"),
        F.min(of(EXECUTOR_REMOVED, "app_timestamp")).alias("removed_ms"),
        F.max(of(APPLICATION_END, "app_timestamp")).alias("app_end_ms"),
        F.max(of(TASK_END, "finish_time")).alias("last_finish_ms"),
        F.coalesce(F.sum(F.when(F.col("event") == TASK_END, busy)), F.lit(0)).alias("busy_ms"))
    app = Window.partitionBy("app_id")
    timed = per_executor.withColumn("end_ms", F.coalesce(
        "removed_ms", F.max("app_end_ms").over(app), F.max("last_finish_ms").over(app)))
    core_ms = F.col("cores").cast("double") * (F.col("end_ms") - F.col("added_ms"))
    return (timed.filter(F.col("executor_id").isNotNull() & (F.col("added") > 0))
            .select("app_id", "executor_id", "added_ms", "end_ms", "cores", "busy_ms",
                    F.when(core_ms > 0, F.col("busy_ms") / core_ms).alias("utilization")))


def job_task_summary(messages: DataFrame) -> DataFrame:
    """Per started job: its run time, and the tasks, failures and task time of all stages it lists.

    Task ends are summed per stage before they meet the jobs, so the join pairs
    one row per stage with each job that lists it.
    """
    jobs = (parse_messages(messages, ["event", "job_id", "job_stage_ids", "submission_time", "completion_time"],
                           only=(JOB_START, JOB_END))
            .filter(F.col("msg_key").isNotNull() & F.col("job_id").isNotNull()))
    started = F.col("event") == JOB_START
    listed = (jobs.select(F.col("msg_key").alias("app_id"), "job_id", started.alias("started"),
                          F.when(started, F.col("submission_time")).alias("submitted"),
                          F.when(~started, F.col("completion_time")).alias("completed"),
                          F.explode_outer(F.when(started, F.col("job_stage_ids"))).alias("stage_id"))
              .groupBy("app_id", "job_id", "stage_id")
              .agg(F.max("started").alias("started"), F.min("submitted").alias("submitted"),
                   F.max("completed").alias("completed")))
    per_stage = stage_task_totals(messages)
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias(column)
    return (listed.join(per_stage, ["app_id", "stage_id"], "left").groupBy("app_id", "job_id")
            .agg(F.max("started").alias("started"), F.min("submitted").alias("submitted_ms"),
                 F.max("completed").alias("completed_ms"), F.count("stage_id").alias("stages"),
                 total("task_ends"), total("failed_tasks"), total("task_time_ms"))
            .filter("started")
            .select("app_id", "job_id", "submitted_ms", "completed_ms",
                    (F.col("completed_ms") - F.col("submitted_ms")).alias("duration_ms"),
                    "stages", "task_ends", "failed_tasks", "task_time_ms"))


def stage_task_totals(messages: DataFrame) -> DataFrame:
    """Task ends, failures and total task time per (application, stage)."""
    ends = task_ends(messages).filter(F.col("msg_key").isNotNull() & F.col("stage_id").isNotNull())
    return ends.groupBy(F.col("msg_key").alias("app_id"), "stage_id").agg(
        F.count(F.lit(1)).alias("task_ends"), F.count_if(F.col("failed")).alias("failed_tasks"),
        F.sum("duration_ms").alias("task_time_ms"))


def task_end_counts_per_minute(messages: DataFrame) -> DataFrame:
    """Task ends per UTC minute of their finish time (ends without a finish time left out)."""
    ends = task_ends(messages).filter(F.col("finish_time").isNotNull())
    return (ends.groupBy(F.window(F.timestamp_millis("finish_time"), "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).alias("task_ends"))
            .select(F.col("w.start").alias("window_start"), "task_ends"))


def message_counts_per_application(messages: DataFrame) -> DataFrame:
    """Messages per msg_key (null as one group), unparseable and replayed ones included."""
    return messages.groupBy("msg_key").agg(F.count(F.lit(1)).alias("messages"))


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Groups of two or more messages with equal key and value (nulls equal): copies, first append time."""
    return (messages.groupBy("msg_key", "value")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("append_time").alias("first_append_time"))
            .filter(F.col("copies") > 1))
