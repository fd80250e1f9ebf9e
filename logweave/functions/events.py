"""Spark listener events carried as JSON text, parsed into declared fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The eleven standard listener event types that event counts always report.
STANDARD_EVENT_TYPES = (
    "SparkListenerLogStart",
    "SparkListenerBlockManagerAdded",
    "SparkListenerEnvironmentUpdate",
    "SparkListenerApplicationStart",
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "SparkListenerTaskStart",
    "SparkListenerTaskEnd",
    "SparkListenerStageCompleted",
    "SparkListenerJobEnd",
    "SparkListenerApplicationEnd",
)

APPLICATION_START = "SparkListenerApplicationStart"
APPLICATION_END = "SparkListenerApplicationEnd"
TASK_START = "SparkListenerTaskStart"
TASK_END = "SparkListenerTaskEnd"
JOB_START = "SparkListenerJobStart"
JOB_END = "SparkListenerJobEnd"
EXECUTOR_ADDED = "SparkListenerExecutorAdded"
EXECUTOR_REMOVED = "SparkListenerExecutorRemoved"

# Flat column name -> (path in the JSON object, type). Everything else in a message is skipped.
EVENT_FIELDS = {
    "event": ('["Event"]', "string"),
    "stage_id": ('["Stage ID"]', "bigint"),
    "task_id": ('["Task Info"]["Task ID"]', "bigint"),
    "launch_time": ('["Task Info"]["Launch Time"]', "bigint"),
    "finish_time": ('["Task Info"]["Finish Time"]', "bigint"),
    "executor_id": ('["Task Info"]["Executor ID"]', "string"),
    "host": ('["Task Info"]["Host"]', "string"),
    "failed": ('["Task Info"]["Failed"]', "boolean"),
    "end_reason": ('["Task End Reason"]["Reason"]', "string"),
    "app_id": ('["App ID"]', "string"),
    "app_name": ('["App Name"]', "string"),
    "app_timestamp": ('["Timestamp"]', "bigint"),
    "app_user": ('["User"]', "string"),
    "named_executor_id": ('["Executor ID"]', "string"),
    "total_cores": ('["Executor Info"]["Total Cores"]', "bigint"),
    "job_id": ('["Job ID"]', "bigint"),
    "job_stage_ids": ('["Stage IDs"]', "array<bigint>"),
    "submission_time": ('["Submission Time"]', "bigint"),
    "completion_time": ('["Completion Time"]', "bigint"),
}


#: How the variant type names a value that fits each column type. Numbers never fit text, nor text numbers.
STORED_TYPES = {"string": ["STRING"], "bigint": ["BIGINT"], "boolean": ["BOOLEAN"],
                "array<bigint>": ["ARRAY<BIGINT>", "ARRAY<VOID>"]}


def _field(record: Column, path: str, kind: str) -> Column:
    """The value at `path` if it is stored as `kind`, else null."""
    stored = F.schema_of_variant(F.try_variant_get(record, path, "variant"))
    return F.when(stored.isin(STORED_TYPES[kind]), F.try_variant_get(record, path, kind))


def parse_events(df: DataFrame, value: str = "value", columns: list[str] | None = None) -> DataFrame:
    """`df` with flat event columns (see EVENT_FIELDS) and `parsed` added, parsing each value once.

    parsed is false for a value that is null, blank or anything but one JSON
    object, and then every field is null. A field that is missing or of another
    type is null on its own; the others keep their values. Of a repeated key the
    last value counts; for that, the session's setting for repeated keys in
    variants is switched on.

    The fields come out of a one-element generator. Filters on them (say, on the
    event name) cannot be pushed below it, where they would parse the text again.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    names = list(EVENT_FIELDS) if columns is None else list(columns)
    text = F.btrim(F.col(value), F.lit(" \t\r\n"))

    def fields(record: Column) -> Column:
        # The parser stops after one complete value. Read as an array, what follows it is invalid or a second element.
        parsed = F.coalesce(record.isNotNull() & text.startswith("{") & text.endswith("}")
                            & F.try_variant_get(record, "$[1]", "variant").isNull(), F.lit(False))
        read = [_field(record, f"$[0]{path}", kind).alias(name) for name, (path, kind) in EVENT_FIELDS.items() if name in names]
        return F.struct(F.when(parsed, F.struct(F.lit(True).alias("found"), *read)).alias("event"), parsed.alias("parsed"))

    record = F.try_parse_json(F.concat(F.lit("["), F.col(value), F.lit("]")))
    tmp = "_event_record"
    with_fields = df.select("*", F.explode(F.transform(F.array(record), fields)).alias(tmp))
    return with_fields.select(*df.columns, *[F.col(f"{tmp}.event.{name}").alias(name) for name in names],
                              F.col(f"{tmp}.parsed").alias("parsed"))


def mentions_any(value: Column | str, names: list[str] | tuple[str, ...]) -> Column:
    """Cheap, exact prefilter: text that can parse to one of `names` must contain it literally.

    JSON may spell letters as \\u escapes, so text holding a "\\u" always passes.
    """
    value = F.col(value) if isinstance(value, str) else value
    cond = value.contains("\\u")
    for n in names:
        cond = cond | value.contains(n)
    return cond
