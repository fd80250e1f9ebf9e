"""Listener-event queries: hand-built messages, then reference SQL over the stored topic."""

from __future__ import annotations

import datetime as dt
import gzip

import pytest

from logweave.functions.events import parse_events
from logweave import jobs
from logweave.plans import listener, reference_sql
from logweave.sources.messages import read_event_logs
from tests.conftest import rows_of

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def task_end(stage, task, launch, finish, failed=False, host="h1", reason="Success"):
    info = f'"Task ID":{task},"Launch Time":{launch},"Host":"{host}","Failed":{str(failed).lower()}'
    if finish is not None:
        info += f',"Finish Time":{finish}'
    return (f'{{"Event":"SparkListenerTaskEnd","Stage ID":{stage},"Task End Reason":{{"Reason":"{reason}"}},'
            f'"Task Info":{{{info}}}}}')


def task_start(stage, task, launch):
    return (f'{{"Event":"SparkListenerTaskStart","Stage ID":{stage},'
            f'"Task Info":{{"Task ID":{task},"Launch Time":{launch},"Finish Time":0}}}}')


# Made-up listener messages: an application whose name mentions another event
# type, a replayed task end, a task end without a finish time, a truncated and
# a null value, spaces after separators, and a task that never ends.
VALUES = [
    ("a1", '{"Event":"SparkListenerApplicationStart","App Name":"SparkListenerTaskEnd-audit","App ID":"a1",'
           '"Timestamp":1000,"User":"u"}'),
    ("a1", '{"Event":"SparkListenerEnvironmentUpdate","Spark Properties":{"x":"SparkListenerApplicationStart"}}'),
    ("a1", task_start(0, 0, 1000)),
    ("a1", task_start(0, 1, 1000)),
    ("a1", task_start(0, 2, 1000)),
    ("a1", task_end(0, 0, 1000, 1100)),
    ("a1", task_end(0, 1, 1000, 1301, failed=True, reason="ExceptionFailure", host="h2")),
    ("a1", task_end(0, 1, 1000, 1301, failed=True, reason="ExceptionFailure", host="h2")),
    ("a1", task_end(1, 5, 1000, None)),
    ("a1", '{"Event": "SparkListenerApplicationEnd", "Timestamp": 5000}'),
    (None, '{"Event":"SparkListenerTaskEnd","Stage ID":0,"Task Info":{"Task ID":9,'),
    (None, None),
    ("a2", '{"Event":"SparkListenerExecutorAdded"}'),
    ("a2", '{"Event":"SparkListenerTaskStart"} tail'),
    ("a2", "   "),
]


@pytest.fixture(scope="module")
def messages(spark):
    rows = [("t", 0, i, k, T0 + dt.timedelta(seconds=i), v) for i, (k, v) in enumerate(VALUES)]
    return spark.createDataFrame(
        rows, "topic string, kafka_partition int, msg_offset long, msg_key string, append_time timestamp, "
              "value string")


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return tuple(rows[0])


def test_counts(messages):
    assert one(listener.application_count(messages)) == (1,)
    assert one(listener.application_count_substring(messages)) == (2,)
    assert one(listener.running_task_count(messages)) == (-1,)
    counts = dict(tuple(r) for r in listener.event_type_counts(messages).collect())
    assert counts["SparkListenerTaskEnd"] == 4 and counts["SparkListenerJobStart"] == 0
    assert counts[None] == 4 and counts["SparkListenerExecutorAdded"] == 1
    assert sum(counts.values()) == len(VALUES) and len(counts) == 13


def test_durations(messages):
    assert one(listener.average_task_duration(messages)) == (234,)
    assert rows_of(listener.tasks_longer_than_average(messages)) == [(0, 1, 1000, 301), (0, 1, 1000, 301)]
    assert rows_of(listener.stage_task_summary(messages)) == [("a1", 0, 3, 2, 234, 301), ("a1", 1, 1, 0, None, None)]
    assert rows_of(listener.task_failure_reasons(messages)) == [("ExceptionFailure", 2), ("Success", 2)]
    hosts = rows_of(listener.executor_host_task_summary(messages))
    assert hosts == [("h1", 2, 0, 100), ("h2", 2, 2, 602)]


def test_applications_and_tasks(messages):
    runtimes = rows_of(listener.application_runtimes(messages))
    assert runtimes == [("a1", "SparkListenerTaskEnd-audit", "u", 1000, 5000, 4000)]
    assert rows_of(listener.unfinished_tasks(messages)) == [("a1", 0, 2, 1000)]
    assert rows_of(listener.running_tasks_per_application(messages)) == [("a1", -1)]


def test_malformed_and_duplicates(messages):
    bad = rows_of(listener.malformed_listener_messages(messages))
    assert [r[1] for r in bad] == [10, 11, 13, 14]
    dups = rows_of(listener.duplicate_messages(messages))
    assert [(d[0], d[2]) for d in dups] == [("a1", 2)]


def test_empty_topic_gives_zero_rows(spark):
    empty = spark.createDataFrame([], "topic string, kafka_partition int, msg_offset long, msg_key string, "
                                      "append_time timestamp, value string")
    assert one(listener.average_task_duration(empty)) == (0,)
    assert one(listener.application_count(empty)) == (0,)
    assert len(listener.event_type_counts(empty).collect()) == 11
    assert [r[1] for r in listener.approx_task_duration_percentiles(empty).collect()] == [None] * 3


SQL_QUERIES = ["ingest_listener_events", "malformed_listener_messages", "application_count",
               "application_count_substring", "event_type_counts", "running_task_count",
               "average_task_duration", "tasks_longer_than_average", "task_durations", "stage_task_summary",
               "tasks_longer_than_stage_average", "running_tasks_per_application",
               "event_type_counts_per_application", "application_runtimes", "unfinished_tasks",
               "task_failure_reasons", "executor_host_task_summary", "duplicate_messages",
               "task_end_counts_per_minute", "message_counts_per_application",
               "executor_utilization", "job_task_summary", "task_time_per_user",
               "application_idle_time", "overdue_tasks"]


def test_duration_percentiles_within_rank_error(spark, sf_mid):
    durations = sorted(r[7] for r in jobs.task_durations(spark, sf_mid).collect())
    n = len(durations)
    for q, value in jobs.approx_task_duration_percentiles(spark, sf_mid).collect():
        positions = [i for i, d in enumerate(durations) if d == value]
        assert positions and min(abs(i - q * n) for i in positions) <= 0.001 * n + 1


def test_event_log_files_run_listener_queries(spark):
    import os
    import tempfile
    from logweave.sources.messages import read_event_log_files
    folder = tempfile.mkdtemp(prefix="eventlog-")
    # Made-up event logs of two applications.
    with open(os.path.join(folder, "app-1"), "w") as f:
        f.write("\n".join(v for k, v in VALUES if k == "a1") + "\n")
    with open(os.path.join(folder, "app-2"), "w") as f:
        f.write('{"Event":"SparkListenerApplicationStart","App ID":"app-2","Timestamp":7}\n'
                + task_start(0, 0, 5) + "\n")
    messages = read_event_log_files(spark, folder)
    assert one(listener.application_count(messages)) == (2,)
    assert rows_of(listener.running_tasks_per_application(messages)) == [("app-1", -1), ("app-2", 1)]
    assert messages.filter("msg_key = 'app-1'").agg({"msg_offset": "max"}).first()[0] == 10


PARSED_ONCE = ["application_count", "event_type_counts", "running_task_count", "average_task_duration",
               "tasks_longer_than_average", "task_durations", "stage_task_summary",
               "tasks_longer_than_stage_average", "running_tasks_per_application",
               "event_type_counts_per_application", "application_runtimes", "unfinished_tasks",
               "task_failure_reasons", "executor_host_task_summary", "malformed_listener_messages",
               "listener_events"]


def test_queries_on_stored_parsed_messages(spark, sf_small):
    import tempfile
    raw = spark.read.parquet(f"{sf_small}/listener_messages.parquet")
    path = tempfile.mkdtemp(prefix="parsed-") + "/messages"
    listener.parsed_messages(raw).write.parquet(path)
    stored = spark.read.parquet(path)
    for name in PARSED_ONCE:
        fn = getattr(listener, name)
        assert rows_of(fn(stored)) == rows_of(fn(raw)), name


def test_only_one_valid_json_object_is_an_event(spark):
    """Texts made up for the test, each with the event and failed flag it should give."""
    cases = {
        '{"Event":"A"} {"Event":"B"}': None, '{"Event":"C"}}': None, "{'Event':'D'}": None, '{"Event":NaN}': None,
        '{"Event":"A"},{"Event":"B"}': None, '[{"Event":"A"}]': None, "5": None, "": None, '{"Event":"G"': None,
        '{"Event":"E","Stage ID":"x","Task Info":{"Task ID":7}}': "E", ' {"Event":"F"}\r\n': "F",
    }
    messages = spark.createDataFrame([(v,) for v in cases], "value string")
    got = {r["value"]: r for r in parse_events(messages).collect()}
    assert {v: r["event"] for v, r in got.items()} == cases
    assert {v for v, r in got.items() if r["parsed"]} == {v for v, event in cases.items() if event}
    mistyped = got['{"Event":"E","Stage ID":"x","Task Info":{"Task ID":7}}']
    assert (mistyped["stage_id"], mistyped["task_id"]) == (None, 7)


def keyed(spark, values):
    """Made-up messages from (key, value) pairs."""
    rows = [("t", 0, i, k, T0, v) for i, (k, v) in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, kafka_partition int, msg_offset long, msg_key string, "
                                       "append_time timestamp, value string")


def on_executor(executor, launch, finish, stage=0):
    return task_end(stage, 1, launch, finish).replace('"Task ID"', f'"Executor ID":"{executor}","Task ID"')


def test_executor_utilization(spark):
    added = '{{"Event":"SparkListenerExecutorAdded","Timestamp":{},"Executor ID":"{}","Executor Info":{{"Total Cores":{}}}}}'
    got = rows_of(listener.executor_utilization(keyed(spark, [
        ("a", added.format(1000, "1", 2)), ("a", added.format(1000, "2", 1)), ("b", added.format(500, "1", 4)),
        ("c", added.format(500, "1", 4)), ("a", on_executor("1", 1000, 1500)), ("a", on_executor("1", 1000, 1500)),
        ("a", '{"Event":"SparkListenerExecutorRemoved","Timestamp":2000,"Executor ID":"1"}'),
        ("a", '{"Event":"SparkListenerApplicationEnd","Timestamp":3000}'),
        ("b", on_executor("9", 600, 700)), (None, added.format(1, "1", 1))])))
    assert got == [("a", "1", 1000, 2000, 2, 1000, 0.5), ("a", "2", 1000, 3000, 1, 0, 0.0),
                   ("b", "1", 500, 700, 4, 0, 0.0), ("c", "1", 500, None, 4, 0, None)]


def test_job_task_summary(spark):
    job = '{{"Event":"SparkListenerJobStart","Job ID":{},"Submission Time":{},"Stage IDs":{}}}'
    got = rows_of(listener.job_task_summary(keyed(spark, [
        ("a", job.format(0, 100, [0, 1])), ("a", job.format(1, 200, [1, 2])), ("a", job.format(2, 300, [])),
        ("a", '{"Event":"SparkListenerJobEnd","Job ID":0,"Completion Time":900}'),
        ("a", '{"Event":"SparkListenerJobEnd","Job ID":7,"Completion Time":900}'),
        ("a", task_end(0, 1, 100, 150)), ("a", task_end(1, 2, 100, 110, failed=True)), ("a", task_end(1, 3, 100, None)),
        ("b", task_end(0, 1, 100, 150))])))
    assert got == [("a", 0, 100, 900, 800, 2, 3, 1, 60), ("a", 1, 200, None, None, 2, 2, 1, 10),
                   ("a", 2, 300, None, None, 0, 0, 0, 0)]


def test_task_time_goes_to_the_earliest_user(spark):
    start = '{{"Event":"SparkListenerApplicationStart","App ID":"{}","Timestamp":{},"User":"{}"}}'
    got = rows_of(listener.task_time_per_user(keyed(spark, [
        ("a", task_end(0, 1, 100, 150)), ("b", task_end(0, 1, 100, None)), (None, task_end(0, 1, 0, 5)),
        ("x", start.format("a", 20, "late")), ("x", start.format("a", 10, "zoe")), ("x", start.format("a", 10, "ann")),
        ("x", start.format("idle", 10, "bob"))])))
    assert got == sorted([("ann", 1, 50), (None, 2, 5)], key=repr)


def test_event_logs_keep_their_application(spark, tmp_path):
    # Made-up logs: one rolled over a plain and a gzipped file, one compressed file, one partition of a table.
    rolled, part = tmp_path / "eventlog_v2_app 1+x", tmp_path / "log=eventlog_v2_b%3Ac"
    rolled.mkdir(), part.mkdir()
    (rolled / "events_1_app").write_text(task_start(0, 1, 5) + "\n{broken\n")
    with gzip.open(rolled / "events_2_app.gz", "wt") as out:
        out.write(task_end(0, 1, 5, 9) + "\n")
    with gzip.open(tmp_path / "app-2.gz", "wt") as out:
        out.write('{"Event":"E","Stage ID":"x","Task Info":{"Task ID":3}}\n')
    (part / "part-0.txt").write_text("[]\n")
    listener.write_event_logs(read_event_logs(spark, str(tmp_path)), f"{tmp_path}-events", f"{tmp_path}-quarantine")
    assert rows_of(spark.read.parquet(f"{tmp_path}-events")) == sorted([
        ("app 1+x", "SparkListenerTaskStart", 0, 1, 5, 0), ("app 1+x", None, None, None, None, None),
        ("app 1+x", "SparkListenerTaskEnd", 0, 1, 5, 9), ("app-2", "E", None, 3, None, None),
        ("b:c", None, None, None, None, None)], key=repr)
    assert rows_of(spark.read.parquet(f"{tmp_path}-quarantine")) == [("app 1+x", "{broken"), ("b:c", "[]")]


def test_fields_keep_their_stored_type_and_keys_may_repeat(spark):
    cases = {
        '{"Event":"A","x":{"k":1,"k":2}}': ("A", None, True),
        '{"Event":"A","Event":"B"}': ("B", None, True),
        '{"Event":42,"Stage ID":7}': (None, 7, True),
        '{"Event":"A","Stage ID":"5"}': ("A", None, True),
        '{"Event":"A","Stage ID":3.7}': ("A", None, True),
        '{"Event":"A","Stage ID":true}': ("A", None, True),
        '{"Event":"A","Stage ID":99999999999999999999}': ("A", None, True),
        '{"Event":"A"} {"Event":"B"}': (None, None, False),
    }
    parsed = parse_events(spark.createDataFrame([(v,) for v in cases], "value string"), "value", ["event", "stage_id"])
    assert {r["value"]: tuple(r)[1:] for r in parsed.collect()} == cases
