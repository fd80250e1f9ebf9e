"""Streaming runners: snapshots after every micro-batch, restart from the checkpoint, replayed batches."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest

from logweave.plans import listener
from logweave.streaming import listener as live
from logweave.streaming import visits as live_visits
from logweave.streaming.snapshots import SnapshotFolder
from logweave.streaming.sources import read_line_files, read_message_files


def end(stage, task, launch, finish):
    return (f'{{"Event":"SparkListenerTaskEnd","Stage ID":{stage},'
            f'"Task Info":{{"Task ID":{task},"Launch Time":{launch},"Finish Time":{finish}}}}}')


# Made-up listener events in three micro-batches.
BATCHES = [
    ['{"Event":"SparkListenerApplicationStart"}', '{"Event":"SparkListenerTaskStart"}',
     '{"Event":"SparkListenerTaskStart"}', '{"Event":"SparkListenerTaskStart"}',
     end(0, 0, 1000, 1100), end(0, 1, 1000, 1301)],
    ['{"Event":"SparkListenerExecutorAdded"}', end(0, 2, 1000, 2000)],
    ['{"Event":"SparkListenerApplicationStart"}', '{"Event":"SparkListenerTaskStart"}',
     end(1, 3, 3000, 3010), end(1, 4, 500, 510)],
]
# Expected after none, one, two and three micro-batches.
APPS = [0, 1, 1, 2]
EVENT_ROWS = [11, 11, 12, 12]
RUNNING = [0, 1, 0, -1]
MEAN = [0, 200, 467, 284]
SLOW_TASKS = [[], [1], [2], [1, 2]]


def stage(spark, landing, batches, start=0):
    offset = sum(len(b) for b in BATCHES[:start])
    for i, batch in enumerate(batches, start=start):
        rows = []
        for value in batch:
            rows.append(("t", 0, offset, "app", dt.datetime(2024, 3, 1) + dt.timedelta(seconds=offset), value))
            offset += 1
        (spark.createDataFrame(rows, "topic string, kafka_partition int, msg_offset long, msg_key string, "
                                     "append_time timestamp, value string")
         .coalesce(1).write.parquet(f"{landing}/{i:04d}"))


def run_all(spark, runner, landing, folder):
    stream = read_message_files(spark, f"{landing}/*", max_files_per_trigger=1)
    return runner(stream, folder, trigger={"availableNow": True}).wait()


@pytest.fixture(scope="module")
def landing(spark):
    path = tempfile.mkdtemp(prefix="landing-")
    stage(spark, path, BATCHES)
    return path


def versions(spark, folder, column):
    snaps = SnapshotFolder(spark, folder)
    return [[tuple(r) for r in snaps.read(v).collect()] for v in range(snaps.latest_version() + 1)]


def test_snapshots_after_every_batch(spark, landing):
    folder = tempfile.mkdtemp(prefix="apps-")
    run_all(spark, live.stream_application_count, landing, folder)
    assert [v[0][0] for v in versions(spark, folder, "num_apps")] == APPS

    folder = tempfile.mkdtemp(prefix="events-")
    run_all(spark, live.stream_event_type_counts, landing, folder)
    snaps = versions(spark, folder, "event")
    assert [len(v) for v in snaps] == EVENT_ROWS
    assert sum(c for _, c in snaps[-1]) == sum(len(b) for b in BATCHES)

    folder = tempfile.mkdtemp(prefix="running-")
    run_all(spark, live.stream_running_task_count, landing, folder)
    assert [v[0][0] for v in versions(spark, folder, "running_tasks")] == RUNNING

    folder = tempfile.mkdtemp(prefix="mean-")
    run_all(spark, live.stream_average_task_duration, landing, folder)
    assert [v[0][0] for v in versions(spark, folder, "avg_duration_ms")] == MEAN


def test_slow_tasks_leave_and_return(spark, landing):
    folder = tempfile.mkdtemp(prefix="slow-")
    run_all(spark, live.stream_tasks_longer_than_average, landing, folder)
    snaps = versions(spark, folder, "task_id")
    assert [sorted(r[1] for r in v) for v in snaps] == SLOW_TASKS
    assert [v[0][0] for v in versions(spark, f"{folder}/mean", "avg_duration_ms")] == MEAN


def test_restart_resumes_without_double_counting(spark):
    landing = tempfile.mkdtemp(prefix="landing-restart-")
    folder = tempfile.mkdtemp(prefix="restart-")
    stage(spark, landing, BATCHES[:2])
    run_all(spark, live.stream_tasks_longer_than_average, landing, folder)
    run_all(spark, live.stream_average_task_duration, landing, folder + "-mean")
    stage(spark, landing, BATCHES[2:], start=2)
    run = run_all(spark, live.stream_tasks_longer_than_average, landing, folder)
    assert sorted(r[1] for r in run.latest().collect()) == SLOW_TASKS[3]
    assert run_all(spark, live.stream_average_task_duration, landing, folder + "-mean").latest().first()[0] == MEAN[3]
    assert live.read_history(spark, folder).count() == 5


def test_replayed_batch_overwrites_its_history(spark, landing):
    folder = tempfile.mkdtemp(prefix="replay-")
    run_all(spark, live.stream_tasks_longer_than_average, landing, folder)
    # Forget that the last micro-batch committed, as after a crash before the commit.
    commits = sorted(glob.glob(f"{folder}/checkpoint/commits/*"), key=lambda p: int(os.path.basename(p)))
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    run = run_all(spark, live.stream_tasks_longer_than_average, landing, folder)
    assert sorted(r[1] for r in run.latest().collect()) == SLOW_TASKS[3]
    assert live.read_history(spark, folder).count() == 5


def test_per_key_state_matches_batch_counts(spark, landing):
    folder = tempfile.mkdtemp(prefix="perkey-")
    run = run_all(spark, live.stream_message_counts_per_application, landing, folder)
    assert [tuple(r) for r in run.latest().collect()] == [("app", 12)]


def test_per_key_state_with_null_and_hot_keys(spark):
    landing = tempfile.mkdtemp(prefix="landing-keys-")
    folder = tempfile.mkdtemp(prefix="keys-")
    for b, keys in enumerate([["hot"] * 50 + ["a", None], ["hot"] * 30 + [None, "b"], ["a"]]):
        rows = [("t", 0, b * 100 + i, k, dt.datetime(2024, 3, 1), '{"Event":"X"}') for i, k in enumerate(keys)]
        (spark.createDataFrame(rows, "topic string, kafka_partition int, msg_offset long, msg_key string, "
                                     "append_time timestamp, value string").repartition(3)
         .write.parquet(f"{landing}/{b:04d}"))
    stream = read_message_files(spark, f"{landing}/*", max_files_per_trigger=3)
    run = live.stream_message_counts_per_application(stream, folder, trigger={"availableNow": True}).wait()
    got = sorted((tuple(r) for r in run.latest().collect()), key=repr)
    assert got == sorted([("hot", 80), ("a", 2), (None, 2), ("b", 1)], key=repr)


def test_minute_counts_keep_late_events(spark):
    landing = tempfile.mkdtemp(prefix="landing-late-")
    folder = tempfile.mkdtemp(prefix="late-")
    stage_batches = [[end(0, 1, 0, 60_000 * 10 + 5), end(0, 2, 0, 60_000 * 11)],
                     [end(0, 3, 0, 60_000 * 10 + 59_999), '{"Event":"SparkListenerTaskEnd","Stage ID":1}']]
    stage(spark, landing, stage_batches)
    run = run_all(spark, live.stream_task_end_counts_per_minute, landing, folder)
    got = sorted(tuple(r) for r in run.latest().collect())
    assert got == [(dt.datetime(1970, 1, 1, 0, 10), 2), (dt.datetime(1970, 1, 1, 0, 11), 1)]


def test_history_archive(spark, landing):
    folder = tempfile.mkdtemp(prefix="history-")
    stream = read_message_files(spark, f"{landing}/*", max_files_per_trigger=1)
    live.stream_task_end_history(stream, folder, trigger={"availableNow": True}).awaitTermination()
    history = live.read_history(spark, folder)
    assert history.select("batch_id").distinct().count() == 3
    assert sorted(r[1] for r in history.collect()) == [0, 1, 2, 3, 4]


def test_stream_ingest_matches_batch(spark, landing):
    folder = tempfile.mkdtemp(prefix="ingest-")
    stream = read_message_files(spark, f"{landing}/*", max_files_per_trigger=1)
    live.stream_ingest_listener_events(stream, folder, trigger={"availableNow": True}).awaitTermination()
    got = spark.read.parquet(f"{folder}/events").drop("batch_id")
    expected = listener.listener_events(spark.read.parquet(f"{landing}/*"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_top_visitees_stream(spark):
    landing = tempfile.mkdtemp(prefix="landing-visits-")
    folder = tempfile.mkdtemp(prefix="visits-")
    blanks = "," * 16
    files = [["a,b,c" + blanks + ",X,Y"] * 3 + ["short"], ["a,b,c" + blanks + ",Z,W"] * 4]
    for i, lines in enumerate(files):
        rows = [(f"v{i}.csv", n + 1, line) for n, line in enumerate(lines)]
        spark.createDataFrame(rows, "file_name string, line_no long, line string").coalesce(1) \
            .write.parquet(f"{landing}/{i:04d}")
    lines = read_line_files(spark, f"{landing}/*", max_files_per_trigger=1)
    run = live_visits.stream_top_visitees(lines, folder, k=1, trigger={"availableNow": True}).wait()
    snaps = SnapshotFolder(spark, folder)
    assert [[tuple(r) for r in snaps.read(v).collect()] for v in range(3)] == [[], [("X", "Y", 3)], [("Z", "W", 4)]]


def test_event_log_text_stream(spark):
    from logweave.streaming.sources import read_event_stream
    landing = tempfile.mkdtemp(prefix="landing-text-")
    folder = tempfile.mkdtemp(prefix="text-")
    for i, batch in enumerate(BATCHES):
        with open(os.path.join(landing, f"app-{i}.json"), "w") as f:
            f.write("\n".join(batch) + "\n")
        os.utime(os.path.join(landing, f"app-{i}.json"), (1_700_000_000 + i, 1_700_000_000 + i))
    stream = read_event_stream(spark, "text", landing, max_files_per_trigger=1)
    run = live.stream_average_task_duration(stream, folder, trigger={"availableNow": True}).wait()
    assert [v[0][0] for v in versions(spark, folder, "avg_duration_ms")] == MEAN


def _visit_file(spark, landing, i, lines):
    rows = [(f"v{i}.csv", n + 1, line) for n, line in enumerate(lines)]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").coalesce(1) \
        .write.parquet(f"{landing}/{i:04d}")


def test_top_visitees_restart_without_double_counting(spark):
    landing = tempfile.mkdtemp(prefix="landing-visits-restart-")
    folder = tempfile.mkdtemp(prefix="visits-restart-")
    blanks = "," * 16
    _visit_file(spark, landing, 0, ["a,b,c" + blanks + ",X,Y"] * 3)
    lines = read_line_files(spark, f"{landing}/*", max_files_per_trigger=1)
    live_visits.stream_top_visitees(lines, folder, k=2, trigger={"availableNow": True}).wait()
    _visit_file(spark, landing, 1, ["a,b,c" + blanks + ",X,Y"] * 2 + ["a,b,c" + blanks + ",Z,W"])
    lines = read_line_files(spark, f"{landing}/*", max_files_per_trigger=1)
    run = live_visits.stream_top_visitees(lines, folder, k=2, trigger={"availableNow": True}).wait()
    assert [tuple(r) for r in run.latest().collect()] == [("X", "Y", 5), ("Z", "W", 1)]


def test_per_key_state_restart_without_double_counting(spark):
    landing = tempfile.mkdtemp(prefix="landing-keys-restart-")
    folder = tempfile.mkdtemp(prefix="keys-restart-")
    stage(spark, landing, BATCHES[:1])
    live.stream_message_counts_per_application(read_message_files(spark, f"{landing}/*"), folder,
                                               trigger={"availableNow": True}).wait()
    stage(spark, landing, BATCHES[1:], start=1)
    run = live.stream_message_counts_per_application(read_message_files(spark, f"{landing}/*"), folder,
                                                     trigger={"availableNow": True}).wait()
    assert [tuple(r) for r in run.latest().collect()] == [("app", sum(len(b) for b in BATCHES))]


def test_kafka_shaped_records_stream(spark):
    from pyspark.sql import types as T
    from logweave.sources.messages import kafka_to_messages
    landing = tempfile.mkdtemp(prefix="landing-kafka-")
    folder = tempfile.mkdtemp(prefix="kafka-")
    schema = T.StructType([T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
                           T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
                           T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType())])
    offset = 0
    for i, batch in enumerate(BATCHES):
        rows = []
        for value in batch:
            rows.append((b"app", value.encode(), "t", 0, offset, dt.datetime(2024, 3, 1)))
            offset += 1
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/{i:04d}")
    records = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
    run = live.stream_running_task_count(kafka_to_messages(records), folder, trigger={"availableNow": True}).wait()
    assert [v[0][0] for v in versions(spark, folder, "running_tasks")] == RUNNING


def test_state_partitions_apply_to_the_query_only(spark, landing):
    folder = tempfile.mkdtemp(prefix="partitions-")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    stream = read_message_files(spark, f"{landing}/*", max_files_per_trigger=1)
    run = live.stream_event_type_counts(stream, folder, trigger={"availableNow": True}, state_partitions=3).wait()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert len(run.latest().collect()) == EVENT_ROWS[-1]
    partitions = [p for p in glob.glob(f"{folder}/checkpoint/state/0/*") if not p.endswith("_metadata")]
    assert len(partitions) == 3


def test_late_start_claims_task_time_and_old_snapshots_go(spark):
    path, folder = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="users-")
    # Made-up events: the start arrives in the last of four micro-batches.
    start = '{"Event":"SparkListenerApplicationStart","App ID":"app","Timestamp":1,"User":"ann"}'
    stage(spark, path, [[end(0, 0, 1000, 1100)], [end(0, 1, 1000, 1010)]])
    run_all(spark, live.stream_task_time_per_user, path, folder)
    assert [tuple(r) for r in SnapshotFolder(spark, folder).read().collect()] == [(None, 2, 110)]
    stage(spark, path, [[end(0, 2, 0, 1)], [start]], start=2)
    run = run_all(spark, live.stream_task_time_per_user, path, folder)
    assert [tuple(r) for r in run.latest().collect()] == [("ann", 3, 111)]
    left = sorted(os.path.basename(p) for p in glob.glob(f"{folder}/snapshots/*"))
    assert left == ["v=1", "v=2", "v=3", "v=4"]  # each run keeps its last two


def test_fewer_than_two_snapshots_are_refused(spark):
    with pytest.raises(ValueError):
        SnapshotFolder(spark, tempfile.mkdtemp(prefix="snapshots-"), keep=1)


def test_overdue_tasks_come_and_go(spark):
    """Made-up tasks: one is listed when other messages show that it is late, and leaves the list when it ends."""
    begin = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc).timestamp() * 1000
    start = lambda task, at: f'{{"Event":"SparkListenerTaskStart","Stage ID":0,"Task Info":{{"Task ID":{task},"Launch Time":{begin + at:.0f}}}}}'
    done = lambda task, at, until: end(0, task, int(begin + at), int(begin + until))
    batches = [[start(1, 0), start(2, 0), done(2, 0, 5000)], ["{}"] * 4, [done(1, 0, 8000)], [start(1, 0), "{}"]]
    folder, landing = tempfile.mkdtemp(prefix="overdue-"), tempfile.mkdtemp(prefix="landing-")
    for i, batch in enumerate(batches):
        rows = [("t", 0, 10 * i + k, "app", dt.datetime(2024, 3, 1) + dt.timedelta(seconds=4 * i + k), v) for k, v in enumerate(batch)]
        (spark.createDataFrame(rows, "topic string, kafka_partition int, msg_offset long, msg_key string, append_time timestamp, value string")
         .coalesce(1).write.parquet(f"{landing}/{i:04d}"))
        found = run_all(spark, live.stream_overdue_tasks, landing, folder).latest().collect()  # a restart for each file
        assert [(r["task_id"], r["running_ms"], r["stage_mean_ms"]) for r in found] == ([(1, 7000, 5000)] if i == 1 else [])
