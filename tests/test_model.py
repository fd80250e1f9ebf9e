"""Task-duration model: held-out accuracy against one global mean, and slow-task flags."""

from __future__ import annotations

import datetime as dt

from logweave.plans import model


def test_beats_global_mean_on_held_out_tasks(spark, sf_mid):
    messages = spark.read.parquet(f"{sf_mid}/listener_messages.parquet")
    errors = model.holdout_errors(messages)
    assert errors["model"] < 0.8 * errors["global_mean"]


def test_flags_a_task_slow_for_its_stage(spark):
    # Made-up task ends: stage 1 runs ~100 ms tasks, stage 2 ~10 s tasks, plus one
    # 2 s task in stage 1 that a global mean would not call slow.
    rows, offset = [], 0
    for stage, base in ((1, 100), (2, 10_000)):
        for i in range(40):
            dur = base + (i % 5) * base // 20
            value = (f'{{"Event":"SparkListenerTaskEnd","Stage ID":{stage},"Task Info":{{"Task ID":{i},'
                     f'"Launch Time":0,"Finish Time":{dur},"Executor ID":"{i % 4}","Host":"h{i % 4}"}}}}')
            rows.append(("t", 0, offset, "app", dt.datetime(2024, 3, 1), value))
            offset += 1
    rows.append(("t", 0, offset, "app", dt.datetime(2024, 3, 1),
                 '{"Event":"SparkListenerTaskEnd","Stage ID":1,"Task Info":{"Task ID":99,"Launch Time":0,'
                 '"Finish Time":2000,"Executor ID":"0","Host":"h0"}}'))
    messages = spark.createDataFrame(rows, "topic string, kafka_partition int, msg_offset long, msg_key string, "
                                           "append_time timestamp, value string")
    out = model.task_duration_model(messages)
    slow = sorted((r.stage_id, r.task_id) for r in out.filter("is_slow").collect())
    assert slow == [(1, 99)]
    assert out.count() == 81
