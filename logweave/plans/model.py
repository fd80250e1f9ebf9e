"""Expected task duration from where a task ran, to flag slow tasks better than one global mean.

A single global mean calls every task of a heavy stage slow and misses a slow
task in a light one. The model explains log(1 + duration) additively:

    log1p(duration) = mu + stage(app, stage) + executor(app, executor) + host(host) + noise

Each effect is fitted by backfitting: its value for a group is the shrunken
mean of the partial residuals of the group's tasks, sum / (count + shrink), so
groups with few tasks stay near zero. Every update is one grouped aggregation
(one row per group, partial per task before the shuffle) over the task table
joined with the other effects. The narrow task table is written once and each
effect table is checkpointed as it is fitted, so plans stay short and a lost
executor costs one step.

A task is flagged slow when its residual exceeds `threshold` robust standard
deviations (1.4826 times the median absolute residual).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.plans.listener import task_ends
from logweave.session import checkpoint_root

EFFECTS = {
    "stage_effect": ["app_key", "stage_key"],
    "executor_effect": ["app_key", "executor_key"],
    "host_effect": ["host_key"],
}


@dataclass
class TaskDurationModel:
    mu: float
    effects: dict[str, DataFrame]
    scale: float

    def predict(self, tasks: DataFrame) -> DataFrame:
        """Add `pred` (expected log1p duration) to prepared tasks; unseen groups get effect 0."""
        out = tasks.withColumn("pred", F.lit(self.mu))
        for name, keys in EFFECTS.items():
            out = (out.join(self.effects[name], keys, "left")
                   .withColumn("pred", F.col("pred") + F.coalesce(F.col(name), F.lit(0.0))).drop(name))
        return out


def prepare_tasks(messages: DataFrame) -> DataFrame:
    """Task ends with a duration, with null-safe group keys and the log target y."""
    ends = task_ends(messages)
    return (ends.filter(F.col("duration_ms").isNotNull())
            .select("kafka_partition", "msg_offset", F.col("msg_key").alias("app_id"), "stage_id", "task_id",
                    "executor_id", "host", "duration_ms",
                    F.coalesce("msg_key", F.lit("")).alias("app_key"),
                    F.coalesce("stage_id", F.lit(-1)).alias("stage_key"),
                    F.coalesce("executor_id", F.lit("")).alias("executor_key"),
                    F.coalesce("host", F.lit("")).alias("host_key"),
                    F.log1p(F.greatest("duration_ms", F.lit(0))).alias("y")))


def fit(tasks: DataFrame, sweeps: int = 2, shrink: float = 5.0) -> TaskDurationModel:
    """Backfit the additive model on prepared tasks (see prepare_tasks).

    The narrow task table (group keys and target) is written once; each
    update scans it, joins the current other effects (one row per group, so
    adaptive execution broadcasts the small ones), aggregates the partial
    residuals per group, and writes only the new effect table.
    """
    checkpoint_root(tasks.sparkSession)
    key_cols = sorted({k for keys in EFFECTS.values() for k in keys})
    base = tasks.select(*key_cols, "y").checkpoint(eager=True)
    mu = base.agg(F.avg("y")).first()[0] or 0.0
    effects: dict[str, DataFrame] = {}
    for _ in range(sweeps):
        for name, keys in EFFECTS.items():
            rows = base
            others = F.lit(0.0)
            for other, other_keys in EFFECTS.items():
                if other != name and other in effects:
                    rows = rows.join(effects[other], other_keys, "left")
                    others = others + F.coalesce(F.col(other), F.lit(0.0))
            partial = F.col("y") - F.lit(mu) - others
            effects[name] = (rows.groupBy(*keys)
                             .agg((F.sum(partial) / (F.count(F.lit(1)) + F.lit(shrink))).alias(name))
                             .checkpoint(eager=True))
    model = TaskDurationModel(mu, effects, 1.0)
    resid = model.predict(base).select(F.abs(F.col("y") - F.col("pred")).alias("r"))
    mad = resid.agg(F.percentile_approx("r", 0.5, 10000)).first()[0] or 0.0
    model.scale = max(1.4826 * mad, 1e-9)
    return model


def task_duration_model(messages: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Every task end with a duration, its expected duration, slowdown and slow flag.

    Columns: app_id, stage_id, task_id, executor_id, host, duration_ms,
    expected_ms (BIGINT), slowdown (duration over expected), is_slow.
    """
    tasks = prepare_tasks(messages)
    model = fit(tasks)
    scored = model.predict(tasks)
    return scored.select(
        "app_id", "stage_id", "task_id", "executor_id", "host", "duration_ms",
        F.round(F.expm1("pred")).cast("bigint").alias("expected_ms"),
        (F.col("duration_ms") / F.greatest(F.expm1("pred"), F.lit(1.0))).alias("slowdown"),
        ((F.col("y") - F.col("pred")) > F.lit(threshold * model.scale)).alias("is_slow"))


def holdout_errors(messages: DataFrame, test_share: int = 5) -> dict[str, float]:
    """Mean absolute error of log1p duration on held-out tasks: the model versus one global mean.

    Tasks are split by a hash of application, stage and task id (one in
    `test_share` held out), so that a replayed message stays on its task's side;
    the model and the global mean are both fitted on the rest.
    """
    tasks = prepare_tasks(messages)
    bucket = F.pmod(F.xxhash64("app_id", "stage_id", "task_id"), F.lit(test_share))
    train, test = tasks.filter(bucket != 0), tasks.filter(bucket == 0)
    model = fit(train)
    scored = model.predict(test)
    row = scored.agg(F.avg(F.abs(F.col("y") - F.col("pred"))).alias("model"),
                     F.avg(F.abs(F.col("y") - F.lit(model.mu))).alias("global_mean")).first()
    return {"model": row["model"], "global_mean": row["global_mean"]}
