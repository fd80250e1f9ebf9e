"""Raw-text readers (round trips of the stored tables) and the relational building blocks."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from logweave.operators.numbering import number_across_files
from logweave.sources.text import read_titles
from logweave.functions.adjacency import is_usable_link_line
from logweave.operators.graph import with_lowest
from logweave import jobs
from logweave.operators import relational as R
from logweave.plans import links, visits
from logweave.sources.messages import kafka_to_messages
from logweave.sources.text import read_delimited, read_link_lines, read_title_lines, read_visit_lines
from tests.conftest import rows_of


def render(spark, folder, table, text_column):
    """Write a stored line table back out as text files, one per file_name, lines in line_no order."""
    out = tempfile.mkdtemp(prefix=f"text-{table}-")
    pdf = spark.read.parquet(f"{folder}/{table}.parquet").toPandas().sort_values(["file_name", "line_no"])
    for name, group in pdf.groupby("file_name"):
        with open(os.path.join(out, name), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(group[text_column]) + "\n")
    return out


def test_visit_text_round_trip(spark, sf_small):
    text = render(spark, sf_small, "visit_log", "line")
    stored = spark.read.parquet(f"{sf_small}/visit_log.parquet")
    assert rows_of(read_visit_lines(spark, text)) == rows_of(stored)
    assert rows_of(visits.top_visitors(read_visit_lines(spark, text))) == rows_of(jobs.top_visitors(spark, sf_small))


def test_title_and_link_text_round_trip(spark, sf_small):
    titles = read_title_lines(spark, render(spark, sf_small, "title_lines", "title"))
    lines = read_link_lines(spark, render(spark, sf_small, "link_lines", "line"))
    assert rows_of(links.pages_without_inlinks(titles, lines)) == rows_of(jobs.pages_without_inlinks(spark, sf_small))
    assert rows_of(links.pages_without_outlinks(titles, lines)) == rows_of(jobs.pages_without_outlinks(spark, sf_small))


def test_read_delimited_fails_or_drops_short_lines(spark):
    folder = tempfile.mkdtemp(prefix="delimited-")
    with open(os.path.join(folder, "v.csv"), "w") as f:
        f.write('a,b,c\n"x, y",z,w\nshort\n')
    fields = {"f0": 0, "f2": 2}
    got = rows_of(read_delimited(spark, folder, fields, on_malformed="drop"))
    assert got == [("v.csv", 1, "a", "c"), ("v.csv", 2, '"x', "z")]
    with pytest.raises(Exception):
        read_delimited(spark, folder, fields).collect()


def test_kafka_columns_map_to_messages(spark):
    import datetime as dt
    records = spark.createDataFrame(
        [(b"app-1", b'{"Event":"X"}', "t", 3, 17, dt.datetime(2024, 3, 1))],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    assert [tuple(r) for r in kafka_to_messages(records).collect()] == [
        ("t", 3, 17, "app-1", dt.datetime(2024, 3, 1), '{"Event":"X"}')]


@pytest.fixture(scope="module")
def ids(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "id long")
    right = spark.createDataFrame([(2,), (None,)], "id long")
    return left, right


def test_anti_join_keeps_duplicates_and_null(ids):
    left, right = ids
    assert rows_of(R.missing_keys(left, right, "id")) == [(1,), (1,), (None,)]


def test_except_is_distinct_and_null_safe(ids):
    left, right = ids
    assert rows_of(R.except_rows(left, right)) == [(1,)]


def test_union_keeps_duplicates(ids):
    left, right = ids
    assert R.union_rows(left, right, right).count() == 9


def test_counting_blocks(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x"), (None, "x")], "k string, e string")
    assert rows_of(R.count_by(df, ["k"])) == [("a", 2), ("b", 1), (None, 1)]
    assert rows_of(R.row_count(df)) == [(4,)]
    assert rows_of(R.count_difference(df, F.col("e") == "x", F.col("e") == "y", "d")) == [(2,)]
    assert rows_of(R.distinct_keys(df, ["e"])) == [("x",), ("y",)]
    filled = rows_of(R.fill_missing_counts(R.count_by(df, ["k"]), "k", ["a", "z"]))
    assert filled == [("a", 2), ("b", 1), ("z", 0), (None, 1)]
    assert [tuple(r) for r in R.top_k(R.count_by(df, ["k"]), "cnt", 2, ["k"]).collect()] == [("a", 2), (None, 1)]


def test_means_and_filters(spark):
    df = spark.createDataFrame([(1, "p q"), (2, "q"), (4, "r"), (-7, "s")], "v long, t string")
    assert rows_of(R.above_average(df, "v")) == [(1, "p q"), (2, "q"), (4, "r")]
    assert rows_of(df.agg(R.truncated_mean(F.sum("v"), F.count("v")))) == [(0,)]
    neg = spark.createDataFrame([(-3,), (-4,)], "v long")
    assert rows_of(neg.agg(R.truncated_mean(F.sum("v"), F.count("v")))) == [(-3,)]
    empty = spark.createDataFrame([], "v long")
    assert rows_of(empty.agg(R.truncated_mean(F.sum("v"), F.count("v"), F.lit(0)))) == [(0,)]
    assert rows_of(R.filter_contains(df, "t", ["q", "s"])) == [(-7, "s"), (1, "p q"), (2, "q")]
    nested = spark.createDataFrame([((5, "h"),)], "info struct<`Task ID`: long, Host: string>")
    assert rows_of(R.project_fields(nested, {"task_id": "info.Task ID", "host": "info.Host"})) == [(5, "h")]


def test_sql_over_views(spark):
    df = spark.createDataFrame([(1,), (2,)], "x long")
    assert rows_of(R.sql_over_views(spark, "SELECT sum(x) AS s FROM nums", nums=df)) == [(3,)]


def test_title_and_adjacency_readers(spark):
    folder = tempfile.mkdtemp(prefix="graph-text-")
    os.makedirs(os.path.join(folder, "titles"))
    os.makedirs(os.path.join(folder, "links"))
    with open(os.path.join(folder, "titles", "b.txt"), "w") as f:
        f.write("Delta\nEpsilon\n")
    with open(os.path.join(folder, "titles", "a.txt"), "w") as f:
        f.write("Alpha\nBeta\nGamma\n")
    with open(os.path.join(folder, "links", "l.txt"), "w") as f:
        f.write("1: 3 003\n2:\nx: 1\n")
    from logweave.sources import read_adjacency, read_titles
    assert rows_of(read_titles(spark, os.path.join(folder, "titles"))) == [
        (1, "Alpha"), (2, "Beta"), (3, "Gamma"), (4, "Delta"), (5, "Epsilon")]
    assert rows_of(read_adjacency(spark, os.path.join(folder, "links"))) == [(1, [3, 3]), (2, [])]


def test_ingest_writers_split_rows_and_quarantine(spark, odd_dir):
    from logweave.plans import listener
    out = tempfile.mkdtemp(prefix="ingest-")
    log = spark.read.parquet(f"{odd_dir}/visit_log.parquet")
    visits.write_visits(log, f"{out}/visits", f"{out}/visit_quarantine")
    assert (spark.read.parquet(f"{out}/visits").count() + spark.read.parquet(f"{out}/visit_quarantine").count()
            == log.count())
    lines = spark.read.parquet(f"{odd_dir}/link_lines.parquet")
    links.write_links(lines, f"{out}/links", f"{out}/link_quarantine")
    assert rows_of(spark.read.parquet(f"{out}/links")) == rows_of(links.links(lines))
    messages = spark.read.parquet(f"{odd_dir}/listener_messages.parquet")
    listener.write_listener_events(messages, f"{out}/events", f"{out}/message_quarantine")
    assert spark.read.parquet(f"{out}/events").count() == messages.count()
    assert (spark.read.parquet(f"{out}/message_quarantine").count()
            == messages.filter("value is null").count() + 10)


def _write(folder, files: dict[str, str]) -> None:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)


def test_title_files_added_during_a_session_are_numbered(spark, tmp_path):
    table = str(tmp_path / "title_lines.parquet")
    lines = lambda name, n: spark.createDataFrame([(name, i + 1, f"{name}{i}") for i in range(n)],
                                                  "file_name string, line_no bigint, title string")
    lines("b", 3).write.parquet(table)
    assert number_across_files(spark.read.parquet(table)).count() == 3
    lines("a", 2).write.mode("append").parquet(table)
    lines("c", 1).write.mode("append").parquet(table)
    got = {r["title"]: r["id"] for r in number_across_files(spark.read.parquet(table)).collect()}
    assert got == {"a0": 1, "a1": 2, "b0": 3, "b1": 4, "b2": 5, "c0": 6}
    plan = number_across_files(spark.read.parquet(table))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning(file_name" not in plan


def test_titles_of_files_with_one_name_in_two_folders(spark, tmp_path):
    _write(tmp_path, {"x/part-0.txt": "A\nB\n", "y/part-0.txt": "C\nD\n"})
    got = {r["title"]: r["id"] for r in read_titles(spark, [str(tmp_path / "x"), str(tmp_path / "y")]).collect()}
    assert got == {"A": 1, "B": 2, "C": 3, "D": 4}


def test_counting_delimited_lines_fails_on_a_short_one(spark, tmp_path):
    _write(tmp_path, {"a.csv": "1,2,3\n4,5\n"})
    with pytest.raises(Exception, match="malformed line 2"):
        read_delimited(spark, str(tmp_path), {"third": 2}).count()


def test_link_line_ending_in_a_carriage_return_is_unusable(spark):
    lines = spark.createDataFrame([("1: 2\r",), ("1: 2\n",), ("1: 2 ",)], "line string")
    assert [r[0] for r in lines.select(is_usable_link_line(F.col("line"))).collect()] == [False, False, True]


def test_a_hub_is_joined_in_several_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        star = spark.range(1, 200_001, numPartitions=8).select(F.lit(0).cast("bigint").alias("u"), F.col("id").alias("v"))
        low = star.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
        tasks = with_lowest(star, low).select(F.spark_partition_id().alias("task")).distinct().count()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert tasks > 1
