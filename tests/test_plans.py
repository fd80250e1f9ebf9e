"""Invariants across queries, and physical-plan checks for the core queries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logweave import jobs
from logweave.plans import links
from tests.conftest import rows_of

CORE = ["top_visitors", "top_visitees", "top_visitor_visitee_pairs", "pages_without_outlinks",
        "pages_without_inlinks", "application_count", "event_type_counts", "running_task_count",
        "average_task_duration", "tasks_longer_than_average"]


@pytest.fixture
def plan_text(capsys):
    """The physical plan of a DataFrame, as printed by explain()."""
    def text(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out
    return text


@pytest.mark.parametrize("name", ["top_visitors", "top_visitees", "top_visitor_visitee_pairs",
                                  "top_linked_pages", "top_linking_pages"])
def test_top_k_is_a_bounded_heap(spark, sf_small, name, plan_text):
    assert "TakeOrderedAndProject" in plan_text(getattr(jobs, name)(spark, sf_small))


@pytest.mark.parametrize("name", CORE)
def test_core_queries_run_no_python(spark, sf_small, name, plan_text):
    plan = plan_text(getattr(jobs, name)(spark, sf_small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scans_read_only_needed_columns(spark, sf_small, plan_text):
    plan = plan_text(jobs.top_visitors(spark, sf_small))
    assert "ReadSchema: struct<line:string>" in plan
    plan = plan_text(jobs.application_count(spark, sf_small))
    assert "ReadSchema: struct<value:string>" in plan


def test_pages_split_into_with_and_without_lines(spark, sf_mid):
    titles = spark.read.parquet(f"{sf_mid}/title_lines.parquet")
    lines = spark.read.parquet(f"{sf_mid}/link_lines.parquet")
    pages = links.number_pages(titles)
    without = links.pages_without_outlinks(titles, lines)
    with_lines = pages.join(links.line_sources(lines), "id", "left_semi")
    assert without.count() + with_lines.count() == pages.count()
    assert without.join(with_lines, "id").count() == 0


def test_event_counts_sum_to_messages(spark, sf_mid):
    total = spark.read.parquet(f"{sf_mid}/listener_messages.parquet").count()
    assert jobs.event_type_counts(spark, sf_mid).agg(F.sum("cnt")).first()[0] == total


@pytest.mark.parametrize("name", ["top_visitees", "pages_without_inlinks", "tasks_longer_than_average",
                                  "link_graph_summary", "top_visitors_of_top_visitees"])
def test_results_do_not_depend_on_partitioning(spark, sf_small, name):
    before = rows_of(getattr(jobs, name)(spark, sf_small))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = rows_of(getattr(jobs, name)(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after
