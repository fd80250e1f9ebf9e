"""Visitor-log queries: small hand-built lines, then the reference SQL over the stored tables."""

from __future__ import annotations

import pytest

from logweave import jobs
from logweave.plans import reference_sql, visits
from tests.conftest import rows_of

# Made-up export lines: a header, a trailing space, case variants, empty names,
# a tie, a quoted comma that shifts fields, a short line and an empty line.
BLANKS = "," * 16
LINES = [
    "LAST,FIRST,MID" + BLANKS + ",V_LAST,V_FIRST,LOC",
    "Ash,Ann,B" + BLANKS + ",Desk,Front,X",
    "Ash,Ann,B" + BLANKS + ",Desk,Front,X",
    "Ash,Ann,B" + BLANKS + ",Desk,Front ,X",
    "Bay,Bo,n" + BLANKS + ",,Chief,X",
    "Bay,Bo,n" + BLANKS + ",,chief,X",
    "Cox,Cy," + BLANKS + ",,,X",
    "Cox,Cy," + BLANKS + ",Desk,Front,X",
    '"Dee, Jr",Di,E' + BLANKS + ",Desk,Front,X",
    "Eve,Ed,F",
    "",
    "Ash,Ann,B" + BLANKS + ",Desk,Front\r",
]


@pytest.fixture(scope="module")
def visit_log(spark):
    rows = [("v1.csv", i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_fields_split_on_every_comma(visit_log):
    parsed = {(r.file_name, r.line_no): r for r in visits.parse_visits(visit_log).collect()}
    assert parsed[("v1.csv", 9)].visitor_last_name == '"Dee'
    assert parsed[("v1.csv", 9)].visitor_first_name == " Jr\""
    assert parsed[("v1.csv", 9)].visitee_last_name == ""
    assert parsed[("v1.csv", 9)].visitee_first_name == "Desk"
    assert parsed[("v1.csv", 7)].visitor_middle_name == ""
    assert ("v1.csv", 10) not in parsed and ("v1.csv", 11) not in parsed


def test_malformed_lines_are_quarantined(visit_log):
    bad = rows_of(visits.malformed_visit_lines(visit_log))
    assert bad == [("v1.csv", 10, 3, "Eve,Ed,F"), ("v1.csv", 11, 1, "")]


def test_top_visitors_counts_short_lines_with_three_fields(visit_log):
    top = [tuple(r) for r in visits.top_visitors(visit_log, k=3).collect()]
    assert top == [("Ash", "Ann", "B", 4), ("Bay", "Bo", "n", 2), ("Cox", "Cy", "", 2)]
    counts = dict(((r[0], r[1], r[2]), r[3]) for r in visits.visitor_visit_counts(visit_log).collect())
    assert counts[("Eve", "Ed", "F")] == 1 and ("", "", "") not in counts


def test_top_visitees_keep_exact_names(visit_log):
    top = [tuple(r) for r in visits.top_visitees(visit_log, k=10).collect()]
    assert top[0] == ("Desk", "Front", 3)
    assert ("Desk", "Front ", 1) in top and ("", "Chief", 1) in top and ("", "chief", 1) in top
    assert ("Desk", "Front\r", 1) in top


def test_folded_visitees_merge_aliases(visit_log):
    top = [tuple(r) for r in visits.top_visitees_normalized(visit_log, k=2).collect()]
    assert top == [("DESK", "FRONT", 5), ("", "CHIEF", 2)]


def test_fold_name_composes_and_trims(spark):
    from logweave.functions.names import fold_name
    df = spark.createDataFrame([("école \r",), ("ÉCOLE",), ("straße",)], "n string")
    out = [r[0] for r in df.select(fold_name("n")).collect()]
    assert out == ["ÉCOLE", "ÉCOLE", "STRASSE"]


def test_top_visitors_of_top_visitees_bounded(visit_log):
    rows = visits.top_visitors_of_top_visitees(visit_log, visitees=1, visitors=3).collect()
    assert [(r.visitee_last_name, r.visitee_first_name, r.visitee_rank, r.visitor_rank, r.last_name, r.cnt)
            for r in rows] == [("Desk", "Front", 1, 1, "Ash", 2), ("Desk", "Front", 1, 2, "Cox", 1)]


def test_approx_top_visitees_reports_heavy_hitters(spark):
    # Made-up lines: one visitee holds half the lines, one 2%, the rest are unique.
    line = lambda last, first: "a,b,c" + BLANKS + f",{last},{first}"
    rows = [line("HOT", "X")] * 500 + [line("WARM", "Y")] * 20 + [line(f"n{i}", "z") for i in range(480)]
    df = spark.createDataFrame([("f", i, l) for i, l in enumerate(rows)], "file_name string, line_no long, line string")
    got = sorted(tuple(r) for r in visits.approx_top_visitees(df.repartition(7)).collect())
    assert got == [("HOT", "X", 500.0), ("WARM", "Y", 20.0)]


SQL_QUERIES = ["top_visitors", "top_visitees", "top_visitor_visitee_pairs", "visitor_visit_counts",
               "visitee_visit_counts", "visitor_visitee_pair_counts", "ingest_visit_log",
               "malformed_visit_lines", "top_visitees_normalized", "top_visitors_normalized",
               "top_visitors_of_top_visitees", "distinct_visitors_per_visitee", "duplicate_visit_lines",
               "approx_top_visitees", "visitee_daily_visits", "peak_visitors_inside_per_day",
               "visitor_companions", "visit_archive"]


def test_approx_distinct_within_five_percent(spark, sf_mid):
    est = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_visitors_per_visitee(spark, sf_mid).collect()}
    exact = {(r[0], r[1]): r[3] for r in jobs.distinct_visitors_per_visitee(spark, sf_mid).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] and est[k] >= 1 for k in exact)


def test_approx_top_visitees_against_exact_counts(spark, sf_mid):
    exact = {(r[0], r[1]): r[2] for r in jobs.visitee_visit_counts(spark, sf_mid).collect()}
    n = sum(exact.values())
    got = {(r[0], r[1]): r[2] for r in jobs.approx_top_visitees(spark, sf_mid).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= got.keys()
    assert all(exact[k] >= 0.005 * n and abs(v - exact[k]) <= 0.05 * exact[k] for k, v in got.items())


def test_fold_splits_ascii_and_other_names(spark):
    from logweave.functions.names import is_ascii
    df = spark.createDataFrame([("abc",), ("é",), (None,)], "n string")
    assert [r[0] for r in df.select(is_ascii("n")).collect()] == [True, False, True]


def test_twenty_fields_are_too_few_for_a_visitee(spark):
    twenty = ",".join(["v"] * 20)
    twenty_one = ",".join(["v"] * 21)
    df = spark.createDataFrame([("f", 1, twenty), ("f", 2, twenty_one)], "file_name string, line_no long, line string")
    assert [r.line_no for r in visits.parse_visits(df).collect()] == [2]
    assert rows_of(visits.malformed_visit_lines(df)) == [("f", 1, 20, twenty)]
    assert rows_of(visits.visitor_visit_counts(df)) == [("v", "v", "v", 2)]


def timed_lines(spark, stays):
    """Made-up export lines that hold an arrival, a departure and the visitee Desk Front."""
    lines = [f"Ash,Ann,B,,,,{arrival},,{departure}" + "," * 11 + "Desk,Front" for arrival, departure in stays]
    return spark.createDataFrame([("v.csv", i, line) for i, line in enumerate(lines)],
                                 "file_name string, line_no long, line string")


def test_daily_visits_take_only_real_times(spark):
    arrivals = ["3/1/2024 9:05", "03/01/2024 23:59", "2/30/2024 9:00", "3/1/2024 24:00", "3/1/24 9:00", " 3/2/2024 9:00",
                "2/29/2024 0:00", ""]
    got = rows_of(visits.visitee_daily_visits(timed_lines(spark, [(a, "") for a in arrivals])))
    assert {str(day): n for _, _, day, n in got} == {"2024-02-29": 1, "2024-03-01": 2, "None": 5}


def test_peak_counts_overlaps_and_nights(spark):
    stays = [("3/1/2024 9:00", "3/1/2024 10:00"), ("3/1/2024 9:30", "3/1/2024 9:31"), ("3/1/2024 10:00", "3/1/2024 11:00"),
             ("3/1/2024 23:00", "3/4/2024 0:00"), ("3/3/2024 8:00", "3/3/2024 9:00"),
             ("3/6/2024 9:00", "3/6/2024 9:00"), ("3/7/2024 9:00", "3/6/2024 9:00"), ("3/8/2024 9:00", "soon")]
    got = rows_of(visits.peak_visitors_inside_per_day(timed_lines(spark, stays)))
    assert [(str(day), n) for day, n in got] == [("2024-03-01", 2), ("2024-03-02", 1), ("2024-03-03", 2)]
    assert rows_of(visits.peak_visitors_inside_per_day(timed_lines(spark, stays[5:]))) == []
