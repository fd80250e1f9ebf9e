"""Visitor-record exports: who visits most, whom they visit, and which pairs recur.

Input is the raw export table visit_log(file_name, line_no, line). Each line is
split on every comma, quotes not honoured; field 0-2 name the visitor (last,
first, middle) and fields 19-20 the visitee (last, first). Names are compared
exactly as stored unless a query says it folds them. Header lines and
re-released duplicate lines count like any other line.

Scale notes: every count is a grouped count with a map-side partial step, so a
visitee holding a large share of all lines costs one partial row per task
before the shuffle. Rankings use bounded top-k plans. The name-folding variants
fold names only after pre-aggregating by exact name.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.fields import field, field_count, has_fields
from logweave.functions.names import fold_ascii_name, fold_name, is_ascii
from logweave.operators.relational import count_by, top_k
from logweave.session import stored

VISITOR_FIELDS = {"visitor_last_name": 0, "visitor_first_name": 1, "visitor_middle_name": 2}
VISITEE_FIELDS = {"visitee_last_name": 19, "visitee_first_name": 20}
VISITOR = list(VISITOR_FIELDS)
VISITEE = list(VISITEE_FIELDS)
# A line must hold field 20 to name a visitee.
VISIT_MIN_FIELDS = 21
VISITOR_MIN_FIELDS = 3

SHORT_VISITOR = {"visitor_last_name": "last_name", "visitor_first_name": "first_name",
                 "visitor_middle_name": "middle_name"}
SHORT_VISITEE = {"visitee_last_name": "last_name", "visitee_first_name": "first_name"}


def pick_fields(visit_log: DataFrame, fields: dict[str, int], min_fields: int,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines with at least `min_fields` fields, with the named positional fields picked out."""
    line = F.col("line")
    return (visit_log.filter(has_fields(line, min_fields))
            .select(*keep, *[field(line, i).alias(name) for name, i in fields.items()]))


def _rename(df: DataFrame, names: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(c).alias(names.get(c, c)) for c in df.columns])


# ---- ingest -----------------------------------------------------------------

def parse_visits(visit_log: DataFrame) -> DataFrame:
    """Lines with at least 21 fields as (file_name, line_no, visitor names, visitee names)."""
    return pick_fields(visit_log, {**VISITOR_FIELDS, **VISITEE_FIELDS}, VISIT_MIN_FIELDS,
                       keep=("file_name", "line_no"))


def malformed_visit_lines(visit_log: DataFrame) -> DataFrame:
    """Lines too short to hold the visitee fields: file_name, line_no, field_count, line."""
    return (visit_log.filter(~has_fields("line", VISIT_MIN_FIELDS))
            .select("file_name", "line_no", field_count("line").alias("field_count"), "line"))


def write_visits(visit_log: DataFrame, visits_path: str, quarantine_path: str) -> None:
    """Write the parsed visits table and the quarantine of short lines (both Parquet)."""
    parse_visits(visit_log).write.mode("overwrite").parquet(visits_path)
    malformed_visit_lines(visit_log).write.mode("overwrite").parquet(quarantine_path)


# ---- exact counts -----------------------------------------------------------

def visitor_visit_counts(visit_log: DataFrame) -> DataFrame:
    visits = pick_fields(visit_log, VISITOR_FIELDS, VISITOR_MIN_FIELDS)
    return _rename(count_by(visits, VISITOR), SHORT_VISITOR)


def visitee_visit_counts(visit_log: DataFrame) -> DataFrame:
    visits = pick_fields(visit_log, VISITEE_FIELDS, VISIT_MIN_FIELDS)
    return _rename(count_by(visits, VISITEE), SHORT_VISITEE)


def visitor_visitee_pair_counts(visit_log: DataFrame) -> DataFrame:
    visits = pick_fields(visit_log, {**VISITOR_FIELDS, **VISITEE_FIELDS}, VISIT_MIN_FIELDS)
    return count_by(visits, VISITOR + VISITEE)


def top_visitors(visit_log: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent exact (last, first, middle) visitor names, ties by name."""
    counts = visitor_visit_counts(visit_log)
    return top_k(counts, "cnt", k, ["last_name", "first_name", "middle_name"])


def top_visitees(visit_log: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent exact (last, first) visitee names, ties by name."""
    return top_k(visitee_visit_counts(visit_log), "cnt", k, ["last_name", "first_name"])


def top_visitor_visitee_pairs(visit_log: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent exact visitor-visitee pairs, ties by the five names in order."""
    return top_k(visitor_visitee_pair_counts(visit_log), "cnt", k, VISITOR + VISITEE)


# ---- folded names -----------------------------------------------------------

def _fold_counts(counts: DataFrame, names: list[str]) -> DataFrame:
    """Re-group exact-name counts by folded names; folding runs once per distinct name.

    Names that are all ASCII fold on the JVM; only the rest go through the
    Python NFC step.
    """
    plain = reduce(lambda a, b: a & b, [is_ascii(n) for n in names])
    ascii_rows = counts.filter(plain).select(*[fold_ascii_name(n).alias(n) for n in names], "cnt")
    other_rows = counts.filter(~plain).select(*[fold_name(n).alias(n) for n in names], "cnt")
    return ascii_rows.unionByName(other_rows).groupBy(*names).agg(F.sum("cnt").alias("cnt"))


def top_visitees_normalized(visit_log: DataFrame, k: int = 10) -> DataFrame:
    """Top visitees after merging names differing only in case, surrounding white space or NFC form."""
    counts = _fold_counts(visitee_visit_counts(visit_log), ["last_name", "first_name"])
    return top_k(counts, "cnt", k, ["last_name", "first_name"])


def top_visitors_normalized(visit_log: DataFrame, k: int = 10) -> DataFrame:
    """Top visitors after merging names differing only in case, surrounding white space or NFC form."""
    names = ["last_name", "first_name", "middle_name"]
    counts = _fold_counts(visitor_visit_counts(visit_log), names)
    return top_k(counts, "cnt", k, names)


# ---- per-visitee breakdowns -------------------------------------------------

def top_visitors_of_top_visitees(visit_log: DataFrame, visitees: int = 10, visitors: int = 3) -> DataFrame:
    """For each of the top visitees, its top visitors by lines naming both.

    Pair counts are aggregated once; visitee totals are summed from them. The
    top visitees are at most `visitees` rows, a proven bound, so they are
    broadcast into the pair counts. The per-visitee ranking filters
    row_number() <= visitors, which Spark plans as a partial group limit before
    the shuffle, so even the largest visitee sends only `visitors` rows per
    task to its final ranking.
    """
    # The explicit not-null filter matches the one the join would infer, so both
    # branches plan the same pair aggregation and Spark reuses its shuffle
    # instead of scanning the log twice.
    pairs = visitor_visitee_pair_counts(visit_log).filter(
        F.col(VISITEE[0]).isNotNull() & F.col(VISITEE[1]).isNotNull())
    totals = pairs.groupBy(*VISITEE).agg(F.sum("cnt").alias("visits"))
    rank_visitee = Window.orderBy(F.col("visits").desc(), *[F.col(c) for c in VISITEE])
    chosen = (top_k(totals, "visits", visitees, VISITEE)
              .select(*VISITEE, F.row_number().over(rank_visitee).alias("visitee_rank")))
    rank_visitor = Window.partitionBy(*VISITEE).orderBy(F.col("cnt").desc(), *[F.col(c) for c in VISITOR])
    ranked = (pairs.join(F.broadcast(chosen), VISITEE)
              .withColumn("visitor_rank", F.row_number().over(rank_visitor))
              .filter(F.col("visitor_rank") <= visitors))
    return ranked.select(*VISITEE, "visitee_rank", "visitor_rank",
                         *[F.col(c).alias(SHORT_VISITOR[c]) for c in VISITOR], "cnt")


def distinct_visitors_per_visitee(visit_log: DataFrame) -> DataFrame:
    """Per visitee: visits (lines) and distinct exact visitor names, via two partial aggregations."""
    pairs = visitor_visitee_pair_counts(visit_log)
    return _rename(pairs.groupBy(*VISITEE).agg(F.sum("cnt").alias("visits"),
                                               F.count(F.lit(1)).alias("distinct_visitors")),
                   SHORT_VISITEE)


def approx_distinct_visitors_per_visitee(visit_log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per visitee, a HyperLogLog++ estimate of distinct visitor names (relative std. error `rsd`).

    The sketch is mergeable, so each task ships one fixed-size sketch per
    visitee instead of its distinct visitor names. Visitor names are hashed to
    64 bits first (collisions are negligible at any realistic count).
    """
    visits = pick_fields(visit_log, {**VISITOR_FIELDS, **VISITEE_FIELDS}, VISIT_MIN_FIELDS)
    est = (visits.groupBy(*VISITEE)
           .agg(F.approx_count_distinct(F.xxhash64(*VISITOR), rsd).cast("double").alias("est_distinct_visitors")))
    return _rename(est.withColumn("est_distinct_visitors", F.greatest("est_distinct_visitors", F.lit(1.0))),
                   SHORT_VISITEE)


def _misra_gries(counters: int):
    """Per-task Misra-Gries summary over (last, first): at most `counters` keys with lower-bound counts."""
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary: dict[tuple, int] = {}
        for pdf in batches:
            for key, n in pdf.groupby(VISITEE, sort=False).size().items():
                summary[key] = summary.get(key, 0) + int(n)
            if len(summary) > counters:
                # Subtract the (counters+1)-th largest counter; drop what reaches zero.
                cut = sorted(summary.values(), reverse=True)[counters]
                summary = {k: v - cut for k, v in summary.items() if v > cut}
        keys = list(summary)
        yield pd.DataFrame({VISITEE[0]: [k[0] for k in keys], VISITEE[1]: [k[1] for k in keys],
                            "mg_count": [summary[k] for k in keys]})
    return summarize


def approx_top_visitees(visit_log: DataFrame, share: float = 0.01, counters: int = 199) -> DataFrame:
    """Visitees holding at least `share` of all counted lines, found in bounded memory.

    Each task keeps a Misra-Gries summary of `counters` keys, whose counts
    undercount by at most 1/(counters+1) of the task's lines. Summed over
    tasks (a distributed aggregation), a key's lower bound stays above
    share - 1/(counters+1) of all lines, so at most 1/(that) keys can beat it:
    the top 2*(counters+1) summed keys are a candidate set of proven size that
    holds every heavy hitter. The candidates are broadcast and counted exactly
    in a second pass, together with the total, so est_cnt is the exact count
    and the share cut is exact.
    """
    visits = pick_fields(visit_log, VISITEE_FIELDS, VISIT_MIN_FIELDS)
    summaries = visits.mapInPandas(_misra_gries(counters),
                                   "visitee_last_name string, visitee_first_name string, mg_count long")
    merged = summaries.groupBy(*VISITEE).agg(F.sum("mg_count").alias("mg_count"))
    candidates = (top_k(merged, "mg_count", 2 * (counters + 1), VISITEE)
                  .select(*VISITEE, F.lit(True).alias("_candidate")))
    # One pass counts every candidate exactly and all other lines together
    # (names are never null, so null marks the rest); the total is their sum.
    marked = visits.join(F.broadcast(candidates), VISITEE, "left")
    counts = marked.groupBy(*[F.when(F.col("_candidate"), F.col(c)).alias(c) for c in VISITEE]).agg(
        F.count(F.lit(1)).alias("cnt"))
    total = counts.agg(F.sum("cnt")).scalar()
    return _rename(counts.filter(F.col(VISITEE[0]).isNotNull() & (F.col("cnt") >= F.lit(share) * total))
                   .select(*VISITEE, F.col("cnt").cast("double").alias("est_cnt")), SHORT_VISITEE)


# ---- visits over time ---------------------------------------------------------

ARRIVAL, DEPARTURE = 6, 8

#: M/D/YYYY H:MM with a time from 0:00 to 23:59; whether the date exists is checked separately.
VISIT_TIME = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4} ([01]?[0-9]|2[0-3]):[0-5][0-9]\z"

MINUTES_A_DAY = 24 * 60


def visit_day(text: Column) -> Column:
    """The date of a visit time, null unless the whole text reads M/D/YYYY H:MM and the date exists."""
    part = lambda i: F.split_part(F.substring_index(text, " ", 1), F.lit("/"), F.lit(i))
    return F.when(text.rlike(VISIT_TIME), F.concat_ws("-", part(3), part(1), part(2)).try_cast("date"))


def visit_minute(text: Column) -> Column:
    """Minutes from 1970-01-01 0:00 to a visit time, in local time without clock changes; null if unusable."""
    clock = F.substring_index(text, " ", -1)
    of_day = (F.substring_index(clock, ":", 1).try_cast("bigint") * 60 + F.substring_index(clock, ":", -1).try_cast("bigint"))
    return F.unix_date(visit_day(text)).cast("bigint") * MINUTES_A_DAY + of_day


def visitee_daily_visits(visit_log: DataFrame) -> DataFrame:
    """Visits per exact visitee name and arrival day; lines without a usable arrival time share a null day."""
    visits = pick_fields(visit_log, {**VISITEE_FIELDS, "arrival": ARRIVAL}, VISIT_MIN_FIELDS)
    dated = visits.select(*VISITEE, visit_day(F.col("arrival")).alias("arrival_day"))
    return _rename(count_by(dated, [*VISITEE, "arrival_day"], "visits"), SHORT_VISITEE)


def peak_visitors_inside_per_day(visit_log: DataFrame) -> DataFrame:
    """The most visitors inside in any one minute of each day that had anyone inside.

    A visitor is inside from the minute of arrival until before the minute of
    departure. Arrivals and departures are first summed per minute, so a day has
    at most 1,440 rows however many visitors came, and days are swept side by
    side. Only the number of visitors who stay over midnight passes from day to
    day, over a table of one row for each calendar day.
    """
    stays = (pick_fields(visit_log, {"arrival": ARRIVAL, "departure": DEPARTURE}, DEPARTURE + 1)
             .select(visit_minute(F.col("arrival")).alias("start"), visit_minute(F.col("departure")).alias("end"))
             .filter(F.col("end") > F.col("start")))
    changes = (stays.select(F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")),
                                              F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))).alias("c"))
               .groupBy("c.at").agg(F.sum("c.step").alias("step"))
               .withColumn("day", F.floor(F.col("at") / MINUTES_A_DAY).cast("int")))

    so_far = Window.partitionBy("day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    days = (changes.withColumn("inside", F.sum("step").over(so_far)).groupBy("day")
            .agg(F.sum("step").alias("net"), F.max("inside").alias("rise"),
                 (F.min("at") % MINUTES_A_DAY == 0).alias("from_midnight")))
    by_day = Window.orderBy("day")
    days = days.withColumns({
        "overnight": F.sum("net").over(by_day.rowsBetween(Window.unboundedPreceding, 0)),
        "next_day": F.lead("day").over(by_day)})
    before = F.col("overnight") - F.col("net")
    peak = before + F.when(F.col("from_midnight"), F.col("rise")).otherwise(F.greatest("rise", F.lit(0)))
    # Days on which nobody came or went still hold those who stayed.
    quiet = F.when((F.col("overnight") > 0) & (F.col("next_day") > F.col("day") + 1),
                   F.sequence(F.col("day") + 1, F.col("next_day") - 1))
    found = (days.select("day", peak.alias("peak_visitors"))
             .unionByName(days.select(F.explode(quiet).alias("day"), F.col("overnight").alias("peak_visitors"))))
    return (found.filter(F.col("peak_visitors") > 0)
            .select(F.date_from_unix_date("day").alias("day"), "peak_visitors"))


# ---- repeated lines -------------------------------------------------------------

def duplicate_visit_lines(visit_log: DataFrame) -> DataFrame:
    """Line texts occurring more than once, with copies and the first occurrence by (file, line)."""
    first = F.min(F.struct("file_name", "line_no"))
    return (visit_log.groupBy("line")
            .agg(F.count(F.lit(1)).alias("copies"), first.alias("_first"))
            .filter(F.col("copies") > 1)
            .select("line", "copies", F.col("_first.file_name").alias("first_file_name"),
                    F.col("_first.line_no").alias("first_line_no")))


def visitor_companions(visit_log: DataFrame, least_days: int = 2) -> DataFrame:
    """Pairs of visitors who were inside with the same visitee in the same minute on at least `least_days` days.

    Columns: both names of the visitee, the names of visitors a and b (a before b) and
    days. A stay is filed under every hour that it touches, and only stays that share
    a visitee and an hour are compared. Visitors who saw a visitee on fewer days can
    have no companion there; they are left out first, which takes nearly everyone out
    of the largest crowds, those of public tours.
    """
    read = pick_fields(visit_log, {**VISITOR_FIELDS, **VISITEE_FIELDS, "arrival": ARRIVAL, "departure": DEPARTURE}, VISIT_MIN_FIELDS)
    stays = (read.select(*VISITEE, F.struct(*VISITOR).alias("visitor"), visit_minute(F.col("arrival")).alias("begin"),
                         visit_minute(F.col("departure")).alias("end")).filter(F.col("end") > F.col("begin")).distinct())
    by_day = stays.select("*", F.explode(F.sequence(F.floor(F.col("begin") / MINUTES_A_DAY),
                                                    F.floor((F.col("end") - 1) / MINUTES_A_DAY))).alias("day"))
    by_day = by_day.select(*VISITEE, "visitor", "day", F.greatest("begin", F.col("day") * MINUTES_A_DAY).alias("begin"),
                           F.least("end", (F.col("day") + 1) * MINUTES_A_DAY).alias("end"))
    days = by_day.groupBy(*VISITEE, "visitor").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    regular = days.filter("first < last").select(*VISITEE, "visitor") if least_days > 1 else days.select(*VISITEE, "visitor")
    filed = stored(by_day.join(regular, [*VISITEE, "visitor"], "left_semi").withColumn(
        "hour", F.explode(F.sequence(F.floor(F.col("begin") / 60), F.floor((F.col("end") - 1) / 60)))), "stays")

    side = lambda name: filed.select(*VISITEE, "day", "hour", *[F.col(c).alias(f"{name}_{c}") for c in ("visitor", "begin", "end")])
    together = (side("a").join(side("b"), [*VISITEE, "day", "hour"])
                .filter("a_visitor < b_visitor AND a_begin < b_end AND b_begin < a_end"))
    names = [F.col(f"{side}_visitor.{field}").alias(f"{side}_{short}") for side in "ab" for field, short in SHORT_VISITOR.items()]
    return (together.select(*VISITEE, "a_visitor", "b_visitor", "day").distinct()
            .groupBy(*VISITEE, "a_visitor", "b_visitor").agg(F.count(F.lit(1)).alias("days")).filter(F.col("days") >= least_days)
            .select(*VISITEE, *names, "days"))
