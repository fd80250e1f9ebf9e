"""Which of the names in a visitor log mean the same visitee.

One person is entered with and without a title, with the name fields swapped, in
capitals, or misspelled. Names are compared by their words, so that order, case,
titles and punctuation do not matter. A misspelling is a rare name that differs from
a much more frequent one by one letter left out, added, changed or moved.

Two such names agree once a letter is left out of each, so each name is filed under
all its forms with one letter missing. Under each form only the most frequent name
can be the right spelling: names are compared with that one, never pairwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.names import fold_ascii_name, fold_name, is_ascii
from logweave.operators.graph import connected_components
from logweave.plans.visits import visitee_visit_counts
from logweave.session import stored

#: Words that are no part of a person's name.
TITLES = ("MR", "MRS", "MS", "MISS", "DR", "PROF", "HON", "SEN", "REP", "GEN", "COL", "CAPT", "AMB", "SIR", "REV", "JR", "SR")

#: In shorter names one letter is too large a part to be a slip.
LEAST_LETTERS = 7

#: A right spelling has at least so many times the visits of its misspellings.
TIMES_AS_FREQUENT = 5


def name_words(names: list[Column]) -> Column:
    """The words of folded names in one order, without titles."""
    words = F.split(F.regexp_replace(F.concat_ws(" ", *names), r"[^\p{L}\p{M}]+", " "), " ")
    return F.array_sort(F.filter(words, lambda word: (word != "") & ~word.isin(*TITLES)))


def _misspelled(people: DataFrame) -> DataFrame:
    """(src, dst): ids of names that look like a slip of a much more frequent name's pen, and of that name."""
    # A slip in a first letter can change the order of the words, so both orders are filed.
    spelled = people.select("id", "visits", F.explode(F.array_distinct(F.array(
        F.array_join("words", " "), F.array_join(F.reverse("words"), " ")))).alias("name")).filter(F.length("name") >= LEAST_LETTERS)
    shorter = lambda i: F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name")))
    filed = spelled.select("id", "visits", F.explode(F.array_distinct(F.concat(
        F.array("name"), F.transform(F.sequence(F.lit(1), F.length("name")), shorter)))).alias("form"))
    filed = stored(filed, "name-forms")
    frequent = filed.groupBy("form").agg(F.max("visits").alias("most"), F.max_by("id", F.struct("visits", "id")).alias("right"))
    return (filed.join(frequent, "form").filter((F.col("most") >= TIMES_AS_FREQUENT * F.col("visits")) & (F.col("id") != F.col("right")))
            .groupBy(F.col("id").alias("src")).agg(F.max_by("right", F.struct("most", "right")).alias("dst")))


def visitee_alias_groups(visit_log: DataFrame) -> DataFrame:
    """Every visitee name as stored, with its visits, and the person it means.

    Columns last_name, first_name, visits; person_last_name and person_first_name,
    the most frequent of the person's names; person_visits, under all of them. Names
    without letters are one person each.
    """
    names = visitee_visit_counts(visit_log)
    plain = reduce(lambda a, b: a & b, [is_ascii(n) for n in ("last_name", "first_name")])
    worded = lambda rows, fold: rows.withColumn("words", name_words([fold("last_name"), fold("first_name")]))
    keyed = worded(names.filter(plain), fold_ascii_name).unionByName(worded(names.filter(~plain), fold_name))
    unnamed = F.size("words") == 0
    keyed = stored(keyed.withColumn("id", F.when(unnamed, F.xxhash64("last_name", "first_name")).otherwise(F.xxhash64("words"))), "names")
    people = keyed.groupBy("id", "words").agg(F.sum("cnt").alias("visits"))
    links = stored(_misspelled(people), "misspelled")
    groups = connected_components(people.select("id"), links)
    named = keyed.join(groups, "id")
    best = named.groupBy("component").agg(
        F.max_by(F.struct("last_name", "first_name"), F.struct("cnt", "last_name", "first_name")).alias("person"),
        F.sum("cnt").alias("person_visits"))
    return named.join(best, "component").select(
        "last_name", "first_name", F.col("cnt").alias("visits"), F.col("person.last_name").alias("person_last_name"),
        F.col("person.first_name").alias("person_first_name"), "person_visits")
