"""Names that mean one visitee are merged, and those of different people are not. All names here are made up."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from logweave.plans.aliases import visitee_alias_groups

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def visit(last: str, first: str) -> tuple[str]:
    return (",".join([""] * 19 + [last, first]),)


def made_up_name(rng: random.Random) -> str:
    return "".join(rng.choice("bcdfgklmnprstvz") + rng.choice("aeiou") for _ in range(rng.choice([3, 4]))).title()


def slip(rng: random.Random, name: str) -> str:
    at, letter = rng.randrange(len(name)), rng.choice(LETTERS)
    return rng.choice([name[:at] + name[at + 1:], name[:at] + letter + name[at:], name[:at] + letter + name[at + 1:]])


def test_planted_aliases_are_found(spark):
    rng = random.Random(9)
    people, visits = {}, Counter()
    for person in range(400):
        last, first = made_up_name(rng), made_up_name(rng)
        aliases = [(last, first), (first, last), (last.upper() + " ", first), (last, f"Dr. {first}"), (slip(rng, last), first), (last, slip(rng, first))]
        for alias, times in zip(aliases, (rng.randrange(30, 90), 2, 1, 3, 1, 2)):
            people.setdefault(alias, person)
            visits[alias] += times
    rows = [visit(*alias) for alias, times in visits.items() for _ in range(times)]
    found = {(r["last_name"], r["first_name"]): r for r in visitee_alias_groups(spark.createDataFrame(rows, "line string")).collect()}
    assert {name: r["visits"] for name, r in found.items()} == visits

    groups: dict = {}
    for name, r in found.items():
        groups.setdefault((r["person_last_name"], r["person_first_name"]), []).append(name)
    together = {frozenset(pair) for names in groups.values() for pair in combinations(names, 2)}
    meant: dict = {}
    for name, person in people.items():
        meant.setdefault(person, []).append(name)
    wanted = {frozenset(pair) for names in meant.values() for pair in combinations(names, 2)}
    assert len(together & wanted) >= 0.98 * len(wanted) and len(together & wanted) >= 0.98 * len(together)
    assert all(sum(visits[name] for name in names) == found[names[0]]["person_visits"] for names in groups.values())


def test_similar_names_of_equal_weight_and_short_ones_stay_apart(spark):
    rows = [visit("Marlowe", "Anna")] * 9 + [visit("Marlowe", "Anne")] * 8 + [visit("Li", "Bo")] * 50 + [visit("Li", "Ba")]
    rows += [visit("", "")] * 3 + [visit("?", "")] + [visit("Zoé", "Quill"), visit("QUILL", "Zoé")]
    found = visitee_alias_groups(spark.createDataFrame(rows, "line string")).collect()
    assert len(found) == 8 and len({(r["person_last_name"], r["person_first_name"]) for r in found}) == 7
