"""The archive is the same however the releases are taken in. All records here are made up."""

from __future__ import annotations

from logweave.plans.archive import read_archive_quarantine, read_visit_archive, take_in_releases
from tests.conftest import rows_of


def visit(name: str, visitee: str = "Vale") -> str:
    return ",".join([name, "Ann", "n", *["x"] * 16, visitee, " é "])


FILES = {
    "r 1=a.csv": [visit("Moss"), visit("Moss") + "\r", visit("Moss") + "\r\r", visit("Reed"), "too,short"],
    "r2.csv": [visit("Moss"), visit("moss"), ""],
    "r3.csv": [visit("Reed", ""), visit("Reed")],
    "r4.csv": ["short"],
}


def table(spark, *names: str):
    return spark.createDataFrame([(name, i, line) for name in names for i, line in enumerate(FILES[name], 1)],
                                 "file_name string, line_no bigint, line string")


def test_files_one_by_one_again_and_together(spark, tmp_path):
    together, single = str(tmp_path / "together"), str(tmp_path / "single")
    take_in_releases(table(spark, *FILES), together)
    for name in ("r3.csv", "r 1=a.csv", "r2.csv", "r4.csv", "r 1=a.csv"):
        take_in_releases(table(spark, name), single)
    archive = rows_of(read_visit_archive(spark, together))
    assert archive == rows_of(read_visit_archive(spark, single))
    row = lambda name, first, last, copies, visitee="Vale", end="": (
        visit(name, visitee) + end, name, "Ann", "n", visitee, " é " + end, first, last, copies)
    assert archive == sorted([
        row("Moss", "r 1=a.csv", "r2.csv", 3), row("Moss", "r 1=a.csv", "r 1=a.csv", 1, end="\r"), row("moss", "r2.csv", "r2.csv", 1),
        row("Reed", "r 1=a.csv", "r3.csv", 2), row("Reed", "r3.csv", "r3.csv", 1, visitee="")], key=repr)
    short = [("r 1=a.csv", 5, "too,short"), ("r2.csv", 3, ""), ("r4.csv", 1, "short")]
    for path in (together, single):
        assert sorted(rows_of(read_archive_quarantine(spark, path))) == short
