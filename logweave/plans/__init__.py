"""The queries, as functions from raw-table DataFrames to result DataFrames.

visits     visitor-record exports: counts and rankings of visitors and visitees
links      title and adjacency lines: page numbering, link parsing, graph queries
listener   Spark listener messages: event counts, task durations, application runs
model      a learned expected task duration for flagging slow tasks

Reference SQL that states a query's result for tests sits beside the code in
`sql/<query>.sql`, written for DuckDB over the raw tables.
"""

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The reference SQL text for query `name`."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
