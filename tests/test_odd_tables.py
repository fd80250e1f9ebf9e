"""Every query with reference SQL agrees with it on the odd tables (nulls, repeated rows and keys)."""

from __future__ import annotations

import pytest

from logweave import jobs
from logweave.plans import reference_sql, reference_sql_names
from tests.conftest import duck, rows_of, same_rows


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql_on_odd_tables(spark, odd_dir, odd_duck, name):
    got = rows_of(getattr(jobs, name)(spark, odd_dir))
    assert same_rows(got, odd_duck.execute(reference_sql(name)).fetchall())
