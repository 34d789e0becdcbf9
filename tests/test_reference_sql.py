"""Every query with a reference SQL statement matches it on the sf0.01 and odd tables."""

import pytest

from barsmith.plans import jobs
from barsmith.sqlref import reference_sql, sql_files

from .compare import assert_same_rows, duckdb_result

NAMES = sorted(sql_files())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, tables_in, name, folder):
    tables = tables_in(folder)
    got = getattr(jobs, name)(spark, tables)
    assert_same_rows(got, duckdb_result(tables, reference_sql(name)))
