"""Every job that has a SQL statement of its result returns exactly those rows."""

import pytest

from tests.comparing import assert_same_rows, data_dir
from tradewind import jobs, sqltext

NAMES = sorted(sqltext.statements())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement(spark, name, folder):
    tables = data_dir(folder)
    result = getattr(jobs, name)(spark, tables)
    assert_same_rows(result, tables, sqltext.statement(name))
