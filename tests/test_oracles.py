"""Every query with DuckDB SQL matches it row for row, on two data sets."""

from __future__ import annotations

import pytest

from candlewick.plans import batch, jobs, oracles
from compare import diff, rows_of_duckdb, rows_of_spark

ALL = {**oracles.ORACLES, **oracles.JOB_ORACLES}
NAMES = sorted(ALL)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    df = getattr(batch, name, None) or getattr(jobs, name)
    df = df(spark, folder)
    cols, expected = rows_of_duckdb(ALL[name], folder)
    assert df.columns == cols
    problems = diff(rows_of_spark(df), expected)
    assert not problems, "\n".join(problems)
