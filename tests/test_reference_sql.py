"""Every query that has reference SQL gives the same rows as DuckDB running that SQL."""

import os

import pytest

from ledgerloom import jobs
from ledgerloom.oracles import reference_sql
from tests.compare import assert_same_rows
from tests.conftest import data_dir

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, sf, name):
    folder = data_dir(sf)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} not present")
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, SQL[name])
