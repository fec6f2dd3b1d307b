"""Each query against its reference SQL, on the regular and the odd tables.

The odd tables carry NULLs, repeated rows and repeated keys, so they probe
the NULL and duplicate rules that the regular tables rarely hit.
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck_connection
from oracle_cases import CASES


@pytest.fixture(scope="module")
def duck_sf(sf_dir):
    return duck_connection(sf_dir)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_connection(odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf_dir, duck_sf, name):
    runner, sql = CASES[name]
    assert_same_rows(runner(spark, sf_dir), duck_sf, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    runner, sql = CASES[name]
    assert_same_rows(runner(spark, odd_dir), duck_odd, sql)
