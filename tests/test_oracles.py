"""Each job against its independently written SQL twin, on the sf0.01 tables and on the odd
rows."""

import pytest

from turnstile.plans import oracles
from turnstile.plans.registry import JOBS

from .compare import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", oracles.available())
def test_job_matches_sql(spark, sf001, con, name):
    job = JOBS[name]
    assert_same(job(spark, sf001), con, oracles.load(name))


@pytest.fixture(scope="module")
def odd_con(odd):
    return duck(odd)


@pytest.mark.parametrize("name", oracles.available())
def test_job_matches_sql_on_odd_rows(spark, odd, odd_con, name):
    """The same comparison on a small copy of the tables with nulls, repeated rows and keys."""
    assert_same(JOBS[name](spark, odd), odd_con, oracles.load(name))
