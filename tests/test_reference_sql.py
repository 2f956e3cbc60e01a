"""Every query with reference SQL beside its code equals that SQL on DuckDB."""

import os

import pytest

from quarry.plans import events, orders, social
from quarry.reference_sql import reference_queries
from sqlcheck import compare, duck

QUERIES = reference_queries()
MODULES = (orders, social, events)


def _job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


# The order x course fan-out is millions of rows at sf0.01; it is compared on
# the smallest tables, its aggregates on the larger ones.
FAN_OUT = {"package_bridge_join"}


@pytest.mark.parametrize("name", sorted(set(QUERIES) - FAN_OUT))
def test_query_equals_reference_sql(spark, sf01, con, name):
    compare(_job(name)(spark, sf01), con, QUERIES[name])


@pytest.fixture(scope="module")
def odd(data_root):
    folder = os.path.join(data_root, "odd")
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - FAN_OUT))
def test_odd_tables(spark, odd, name):
    """The copy of the tables with nulls, repeated rows and repeated keys."""
    folder, con = odd
    compare(_job(name)(spark, folder), con, QUERIES[name])
