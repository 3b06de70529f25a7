"""Every named query equals its reference SQL, on regular and on odd tables."""

import pytest

from downline.plans import catalog
from tests.compare import diff
from downline.plans.reference import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference(spark, data_root, name, folder):
    base = f"{data_root}/{folder}"
    problem = diff(getattr(catalog, name)(spark, base), base, SQL[name])
    assert problem is None, problem
