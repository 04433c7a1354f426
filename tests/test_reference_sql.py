"""Every query with reference SQL agrees with DuckDB on the smallest tables and on the odd ones."""

import os

import pytest

from compare import compare, duck
from marketweave.plans import queries as q
from marketweave.plans import reference_sql

NAMES = sorted(reference_sql.BY_QUERY)
FUNCS = {name: getattr(q, name) for name in NAMES}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, duck(root)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, tables, name):
    root, con = tables
    problems = compare(FUNCS[name](spark, root), con, reference_sql.BY_QUERY[name])
    assert not problems, "\n".join(problems[:5])
