"""Jobs with reference SQL return exactly what the SQL returns, on the
sf0.01 tables and on the small table copy with nulls and repeated rows."""

import os

import pytest

from helpers import assert_same
from speechframe.plans import catalog
from speechframe.plans.sql import available, reference_sql


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    assert_same(catalog.JOBS[name](spark, root), root, reference_sql(name))
