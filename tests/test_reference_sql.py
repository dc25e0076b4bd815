"""Every report that has reference SQL must match it (DuckDB over the same Parquet)."""

import pytest

from retailscope.plans import clusters, cohorts, dashboard, lifecycle, markets, quality, scoring, significance
from retailscope.plans.oracles import oracle_queries
from tests.helpers import assert_frames_match, duck_over

MODULES = (quality, scoring, dashboard, markets, cohorts, significance, clusters, lifecycle)
ORACLES = oracle_queries()


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    got = job(name)(spark, data_dir).toPandas()
    want = duck_over(data_dir).sql(ORACLES[name]).df()
    assert_frames_match(got, want)
