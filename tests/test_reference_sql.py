"""Every report job against its DuckDB reference SQL, on the stored tables."""

import pytest
from helpers import assert_same_rows, data_dir
from reference_index import REFERENCE_SQL


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, sf):
    from cohortlab.plans import jobs

    folder = data_dir(sf)
    job = getattr(jobs, name)
    assert_same_rows(job(spark, folder), REFERENCE_SQL[name], folder)
