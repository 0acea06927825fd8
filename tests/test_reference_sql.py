"""Jobs against their reference SQL, run in DuckDB over the same tables."""

import pytest

from tradewind.plans import detail_jobs, topic_jobs
from tradewind.plans.reference_sql import BY_QUERY

from compare import assert_same, duck, rows_of_duck, rows_of_spark

JOBS = {name: getattr(detail_jobs, name, None) or getattr(topic_jobs, name) for name in BY_QUERY}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_job_matches_reference(spark, data_root, name, folder_name):
    import os

    folder = os.path.join(data_root, folder_name)
    df = JOBS[name](spark, folder)
    cols = df.columns
    assert_same(rows_of_spark(df, cols), rows_of_duck(duck(folder), BY_QUERY[name], cols), name)
