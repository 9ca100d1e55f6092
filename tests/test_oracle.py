"""Every query with a SQL statement of its result matches it on the small table sets."""

import os

import pytest

import oracle
from pitchside import jobs

NAMES = sorted(p.stem for p in oracle.SQL_DIR.glob("*.sql"))
SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    assert oracle.diff(getattr(jobs, name)(spark, folder), folder, name) is None
