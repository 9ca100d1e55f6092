"""The daily intake on small invented responses: failures cost one response, and a stopped run goes on where it stood."""

import pytest
from pitchside.session import fresh_dir
from pitchside.sources.tables import Warehouse
from test_arrival import PARTS, match

BAD = {**match(3), "utcDate": "soon"}
DAY = [*PARTS, ("matches", "PL", 2024, {"matches": [match(4), BAD]}), ("standings", "XX", 2024, {"standings": []}), ("persons", None, None, None)]


def test_an_append_writes_only_new_rows(spark):
    seed, root = fresh_dir(spark, "seed"), fresh_dir(spark, "append")
    spark.range(5).write.parquet(f"{seed}/numbers.parquet")
    wh = Warehouse(spark, root, seed=seed)
    for _ in range(2):
        assert wh.append(spark.range(5, 7), "numbers", "batch-1").count() == 2
    assert spark.read.parquet(*wh.appended("numbers")).count() == 2
    # The table knows where it started, also without being told again.
    assert Warehouse(spark, root).table("numbers").count() == 7
