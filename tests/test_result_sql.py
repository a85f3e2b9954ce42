"""Every job with result SQL returns exactly what DuckDB computes from that SQL."""

import os

import pytest

from complake.plans import jobs
from complake.plans.oracle import ORACLE_SQL
from tests.compare import diff, duckdb_rows

# Jobs that write many date partitions are checked at the smallest scale only.
WRITE_HEAVY = {
    "fact_complaints", "fact_videos", "complaint_star_schema", "video_star_schema", "refresh_lake",
}


def _check(spark, tables: str, name: str) -> None:
    df = getattr(jobs, name)(spark, tables)
    rows = df.collect()
    cols, expected = duckdb_rows(tables, ORACLE_SQL[name])
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    problem = diff(rows, expected)
    assert not problem, f"{name}:\n{problem}"


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_smallest_scale(spark, data_dir, name):
    _check(spark, f"{data_dir}/sf0.001", name)


@pytest.mark.parametrize("name", sorted(set(ORACLE_SQL) - WRITE_HEAVY))
def test_dirty_copy(spark, data_dir, name):
    """The small copy of the tables with extra nulls, repeated rows and repeated keys."""
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no dirty copy of the tables next to the scales")
    _check(spark, odd, name)
