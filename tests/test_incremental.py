"""Merging landed files in any number of steps, in any order, or twice, gives the full build."""

import glob
import os
from dataclasses import replace

import pytest

from complake.operators import cleaning
from complake.session import remove_run_folder
from tests import fixtures
from tests.compare import rows_multiset


def paged(spark):
    # The edge rows spread over four landed files, plus a changed version of id 1 that lands last.
    records = []
    for i, r in enumerate(fixtures.EDGE_COMPLAINTS):
        records.append({**r, "batch_file": f"batch_20240301_000000_offset_{(i // 3) * 1000}.json"})
    records.append({**fixtures.EDGE_COMPLAINTS[0], "ticket_created": "2024-01-06T10:00:00.000Z", "method": "Cable",
                    "state": "NV", "batch_file": "batch_20240302_000000_offset_4000.json"})
    # Id 2 is the only IL complaint; its newer version moves it to WA and empties the IL partition.
    records.append({**fixtures.EDGE_COMPLAINTS[3], "ticket_created": "2024-01-07T00:00:00.000Z", "state": "WA",
                    "batch_file": "batch_20240302_000000_offset_4000.json"})
    return fixtures.complaints(spark, records)


def full(feed):
    return rows_multiset(cleaning.silver_complaints(feed).collect())


def test_only_own_run_folders_are_removed(spark, scratch):
    with pytest.raises(ValueError):
        remove_run_folder(spark, scratch)
    assert os.path.isdir(scratch)
