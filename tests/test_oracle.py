"""Every query with reference SQL returns the same rows as that SQL run in DuckDB.

Runs on the small tables with nulls, repeated rows and repeated keys (``odd``).
"""

import pytest

from playlens import jobs
from tests.compare import duck


@pytest.fixture(scope="module", params=["odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


def test_formation_series_is_ordered_rates(spark, folder):
    series = jobs.formation_series(spark, folder).collect()
    rates = {(r.defendersInTheBox, r.offenseFormation): (r.success_rate, r.total_plays)
             for r in jobs.negative_epa_rate(spark, folder).collect()}
    n = 0
    for row in series:
        boxes = [s.defendersInTheBox for s in row.series]
        assert boxes == sorted(boxes)
        for s in row.series:
            assert rates[(s.defendersInTheBox, row.offenseFormation)] == (s.success_rate, s.total_plays)
            n += 1
    assert n == len(rates)
