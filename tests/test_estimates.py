"""Test that approximate results stay within their documented error bounds."""

import math
from collections import defaultdict

import pytest

from ordermart.queries import customers, items, sql
from tests.support import collect_rows, fetch_sql_rows


@pytest.fixture(params=["awkward", "large"])
def folder(request, archive, data_root):
    return archive if request.param == "awkward" else str(data_root / "sf0.1")


def test_delivery_quantiles_are_within_rank_error_bound(spark, folder):
    hours_by_region = defaultdict(list)
    for region, value in fetch_sql_rows(folder, sql.statement("delivery_hours")):
        hours_by_region[region].append(value)
    estimates = collect_rows(items.approx_delivery_quantiles(spark, folder))
    assert {region: count for region, count, *_ in estimates} == {
        region: len(h) for region, h in hours_by_region.items()
    }
    for region, count, *quantiles in estimates:
        sorted_hours = sorted(hours_by_region[region])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((probability - 0.001) * count)
            max_rank = math.ceil((probability + 0.001) * count)
            assert (
                sorted_hours[max(min_rank, 1) - 1]
                <= estimate
                <= sorted_hours[max_rank - 1]
            )
