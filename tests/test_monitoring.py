import pytest

from martlet.plans import monitoring as mon
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_export_freshness(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(mon.export_freshness(spark, path), path, mon.EXPORT_FRESHNESS_SQL)


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_status_transitions(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(mon.order_status_transitions_from(spark, path), path,
                mon.ORDER_STATUS_TRANSITIONS_SQL)
