"""The three loads and their rejects against independently written SQL."""

from __future__ import annotations

import pytest

from quarry.jobs import checks_sql as q
from quarry.jobs import loads
from tests.compare import assert_same, duck

CASES = [
    (loads.load_products, q.LOAD_PRODUCTS_SQL),
    (loads.load_orders, q.LOAD_ORDERS_SQL),
    (loads.load_order_items, q.LOAD_ORDER_ITEMS_SQL),
    (loads.products_rejects, q.PRODUCTS_REJECTS_SQL),
    (loads.orders_rejects, q.ORDERS_REJECTS_SQL),
    (loads.order_items_rejects, q.ORDER_ITEMS_REJECTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_load_matches_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_same(job(spark, source), duck(source), sql)
