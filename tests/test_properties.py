"""Laws of slice copies, checked on generated condition lists."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.test_operators import ORDERS, ORDERS_SCHEMA
from twinsync.operators.counts import compare_counts

DAYS = [dt.date(2024, 9, 28) + dt.timedelta(days=i) for i in range(6)]
OPS = ["=", ">=", "<", "<="]
condition = st.builds(lambda op, d: f"{op} '{d.isoformat()}'", st.sampled_from(OPS), st.sampled_from(DAYS))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(1, 7), unique=True), st.lists(st.integers(1, 7), unique=True))
def test_abs_diff_is_symmetric(spark, left, right):
    orders = spark.createDataFrame(ORDERS, ORDERS_SCHEMA)
    lhs = orders.where(orders.order_id.isin(left or [-1]))
    rhs = orders.where(orders.order_id.isin(right or [-1]))
    one, two = compare_counts(lhs, rhs).collect()[0], compare_counts(rhs, lhs).collect()[0]
    assert (one[0], one[1], one[3]) == (two[1], two[0], two[3])
    assert one[3] == abs(len(left) - len(right))
