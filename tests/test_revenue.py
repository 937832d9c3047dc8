"""Test the revenue bridge against manually calculated results."""

from spend_ledger.operators.revenue import build_revenue_bridge
from tests.support import charge, cost_lines

MONTHS = ["202511", "202512", "202601"]


def collect_revenue_bridge(spark, charges):
    return {
        (row[0], row[1]): tuple(row[2:])
        for row in build_revenue_bridge(cost_lines(spark, charges)).collect()
    }


def test_each_revenue_change_is_assigned_to_one_movement_type(spark):
    amounts_by_customer = {
        "grows, then shrinks": [10, 30, 25],
        "pauses": [10, None, 7],
        "starts with a credit": [-2, 20, -1],
        "never pays": [None, -3, 0],
    }
    charges = [
        charge(amount, month, account=customer)
        for customer, monthly_amounts in amounts_by_customer.items()
        for month, amount in zip(MONTHS, monthly_amounts, strict=True)
        if amount is not None
    ]
    # Value order: opening, gained, returned, expansion, contraction, lost, other change, closing, net retention.
    assert collect_revenue_bridge(spark, charges) == {
        ("202512", "USD"): (18, 22, 0, 20, 0, -10, -3, 47, 1.5),
        ("202601", "USD"): (47, 0, 7, 0, -5, -21, 3, 31, 0.48),
    }


def test_revenue_bridge_has_one_row_per_currency_and_month(spark):
    charges = [
        charge(4, "202510"),
        charge(6, "202601", currency=None),
        charge(9, None, currency="EUR"),
    ]
    no_activity = (0, 0, 0, 0, 0, 0, 0, 0, None)
    assert collect_revenue_bridge(spark, charges) == {
        ("202511", "USD"): (4, 0, 0, 0, 0, -4, 0, 0, 0),
        ("202512", "USD"): no_activity,
        ("202601", "USD"): no_activity,
        ("202511", None): no_activity,
        ("202512", None): no_activity,
        ("202601", None): (0, 6, 0, 0, 0, 0, 0, 6, None),
    }
