"""Tests for pre-load row validation: which rows are rejected and how many are scanned."""

import pytest

from tests.builders import make_orders, collect_sorted_rows
from tests.scan_log import rows_scanned
from tillhouse.operators.quality import validate_rows
from tillhouse.schemas import FACT_ORDERS


def test_outputs_scan_only_their_own_rows_and_skip_join_when_keys_are_unique(
    spark, capsys
):
    rows = [{}] * 20 + [{"order_id": None}] * 2 + [{"amount": None}]
    accepted, rejected = validate_rows(
        make_orders(spark, rows).coalesce(1), FACT_ORDERS
    )
    with rows_scanned(spark) as scan_counts:
        assert len(accepted.collect()) == 20
        assert collect_sorted_rows(rejected, "reason") == [("missing_required",)] * 3
    assert sum(scan_counts.values()) == len(rows)
    accepted.explain()
    assert "Join" not in capsys.readouterr().out


@pytest.mark.parametrize("sound, faulty", [(0, 0), (2, 0), (0, 2)])
def test_accepted_or_rejected_output_can_be_empty(spark, sound, faulty):
    orders = make_orders(spark, [{}] * sound + [{"order_id": None}] * faulty)
    accepted, rejected = validate_rows(orders, FACT_ORDERS)
    assert (accepted.count(), rejected.count()) == (sound, faulty)
    assert (accepted.columns, rejected.columns) == (
        orders.columns,
        [*orders.columns, "reason"],
    )
