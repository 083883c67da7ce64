"""Tests for the store analytics, using small inputs with hand-computed expected results."""

from datetime import date, datetime, timedelta

from tests.rows import day, february, transaction_row, store_row
from tillhouse.analytics import queries


def sale(on, amount=10.0, code="007", **overrides):
    return transaction_row(
        f"{code} {on}",
        amount=amount,
        transaction_date=on,
        store_id_origin=code,
        **overrides,
    )


def test_growth_compares_only_like_for_like_stores_with_sales_in_both_months(answer):
    stores = [
        store_row(7, perimeter="LFL"),
        store_row(8, perimeter="LFL"),
        store_row(9, perimeter="lfl"),
    ]
    stores.append(store_row(10, perimeter="LFL", region="South"))
    sales = [
        *[sale(february(28)), sale(day(1), 15.0, "7")],
        *[sale(date(2026, 1, 31), code="008"), sale(day(1), code="008")],
        *[sale(february(1), code="009"), sale(day(1), code="009")],
        *[sale(february(1), 0.0, "010"), sale(day(1), code="010")],
    ]
    assert answer(queries.like_for_like_growth, transactions=sales, store=stores) == [
        (None, day(1), 1, 15.0, 10.0, 150.0),
        ("South", day(1), 1, 10.0, 0.0, None),
    ]


def test_rolling_totals_use_calendar_days(answer):
    sales = [
        sale(february(28), 1.0),
        sale(day(6), 20.0),
        sale(day(28), 300.0),
        sale(None),
        sale(day(1), code=None),
    ]
    trend = {
        row[1]: row[2:]
        for row in answer(queries.store_revenue_trend, transactions=sales)
    }
    assert len(trend) == 29
    assert [trend[day(day_number)] for day_number in (1, 6, 7, 27, 28)] == [
        (0.0, 1.0, 1.0, 0.0),
        (20.0, 21.0, 21.0, 20.0),
        (0.0, 20.0, 21.0, 20.0),
        (0.0, 0.0, 21.0, 20.0),
        (300.0, 300.0, 320.0, 320.0),
    ]


def test_anomaly_requires_eight_samples_nonzero_spread_and_more_than_five_deviations(
    answer,
):
    weekly_amounts = {
        "001": [9, 9, 9, 9, 11, 11, 15, 15.01],
        "002": [9, 9, 9, 11, 11, 11, 99],
        "003": [9, 9, 9, 9, 9, 9, 9, 99],
    }
    sales = [
        sale(day(1) + timedelta(weeks=week - 7), amount, code)
        for code, amounts in weekly_amounts.items()
        for week, amount in enumerate(amounts)
    ]
    assert answer(queries.store_revenue_anomalies, transactions=sales) == [
        ("001", day(1), 1501, 1000.0, 100.0, 5.01)
    ]


def test_store_tier_is_effective_from_snapshot_date(answer):
    stores = [
        store_row(load=load_day, store_tier_grade=tier)
        for load_day, tier in ((2, "C"), (4, "A"), (4, "B"))
    ]
    sales = [sale(day(day_number), float(day_number)) for day_number in range(1, 6)]
    assert answer(
        queries.sales_by_store_tier_at_sale, transactions=sales, store=stores
    ) == [
        (day(1), None, 1, 1, 1.0),
        (day(1), "B", 2, 2, 9.0),
        (day(1), "C", 2, 2, 5.0),
    ]


def test_restatements_include_both_stores_of_reassigned_sale_and_exclude_new_dates(
    answer,
):
    before = {"_loaded_at": datetime(2026, 2, 26, 23, 59)}
    after = {"_loaded_at": datetime(2026, 2, 27)}
    reassigned = sale(february(24), **before)
    resent = sale(february(25), **before)
    sales = [
        reassigned,
        reassigned | after | {"store_id_origin": None},
        resent,
        resent | after,
        sale(february(26), **after),
    ]
    assert answer(queries.sales_restatements, transactions=sales) == [
        (february(24), None, 0, 1, 0.0, 10.0),
        (february(24), "007", 1, 0, 10.0, 0.0),
    ]


def test_fulfilment_flow_share_is_relative_to_all_origin_store_sales(answer):
    sales = [
        *[
            transaction_row("R1", line_id=line_id, store_id_fullfilled="8")
            for line_id in (1, 2)
        ],
        transaction_row("own stock", store_id_fullfilled="7", quantity_sold=5),
        transaction_row("unknown stock", store_id_fullfilled=None),
    ]
    assert answer(queries.fulfilment_flows, transactions=sales) == [
        ("007", "008", None, 1, 2, 20.0, 25.0)
    ]


def test_like_store_chains_resolve_to_root_broken_link_or_cycle(answer):
    links = {
        1: None,
        2: "001",
        3: "2",
        4: "404",
        5: "4",
        6: " 1",
        7: "7",
        8: "7",
        None: "1",
    }
    assert answer(
        queries.like_store_chains,
        store=[
            store_row(store_id, like_store_id=target_id)
            for store_id, target_id in links.items()
        ],
    ) == [
        (1, "ROOT", 1, 0),
        (2, "ROOT", 1, 1),
        (3, "ROOT", 1, 2),
        (4, "BROKEN", 4, 0),
        (5, "BROKEN", 4, 1),
        (6, "BROKEN", 6, 0),
        (7, "LOOP", None, None),
        (8, "LOOP", None, None),
    ]
