"""Order histories and baskets on results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from golden import T0, golden_rows, write_tables

from marketlane import jobs


def at(month, day):
    return dt.datetime(2024, month, day)


def rows_of(frame):
    return sorted(map(tuple, frame.collect()))


def test_months_before_and_after_their_close(spark, tmp_path):
    rows = golden_rows()
    jan, feb = dt.date(2024, 1, 31), dt.date(2024, 2, 1)
    rows["order_headers"] = [
        (1, 1, jan, 3, 3, 1, at(1, 31), at(2, 1)),  # approved before the close: 165.50
        (1, 1, jan, 1, 5, 1, at(1, 31), at(2, 9)),  # now delivered in one installment: 162.50
        (2, 1, jan, 1, 5, 1, at(1, 31), at(2, 5)),  # delivered at the close, refunded later: 22.00
        (2, 1, jan, 1, 6, 1, at(1, 31), at(2, 6)),  # stamped at midnight of the close, so after it
        (3, 2, jan, 7, 3, 1, at(2, 8), at(2, 8)),  # entered after the close: 58.50
        (4, 3, feb, 2, 4, 1, at(2, 1), at(2, 1)),  # sent, never counted
    ]
    rows["order_headers"] += rows["order_headers"][:2]  # repeated rows change nothing
    folder = write_tables(spark, str(tmp_path), rows)
    got = rows_of(jobs.month_close_restatement(spark, folder).select(
        "order_month", "reported_orders", "current_orders", "added_orders", "dropped_orders", "reported_revenue", "current_revenue"
    ))
    assert got == [(dt.date(2024, 1, 1), 2, 2, 1, 1, D("187.50"), D("221.00"))]


def test_refunds_after_the_payout_date(spark, tmp_path):
    rows = golden_rows()
    day = dt.date(2024, 1, 1)  # Acme is paid on 11 January, Bolt on 31 January
    histories = {
        1: [(5, at(1, 3)), (6, at(1, 20)), (6, at(2, 9))],  # refunded twice in a row: one refund, before Bolt's payout
        2: [(5, at(1, 3)), (6, at(1, 11))],  # refunded on the payout date
        3: [(3, at(1, 3)), (6, at(3, 1))],  # never delivered
        4: [(5, at(1, 3)), (6, at(1, 9)), (5, at(1, 10)), (6, at(2, 2))],  # the later refund counts
    }
    rows["order_headers"] = [(i, 1, day, 1, s, 1, T0, stamp) for i, v in histories.items() for s, stamp in v] * 2
    got = rows_of(jobs.refunds_after_payout(spark, write_tables(spark, str(tmp_path), rows)))
    assert got == [(1, "Acme", "USD", 2, D("200.00"), dt.date(2024, 2, 2))]


def test_baskets(spark, tmp_path):
    rows = golden_rows()
    # Counted baskets: order 1 = Lamp, Book; order 2 = Mug, Lamp; order 3 = Book alone; order 4 is only sent.
    rows["order_items"] += [(6, 2, 1, 1, T0, T0), (7, 1, 1, 1, T0, T0), (8, 4, 2, 1, T0, T0), (9, 1, 99, 1, T0, T0)]
    got = rows_of(jobs.products_bought_together(spark, write_tables(spark, str(tmp_path), rows)))
    assert got == [(1, 1, 2, 1, 0.5, 1.5), (1, 2, 3, 1, 0.5, 0.75), (2, 1, 1, 1, 1.0, 1.5), (3, 1, 1, 1, 0.5, 0.75)]


def test_backlog_at_the_end_of_each_day(spark, tmp_path):
    rows = golden_rows()
    day = dt.date(2024, 1, 1)
    stamps = [
        (1, 3, dt.datetime(2024, 1, 1, 9)),
        (1, 4, dt.datetime(2024, 1, 1, 12)),  # only the day's last status counts
        (1, 5, at(1, 4)),  # midnight belongs to the day that begins
        (2, 4, dt.datetime(2024, 1, 2, 8)),
        (2, 9, dt.datetime(2024, 1, 4, 7)),  # a status without a label
        (2, 4, dt.datetime(2024, 1, 4, 9)),  # back by the end of the day: no move
    ]
    rows["order_headers"] = [(i, 1, day, 1, s, 1, T0, stamp) for i, s, stamp in stamps] * 2
    got = jobs.daily_order_backlog(spark, write_tables(spark, str(tmp_path), rows)).collect()
    assert len(got) == 4 * 4  # four days; Approved, Sent, Delivered and none
    moved = {(row.day.day, row.status): tuple(row)[2:] for row in got if any(tuple(row)[2:])}
    assert moved == {
        (1, "Sent"): (1, 1, 0),
        (2, "Sent"): (2, 1, 0),
        (3, "Sent"): (2, 0, 0),
        (4, "Sent"): (1, 0, 1),
        (4, "Delivered"): (1, 1, 0),
    }


def test_trial_balance_of_one_sale(spark, tmp_path):
    rows = golden_rows()
    rows["order_headers"] = rows["order_headers"][1:2]  # a mug for 20.00 and a fee of 2.00, paid at once
    got = rows_of(jobs.monthly_trial_balance(spark, write_tables(spark, str(tmp_path), rows)))
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert got == [
        (january, "USD", "buyer_receivable", D("22.00"), D("22.00"), D("0.00")),
        (january, "USD", "cash", D("22.00"), D("0.00"), D("22.00")),
        (january, "USD", "fee_income", D("0.00"), D("2.00"), D("-2.00")),
        (january, "USD", "seller_payable", D("0.00"), D("20.00"), D("-20.00")),
        (february, "USD", "cash", D("0.00"), D("20.00"), D("2.00")),
        (february, "USD", "seller_payable", D("20.00"), D("0.00"), D("0.00")),
    ]


def test_payouts_recover_refunds_until_nothing_is_owed(spark, tmp_path):
    rows = golden_rows()
    january = [dt.date(2024, 1, day) for day in (1, 3, 11, 12)]  # Acme is paid ten days later
    rows["order_headers"] = [(i, 1, day, 1, 5, 1, T0, at(1, 2)) for i, day in enumerate(january, 1)]
    rows["order_headers"].append((1, 1, january[0], 1, 6, 1, T0, at(1, 12)))  # refunded a day after its payout
    rows["order_items"] = [(1, 1, 1, 1, T0, T0)] + [(i, i, 2, 1, T0, T0) for i in (2, 3)]  # a lamp, then mugs
    rows["order_items"].append((4, 4, 1, 1, T0, T0))  # another lamp
    got = rows_of(jobs.seller_payout_run(spark, write_tables(spark, str(tmp_path), rows)))
    expected = [  # day, due, recovered, paid, owed
        (11, 100, 0, 100, 0),
        (12, 0, 100, 0, 100),
        (13, 20, 0, 0, 80),
        (21, 20, 0, 0, 60),
        (22, 100, 0, 40, 0),
    ]
    assert got == [(1, dt.date(2024, 1, day), "USD", *map(D, money)) for day, *money in expected]
