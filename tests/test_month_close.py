"""Month closing against a walk over each account's lines."""

from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from tallystream.operators.month_close import close_months
from tallystream.sources.tables import LEDGER, read_table


def month_after(month):
    return (month + timedelta(31)).replace(day=1)


def walked(lines):
    accounts, out = defaultdict(list), {}
    for r in lines:
        if r.created_at:
            accounts[r.account_id].append(r)
    latest = max(r.created_at for rows in accounts.values() for r in rows)

    for account, rows in accounts.items():
        def at(instant, inclusive=False):
            so_far = [r for r in rows if r.created_at < instant or (inclusive and r.created_at == instant)]
            return max(so_far, key=lambda r: (r.event_seq, r.id)).balance_after if so_far else 0

        start = min(r.created_at for r in rows).replace(day=1, hour=0, minute=0, second=0, microsecond=0)
        while start <= latest:
            end = month_after(start)
            own = [r for r in rows if start <= r.created_at < end]
            times = sorted({start, end, *(r.created_at for r in own)})
            spans = [(at(a, True), (b - a) / (end - start)) for a, b in zip(times, times[1:])]
            plus, minus = sum(max(r.amount_cents, 0) for r in own), sum(min(r.amount_cents, 0) for r in own)
            opening, closing = at(start), at(end)
            out[account, start.date()] = (
                *(opening, closing, len(own), plus, minus, closing - opening - plus - minus),
                *(sum(b * share for b, share in spans), sum(share for b, share in spans if b < 0)),
            )
            start = end
    return out


def check(ledger):
    found, expected = close_months(ledger).collect(), walked(ledger.collect())
    assert len(found) == len(expected)
    for r in found:
        assert tuple(r[2:8]) == expected[r.account_id, r.month][:6], r
        assert tuple(r[8:]) == pytest.approx(expected[r.account_id, r.month][6:], rel=1e-9, abs=1e-6), r


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_a_walk_over_all_lines(spark, data_root, folder):
    check(read_table(spark, str(data_root / folder), "ledger_lines"))


def test_late_lines_borders_and_idle_months(spark):
    def utc(*parts):
        return datetime(*parts, tzinfo=timezone.utc)

    rows = [
        (1, "a", "t1", 100, 1, 100, utc(2025, 12, 31, 23, 59, 59)),
        (2, "a", "t2", -300, 3, -200, utc(2026, 2, 1)),  # on the border
        (3, "a", "t3", 50, 2, 150, utc(2026, 2, 3, 12)),  # created later, but earlier in sequence
        (4, "a", "t4", 9, 3, 7, utc(2026, 2, 3, 12)),
        (5, "A", "t5", -5, 1, -5, utc(2026, 5, 9)),
        (6, "a ", "t6", 5, 1, 5, utc(2026, 3, 1)),
    ]
    ledger = spark.createDataFrame(rows, LEDGER)
    check(ledger)
    months = close_months(ledger).where("account_id = 'a'").orderBy("month").collect()
    assert [r.lines for r in months] == [1, 0, 3, 0, 0, 0]
    assert all(a.closing_balance == b.opening_balance for a, b in zip(months, months[1:]))
    assert close_months(ledger.limit(0)).count() == 0
