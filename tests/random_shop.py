"""Random landed loads, made up for tests: much repetition, NULL keys, conflicting copies, bad numbers and
times, uncommitted and empty loads."""

from __future__ import annotations

import datetime as dt
import random

from tests.mini import PRODUCTS, MiniShop

PRODUCT_IDS = [p for p, _ in PRODUCTS]

# (good values, bad values); a value is bad one time in eight.
STATUSES = (["delivered", "shipped", "canceled", "unavailable"], ["Delivered", "teleported", None, ""])
TIMES = (["2017-11-24 10:00:00", "2017-11-24T09:00:00", "2017-11-24"], ["2017-13-45 10:00:00", "N/A", None])
NUMBERS = (["1", "01", "2", "3"], [" 2", "x", None, "1.0"])
MONEY = (["10.00", "9.99", "19.999", "7.5", "0"], ["-5.00", "abc", None, "  42.10 "])


def _pick(rnd, values):
    good, bad = values
    return rnd.choice(bad) if rnd.random() < 0.125 else rnd.choice(good)


def random_shop(seed: int, times=TIMES) -> MiniShop:
    rnd = random.Random(seed)
    mini = MiniShop()
    days = [dt.date(2017, 11, 24), dt.date(2017, 11, 25)]
    for day_no, day in enumerate(days):
        for load_no in range(rnd.randint(1, 3)):
            at = dt.datetime(2017, 12, 1 + load_no, 3, day_no)
            ids = [rnd.choice(["o1", "o2", "o3", "o4", None]) for _ in range(rnd.choice([0, 6, 12, 12]))]
            orders = [
                (i, _pick(rnd, (["c1", "c2"], [None])), _pick(rnd, STATUSES), _pick(rnd, times),
                 _pick(rnd, times), _pick(rnd, times))
                for i in ids
            ]
            orders += orders[: rnd.randint(0, 3)]  # exact repeats
            items = [
                (_pick(rnd, (["o1", "o2", "o3", "o4"], ["o9", None])), _pick(rnd, NUMBERS),
                 _pick(rnd, (PRODUCT_IDS, ["p404", None])), _pick(rnd, (["s1", "s2"], [None])),
                 _pick(rnd, MONEY), _pick(rnd, MONEY))
                for _ in range(rnd.choice([0, 12, 20, 20]))
            ]
            pays = [
                (_pick(rnd, (["o1", "o2", "o3", "o4"], [None, "o9"])), _pick(rnd, NUMBERS),
                 _pick(rnd, (["voucher", "boleto"], [None, "Credit Card"])), _pick(rnd, NUMBERS), _pick(rnd, MONEY))
                for _ in range(rnd.randint(0, 10))
            ]
            mini.land(day, at, orders, items, pays, commit=rnd.random() < 0.8)
    return mini
