"""Plan lines of requests that each name a period, on rows made up for the test."""

import datetime as dt
import random
from decimal import Decimal

from subledger.operators.billing import requested_plan_lines

PLANS = {0: (1, Decimal(10), "Monthly"), 1: (1, Decimal(10), "Monthly"), 2: (1, None, None), 3: (1, Decimal(10), "monthly")}


def _rows():
    rng = random.Random(5)
    day = lambda: rng.choice([None] + [dt.date(2020, 1, 1) + dt.timedelta(n) for n in (0, 1, 2, 3, 5, 8, 90, 100, 200, 400)])
    return ([(i, rng.randrange(3), day(), day()) for i in range(200)],
            [(rng.randrange(3), rng.randrange(5), day(), day()) for _ in range(300)])


def _lines(spark, requests, subscriptions):
    return requested_plan_lines(
        spark.createDataFrame(requests, "request_id long, customer_id long, from_date date, to_date date"),
        spark.createDataFrame(subscriptions, "customer_id long, plan_id long, start_date date, end_date date"),
        spark.createDataFrame([(k, *v, True, False, True) for k, v in PLANS.items()],
                              "plan_id long, sp_id long, price decimal(8,3), cycle string, has_wifi boolean, has_tv boolean, has_mobile boolean"))


def test_subscriptions_clipped_alike_are_one_line(spark):
    requests, subscriptions = _rows()
    want = {(r, *PLANS[plan], max(s, f), min(e, t)) for r, c, f, t in requests for customer, plan, s, e in subscriptions
            if c == customer and plan in PLANS and None not in (f, t, s, e) and s <= t and e >= f}
    got = [(r.request_id, r.sp_id, r.plan_price, r.plan_cycle, r.start_date, r.end_date) for r in _lines(spark, requests, subscriptions).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_plan_lines_are_not_shuffled(spark):
    """There may be far more lines than subscriptions and requests."""
    plan = _lines(spark, *_rows())._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "Exchange" not in plan[:plan.index("Join")]
