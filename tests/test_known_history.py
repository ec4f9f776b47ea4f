"""What was known at any instant equals the type 2 history of the messages received by then.

All companies and messages are made up for the test.
"""

import datetime as dt
import random

from pyspark.sql import functions as F

from marketmart.plans.history import build_company_bitemporal_history, build_company_scd2_history
from tests.compare import diff_rows
from tests.rows import profiles, updates

COLUMNS = ["symbol", "valid_from", "valid_to", "headquarters", "exchange", "sector", "industry", "full_time_employees"]
NOON = dt.datetime(2019, 6, 1, 12, tzinfo=dt.timezone.utc)


def test_known_history_repeats_past_reports(spark):
    draw = random.Random(4)
    companies = profiles(spark, [{"symbol": s, "city": "Aston", "profile_date": dt.date(2019, 6, 3)} for s in ("BUSY", "CALM", "STILL")])
    messages = []
    for i in range(90):
        symbol = "BUSY" if i % 6 else draw.choice(["CALM", "UNKNOWN"])
        at = NOON + dt.timedelta(hours=12 * draw.randrange(60))  # some arrive together, or before the profile
        day = dt.date(2019, 6, 1) + dt.timedelta(days=draw.randrange(25))
        city = draw.choice(["Aston", "Borle", None])
        messages.append({"update_id": i, "symbol": symbol, "effective_date": day, "city": city, "received_at": at})
    messages += messages[10:30]  # delivered again
    changes = updates(spark, messages)
    history = build_company_bitemporal_history(companies, changes).cache()
    for hours in (-24, 36, 100, 101, 300, 500, 720, 10_000):
        instant = F.lit(NOON + dt.timedelta(hours=hours))
        held = history.filter((F.col("known_from") <= instant) & (F.col("known_to").isNull() | (F.col("known_to") > instant)))
        expected = build_company_scd2_history(companies, changes.filter(F.col("received_at") <= instant))
        if hours < 36:
            expected = expected.limit(0)  # the profiles aren't known yet
        assert not diff_rows([tuple(r) for r in held.select(COLUMNS).collect()], [tuple(r) for r in expected.select(COLUMNS).collect()])
    assert history.filter("known_from = known_to").isEmpty()
    again = build_company_bitemporal_history(companies, changes.orderBy(F.desc("update_id")).union(changes))
    assert not diff_rows([tuple(r) for r in again.collect()], [tuple(r) for r in history.collect()])
