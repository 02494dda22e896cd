"""Customer versions, changed days and churn risk on small built rows."""

from __future__ import annotations

import datetime as dt

from tillstar.plans.history import changed_days, customer_churn_risk, customer_history


def test_versions_open_only_when_a_state_changes(spark):
    rows = [(1, "A", "a@x", "Ulm", "01/01/2024"), (1, "A", "a@x", "Ulm", "02/01/2024"), (1, "A", "b@x", None, "03/01/2024"),
            (1, "A", "b@x", None, "03/01/2024"), (1, "A", "a@y", "Ulm", "03/01/2024"), (1, "Old", None, None, "no date"), (2, None, None, None, None)]
    got = customer_history(spark.createDataFrame(rows, "customer_id long, name string, email string, city string, signup_date string"))
    january, march = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, 1, "Old", None, None, None, january, False), (1, 2, "A", "a@x", "Ulm", january, march, False),
        (1, 3, "A", "b@x", None, march, None, True), (2, 1, None, None, None, None, None, True)]


def test_changed_days_count_occurrences(spark):
    a, b = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    schema = "transaction_id long, price double, transaction_date date"
    source = spark.createDataFrame([(1, 1.0, a)] * 3 + [(2, None, a), (3, 5.0, b)], schema)
    loaded = spark.createDataFrame([(1, 1.0, a), (2, None, a), (3, 4.0, b)], schema)
    assert sorted(tuple(r) for r in changed_days(source, loaded).collect()) == [(a, 2, 0), (b, 1, 1)]
    assert changed_days(source, source).isEmpty()


def test_customers_who_stopped_buying_have_the_higher_risk(spark):
    # Made-up purchases: even customers buy every ten days, odd ones stopped at different times.
    start, cutoff = dt.date(2025, 9, 1), dt.date(2026, 6, 1)
    rows = [(c, start + dt.timedelta(days=d)) for c in range(2, 82) for d in range(c % 10, 273, 10) if c % 2 == 0 or d < 60 + 2 * c]
    later = [(3, cutoff), (None, start), (1, start), (5, None)]
    schema = "customer_id long, transaction_date date"
    got = {r.customer_id: r.churn_risk for r in customer_churn_risk(spark.createDataFrame(rows + later, schema), cutoff).collect()}
    assert set(got) == set(range(2, 82)) and all(0 <= x <= 1 for x in got.values())
    assert max(got[c] for c in range(2, 82, 2)) < min(got[c] for c in range(3, 63, 2))
    assert [r.churn_risk for r in customer_churn_risk(spark.createDataFrame([(7, dt.date(2026, 5, 1))], schema), cutoff).collect()] == [0.5]
