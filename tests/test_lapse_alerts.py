import datetime as dt
import random

import pytest

from fundspark.streaming.lapses import GROUPS, lapses, stream_sip_lapse_alerts

SCHEMA = """investor_id string, transaction_date string, amfi_code long, transaction_type string, amount_inr double, state string, city string,
city_tier string, age_group string, gender string, annual_income_lakh double, payment_mode string, kyc_status string, received_at timestamp"""
START = dt.date(2023, 1, 1)


def row(investor, day, kind=" Sip ", amount=500.0):
    date = day if isinstance(day, str) or day is None else str(START + dt.timedelta(days=day))
    return (investor, date, 1, kind, amount, *[None] * 8, dt.datetime(2024, 1, 1))


def land(spark, source, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{source}/investor_transactions.parquet")


def found(alerts):
    return {(r.investor_id, (r.last_sip - START).days, r.num_sips, (r.alert_on - r.last_sip).days, r.resumed_on and (r.resumed_on - START).days)
            for r in alerts.collect()}


def expected(rows):
    sips = sorted((dt.date.fromisoformat(r[1]) - START).days for r in rows)
    latest, out = sips[-1], set()
    for investor in {r[0] for r in rows}:
        days = sorted((dt.date.fromisoformat(r[1]) - START).days for r in rows if r[0] == investor)
        for day in set(days):
            after = min((d for d in days if d > day), default=None)
            n = sum(d <= day for d in days)
            if n >= 6 and (latest if after is None else after) - day > 35:
                out.add((investor, day, n, 36, after))
    return out


def test_an_alert_is_raised_corrected_and_withdrawn(spark, out_dir):
    source, out = f"{out_dir}/source", f"{out_dir}/out"
    land(spark, source, [row("A", 30 * k) for k in range(6)] + [row("B", 150), row("A", "2023-02-30"), row("A", None), row("A", 400, "Lumpsum"), row("A", 400, "SIP", 0.0)])
    assert found(stream_sip_lapse_alerts(spark, source, out)) == set()
    # Only others pay: a timer raises the alert on the day after the 35th.
    land(spark, source, [row("B", 185)])
    assert found(stream_sip_lapse_alerts(spark, source, out)) == set()
    land(spark, source, [row("B", 186)])
    assert found(stream_sip_lapse_alerts(spark, source, out)) == {("A", 150, 6, 36, None)}
    land(spark, source, [row("A", 200), row("A", 10)])
    assert found(stream_sip_lapse_alerts(spark, source, out)) == {("A", 150, 7, 36, 200)}
    land(spark, source, [row("A", 170)])
    assert found(stream_sip_lapse_alerts(spark, source, out)) == set()
    assert found(stream_sip_lapse_alerts(spark, source, out)) == set()


@pytest.mark.parametrize("files_per_batch", [1, 3, 10])
def test_alerts_do_not_depend_on_batches(spark, out_dir, files_per_batch):
    random.seed(2)
    rows = [row(f"INV{random.randrange(12)}", random.choice([k, k, 300 - k])) for k in range(300)]
    rows += rows[:5]
    random.shuffle(rows)
    source, out = f"{out_dir}/source", f"{out_dir}/out"
    for part in range(5):
        land(spark, source, rows[part::5])
        if part == 2:
            stream_sip_lapse_alerts(spark, source, out, files_per_batch=files_per_batch)
    got = stream_sip_lapse_alerts(spark, source, out, files_per_batch=files_per_batch)
    assert got.count() == len(expected(rows)) > 0 and found(got) == expected(rows)


def test_gaps_of_one_investor():
    assert lapses([0, 10], [5, 1], 45, 6, 35) == ([], 46)
    assert lapses([0, 10], [5, 1], 46, 6, 35) == ([(10, 6, -1)], None)
    assert lapses([0, 36, 71], [6, 1, 1], 71, 6, 35) == ([(0, 6, 36)], 107)
    assert lapses([0], [5], 1000, 6, 35) == ([], None)


def test_many_investors_share_one_call(spark, out_dir):
    """Calls of the state function are bounded, however many investors pay."""
    source, out = f"{out_dir}/source", f"{out_dir}/out"
    rows = [row(f"INV{k}", day) for k in range(2 * GROUPS) for day in (0, 0, 0, 30, 30, 30, 66 + k % 2)]
    land(spark, source, rows)
    assert found(stream_sip_lapse_alerts(spark, source, out)) == {(f"INV{k}", 30, 6, 36, 66 + k % 2) for k in range(2 * GROUPS)}
    state = spark.read.format("statestore").load(f"{out}/stream/_checkpoints/sip_lapse_alert_lists")
    assert 0 < state.count() <= GROUPS
