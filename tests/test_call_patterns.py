"""Call patterns and windows equal a plain scan, also when one lead and one rep hold a third of all calls."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from crmfunnel.operators.call_patterns import overlapping_rep_calls, reached_after_missed_calls
from crmfunnel.operators.call_windows import last_caller_before_signature, rolling_distinct_leads

MISSED = ("no_answer", "messagerie", "repondeur")
CALLS = "appel_id long, lead_id long, commercial_id long, date_appel timestamp_ntz, duree_secondes int, statut string, campagne_id int, campagne_nom string"
START = dt.datetime(2025, 3, 1)


@pytest.fixture(scope="module", params=[1, 2])
def calls(spark, request):
    """Made-up staged calls: long unanswered runs over days, ties, nulls and very long calls."""
    rng = random.Random(request.param)
    rows = []
    for k in range(3_000):
        hot = rng.random() < 1 / 3
        minutes = rng.randrange(60 * 24 * 60) if request.param == 1 else 6 * 60 * rng.randrange(4 * 90)
        rows.append(
            (
                rng.choice([None, k % 2_900]),
                1 if hot else rng.choice([None, *range(2, 300)]),
                7 if hot else rng.choice([None, *range(8, 20)]),
                None if rng.random() < 0.01 else START + dt.timedelta(minutes=minutes),
                rng.choice([None, 0, 30, 64, 65, 900, 7_200, 400_000]) if rng.random() < 0.9 else 2**31 - 1,
                rng.choice([*MISSED * 12, "connected", "connected", "busy", None]),
                3,
                "x",
            )
        )
    return spark.createDataFrame(rows + rows[:200], CALLS).repartition(4)


def test_runs_of_missed_calls(calls):
    leads = defaultdict(set)
    for r in calls.collect():
        if r.lead_id is not None and r.date_appel is not None:
            leads[r.lead_id].add(tuple(r))
    want = []
    for lead, rows in leads.items():
        run = []
        for r in sorted(rows, key=lambda r: (r[3], r[0] is None, r[0] or 0, r[5] is None, r[5] or "")):
            if r[5] in MISSED:
                run.append(r[3])
                continue
            near = [t for t in run if r[3] - t <= dt.timedelta(days=7)]
            if r[5] == "connected" and len(near) >= 3:
                want.append((lead, r[3], r[0], len(near), near[0]))
            run = []
    got = [tuple(r) for r in reached_after_missed_calls(calls).collect()]
    assert len(want) > 20 and sorted(got, key=str) == sorted(want, key=str)


def test_overlaps(calls):
    reps = defaultdict(set)
    for r in calls.collect():
        if None not in (r.appel_id, r.commercial_id, r.date_appel) and (r.duree_secondes or 0) > 0:
            start = int((r.date_appel - START).total_seconds())
            reps[r.commercial_id].add((r.appel_id, start, start + r.duree_secondes))
    want = {}
    for rep, rows in reps.items():
        for a, a_start, a_end in rows:
            for b, b_start, b_end in rows:
                seconds = min(a_end, b_end) - max(a_start, b_start)
                if a < b and seconds > 0:
                    want[rep, a, b] = max(want.get((rep, a, b), 0), seconds)
    got = overlapping_rep_calls(calls).collect()
    assert len(got) == len(want) and {tuple(r)[:3]: r[3] for r in got} == want


def test_last_caller(spark, calls):
    rng = random.Random(3)
    days = [None, *[(START + dt.timedelta(days=d)).date() for d in range(-2, 70)]]
    rows = [(k, rng.choice([None, 1, 1, *range(2, 300)]), rng.choice(days), k % 5) for k in range(500)]
    contracts = spark.createDataFrame(rows + rows[:9], "contrat_id long, lead_id long, date_signature date, commercial_id long")
    reached = defaultdict(list)
    for r in calls.collect():
        if r.statut == "connected" and r.date_appel:
            reached[r.lead_id].append((r.date_appel, -1 if r.appel_id is None else r.appel_id, -1 if r.commercial_id is None else r.commercial_id))
    want = []
    for row in rows + rows[:9]:
        before = [c for c in reached[row[1]] if row[1] is not None and row[2] and c[0].date() <= row[2]]
        last = max(before, default=(None, None, -1))
        want.append((*row, last[0], None if last[2] == -1 else last[2]))
    got = [tuple(r) for r in last_caller_before_signature(contracts, calls).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_rolling_leads(calls):
    called = defaultdict(set)
    for r in calls.collect():
        if None not in (r.commercial_id, r.lead_id, r.date_appel):
            called[r.commercial_id].add((r.lead_id, r.date_appel.date()))
    last = max(day for rows in called.values() for _, day in rows)
    want = {}
    for rep, rows in called.items():
        leads = defaultdict(set)
        for lead, day in rows:
            for ahead in range(28):
                leads[day + dt.timedelta(days=ahead)].add(lead)
        want |= {(rep, day): len(names) for day, names in leads.items() if day <= last}
    got = rolling_distinct_leads(calls).collect()
    assert len(got) == len(want) and {(r.commercial_id, r.day): r.leads_28d for r in got} == want


def test_no_calls(spark, calls):
    nothing = calls.limit(0)
    for query in (reached_after_missed_calls, overlapping_rep_calls, rolling_distinct_leads):
        assert query(nothing).count() == 0
