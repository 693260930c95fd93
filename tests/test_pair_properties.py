"""Pair aggregates against brute-force pairing on random logs (made-up events)."""

import datetime as dt
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from floorflow.operators import quantiles, stages
from golden import events

BASE = dt.datetime(2025, 4, 1, 8, 0, 0)

# Few lots and stages, times on a coarse grid of seconds so that equal times,
# same-minute pairs and one hot lot all occur often.
event_rows = st.lists(
    st.tuples(
        st.sampled_from(["L0", "L0", "L0", "L1", "L2"]),
        st.sampled_from(["CORTE", "COSTURA"]),
        st.sampled_from([0, 0, 1, 1, 2]),
        st.integers(min_value=0, max_value=7200).map(lambda s: s - s % 15),
    ),
    min_size=1,
    max_size=60,
)


def _minutes(a, b):
    def m(t):
        return (t - dt.datetime(1970, 1, 1)).days * 1440 + t.hour * 60 + t.minute

    return m(b) - m(a)


def _log(spark, rows):
    return events(
        spark,
        [
            (f"e{i:03d}", lot, stg, s, 1, 1, (BASE + dt.timedelta(seconds=sec)).isoformat(sep=" "))
            for i, (lot, stg, s, sec) in enumerate(rows)
        ],
    )


def _brute(rows):
    pairs = []
    for lot_a, st_a, s_a, t_a in rows:
        if s_a != 0:
            continue
        for lot_b, st_b, s_b, t_b in rows:
            if s_b == 1 and (lot_a, st_a) == (lot_b, st_b) and t_a < t_b:
                ta, tb = BASE + dt.timedelta(seconds=t_a), BASE + dt.timedelta(seconds=t_b)
                pairs.append((lot_a, st_a, ta, _minutes(ta, tb)))
    return pairs


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=event_rows)
def test_pair_aggregates_match_brute_force(spark, rows):
    log = _log(spark, rows)
    pairs = _brute(rows)

    per_key = defaultdict(lambda: [0, 0])
    for lot, stg, _, m in pairs:
        per_key[(lot, stg)][0] += 1
        per_key[(lot, stg)][1] += m
    got = {(r.lot_id, r.stage): [r.pairs, r.pair_minutes] for r in stages.lot_stage_pairs(log).collect() if r.pairs}
    assert got == dict(per_key)

    buckets = defaultdict(list)
    for _, stg, ta, m in pairs:
        buckets[(stg, ta.date(), ta.hour)].append(m)
    want = {k: sum(v) // len(v) for k, v in buckets.items()}
    got = {(r.stage, r.event_date, r.event_hour): r.avg_minutes for r in stages.stage_duration(log).collect()}
    assert got == want

    hist = Counter((stg, ta.year, ta.month, m) for _, stg, ta, m in pairs)
    got = Counter({(r.stage, r.event_year, r.event_month, r.d): r.n for r in quantiles.pair_minute_histogram(log).collect()})
    assert got == hist

    partnered = set()
    for i, (lot_a, st_a, s_a, t_a) in enumerate(rows):
        for j, (lot_b, st_b, s_b, t_b) in enumerate(rows):
            if s_a == 0 and s_b == 1 and (lot_a, st_a) == (lot_b, st_b) and t_a < t_b:
                partnered.update({f"e{i:03d}", f"e{j:03d}"})
    alone = {f"e{i:03d}" for i, r in enumerate(rows) if r[2] in (0, 1)} - partnered
    assert {r.event_id for r in stages.unmatched_stage_events(log).collect()} == alone


def test_hot_group_histogram_through_fft(spark):
    # One made-up hot lot: 40 starts and 40 ends over two months, plus equal-minute repeats.
    rows = []
    for k in range(40):
        rows.append(("HOT", "CORTE", 0, k * 97 * 1200 + (k % 3) * 20))
        rows.append(("HOT", "CORTE", 1, k * 89 * 1200 + 3000 + (k % 4) * 10))
    rows += [("HOT", "CORTE", 0, 500), ("HOT", "CORTE", 1, 530), ("HOT", "CORTE", 1, 500)]
    rows += [(f"L{k}", "COSTURA", k % 2, k * 600) for k in range(10)]
    log = _log(spark, rows)
    want = Counter((stg, ta.year, ta.month, m) for _, stg, ta, m in _brute(rows))
    got = Counter({(r.stage, r.event_year, r.event_month, r.d): r.n for r in quantiles.pair_minute_histogram(log).collect()})
    assert len({k[2] for k in want}) == 2
    assert got == want
