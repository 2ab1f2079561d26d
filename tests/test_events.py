"""Visits and last touches over made-up events."""

import datetime as dt
import random

from salesforge.operators.events import EVENT_COLUMNS, purchase_last_touch, user_sessions
from salesforge.streaming import events as stream

DAY = dt.datetime(2024, 1, 1)


def log(spark, rows):
    """Events as (id, minutes since midnight, user, type, value)."""
    return spark.createDataFrame([(i, None if at is None else DAY + dt.timedelta(minutes=at), user, kind, value, None) for i, at, user, kind, value in rows], EVENT_COLUMNS)


def minutes(at):
    return None if at is None else (at - DAY).total_seconds() / 60


def test_visits_by_hand(spark):
    events = log(spark, [
        (1, 0, 7, "view", 9.0), (1, 0, 7, "view", 9.0), (2, 30, 7, "purchase", 5.0), (3, 60.5, 7, "purchase", float("nan")), (3, 70, 7, None, 1.0),
        (4, 1439, 8, "purchase", None), (5, 1441, 8, "purchase", 2.0), (6, None, 8, "view", 1.0), (7, 5, None, "view", 1.0),
    ])
    got = sorted((r.user_id, minutes(r.session_start), minutes(r.session_end), *tuple(r)[3:]) for r in user_sessions(events).collect())
    assert got == [(7, 0, 30, 2, 1, 5.0), (7, 60.5, 70, 2, 1, 0.0), (8, 1439, 1441, 2, 2, 2.0)]


def test_a_very_active_user_in_batch_and_stream(spark, scratch_dir):
    rnd = random.Random(1)
    times = sorted(rnd.sample(range(60 * 24 * 30), 3000))
    events = log(spark, [(i, at, 1 if i % 3 else i, "view", 1.0) for i, at in enumerate(times)])
    shuffled = events.orderBy("event_id").sample(1.0, seed=1).repartition(5)
    shuffled.write.parquet(f"{scratch_dir}/landing")
    batch = sorted(user_sessions(events).collect())
    out = stream.run_events(spark, f"{scratch_dir}/landing", scratch_dir, max_files_per_trigger=1)
    assert sorted(stream.sessions(spark, out).collect()) == batch
    own = [at for i, at in enumerate(times) if i % 3 or i == 1]
    assert sum(r.user_id == 1 for r in batch) == 1 + sum(b - a > 30 for a, b in zip(own, own[1:]))


def test_last_touch_by_hand(spark):
    events = log(spark, [
        (1, 0, 7, "view", 1.0), (2, 5, 7, "click", 1.0), (3, 5, 7, "a", 1.0), (3, 5, 7, "b", 1.0), (4, 5, 7, "purchase", 2.0), (5, 6, 7, "purchase", 3.0),
        (6, 4000, 7, "purchase", 4.0), (7, 4000, 7, "view", 1.0), (8, 9, 8, "purchase", 5.0), (9, 1, None, "purchase", 1.0), (10, 7, 7, None, 1.0),
    ])
    got = sorted((r.event_id, r.touch_event_id, r.touch_type, minutes(r.touched_at)) for r in purchase_last_touch(events).collect())
    assert got == [(4, 1, "view", 0), (5, 3, "b", 5), (6, 3, "b", 5), (8, None, None, None)]
