"""Days applied again to the stored monthly arrays leave them unchanged."""

import datetime as dt

from source_data import write_source

from sparkdim.plans.web import host_reduced_step


def test_rerunning_any_day_keeps_the_month(spark, scratch_dir):
    """The hits are made up for the test."""
    hits = [{"host": h, "user_id": u, "event_time": dt.datetime(2023, 1, d, 12)}
            for h, u, d in [("a", 1, 1), ("a", 2, 2), ("b", 1, 2), ("c", 3, 3)]]
    source, path = write_source(spark, f"{scratch_dir}/source", {"web_events": hits}), f"{scratch_dir}/reduced"
    days = [dt.date(2023, 1, d) for d in (1, 2, 3)]
    stored = lambda: {(r.host, tuple(r.hit_array)) for r in spark.read.parquet(path).collect()}
    for day in days:
        host_reduced_step(spark, source, path, day)
    want = {("a", (1, 1, 0)), ("b", (0, 1, 0)), ("c", (0, 0, 1))}
    assert stored() == want
    for day in days:
        host_reduced_step(spark, source, path, day)
        assert stored() == want
