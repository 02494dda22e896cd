"""Lost messages: the time limit, late deliveries, and reports over several runs."""

from __future__ import annotations

import datetime as dt

from tillstar.session import run_folder
from tillstar.streaming.consumer import ConsumerPaths, run_to_end
from tillstar.streaming.losses import lost_messages, report_losses, start_loss_watch

START = dt.datetime(2025, 9, 1, 20, tzinfo=dt.timezone.utc)


def test_each_loss_is_reported_once_across_runs(spark):
    root = run_folder(spark, "loss-test")
    paths, log, deliveries = ConsumerPaths(f"{root}/consumer"), f"{root}/log", f"{root}/deliveries"
    at = lambda hours: START + dt.timedelta(hours=hours)

    def run(published, delivered):  # rows made up for the test: message and hour
        for folder, rows, name in ((log, published, "publish_time"), (deliveries, delivered, "arrival_ts")):
            spark.createDataFrame([(m, at(h)) for m, h in rows], f"message_id string, {name} timestamp").coalesce(1).write.mode("append").parquet(folder)
        streams = [spark.readStream.schema(f"message_id string, {n} timestamp").parquet(f) for f, n in ((log, "publish_time"), (deliveries, "arrival_ts"))]
        run_to_end(start_loss_watch(*streams, paths, available_now=True))
        report_losses(spark, paths)
        report_losses(spark, paths)  # nothing new
        return sorted(r["message_id"] for r in lost_messages(spark, paths).collect())

    first = run([("in time", 0), ("at the limit", 0), ("never", 0), ("too late", 0), ("awaited", 1), ("on the edge", 1.5)],
                [("in time", 0.1), ("in time", 9 - 0.5), ("at the limit", 7)])
    assert first == ["awaited", "never", "too late"]  # the limit of "on the edge" is the latest arrival itself
    second = run([("next day", 20)], [("too late", 9), ("next day", 20.1), ("next day", 20.2)])
    assert second == ["awaited", "never", "on the edge", "too late"]
