"""Helpers for counting scanned and shuffled rows using the Spark event log."""

import json
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory


def _scan_metrics(node):
    if location := node["metadata"].get("Location"):
        row_metrics = (
            metric
            for metric in node["metrics"]
            if metric["name"] == "number of output rows"
        )
        yield from ((metric["accumulatorId"], location) for metric in row_metrics)
    for child in node["children"]:
        yield from _scan_metrics(child)


@contextmanager
def logged_events(spark):
    """Yield a list that is populated on exit with the Spark events of jobs run in the block."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    events = []
    conf = sc.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "scans",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir),
            conf,
            sc.hadoopConfiguration(),
        )
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield events
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "scans").open() as log_file:
            events += map(json.loads, log_file)


def get_task_metrics(events, group, name):
    """Return the value of the given metric for each task in the events."""
    return [
        event["Task Metrics"][group][name]
        for event in events
        if "Task Metrics" in event
    ]


def count_shuffled_rows(events):
    """Return the total number of shuffle records written by the tasks in the events."""
    return sum(
        get_task_metrics(events, "Shuffle Write Metrics", "Shuffle Records Written")
    )


@contextmanager
def rows_scanned(spark):
    """Yield a Counter that is populated on exit with the number of rows scanned per location."""
    row_counts = Counter()
    with logged_events(spark) as events:
        yield row_counts
    plans = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    locations = {
        accumulator_id: location
        for plan in plans
        for accumulator_id, location in _scan_metrics(plan)
    }
    for task in (
        event["Task Info"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    ):
        for update in task["Accumulables"]:
            if update["ID"] in locations:
                row_counts[locations[update["ID"]]] += int(update["Update"])
