"""Helpers for collecting task I/O metrics from the Spark event log and building test graphs."""

import json
import random
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from kithdex import settings
from kithdex.operators.graph.friendships import FriendGraph
from kithdex.plans.scratch import materialize
from kithdex.sources.tables import SCHEMAS


@dataclass
class IOMetrics:
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    written_bytes: int = 0
    most_rows_fetched: int = 0
    tasks_by_stage: Counter = field(default_factory=Counter)

    def add(self, task_event: dict) -> None:
        metrics = task_event["Task Metrics"]
        self.shuffled_rows += metrics["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        self.shuffled_bytes += metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        self.written_bytes += metrics["Output Metrics"]["Bytes Written"]
        shuffle_rows_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
        self.most_rows_fetched = max(self.most_rows_fetched, shuffle_rows_read)
        self.tasks_by_stage[task_event["Stage ID"]] += 1


@contextmanager
def measured(spark, tmp_path, rows_per_task: int | None = None) -> Iterator[IOMetrics]:
    """Yield I/O metrics, populated on exit. Disable auto-broadcast joins to mimic large input."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    log_dir = tmp_path / "events"
    log_dir.mkdir()
    log_conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        log_conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), log_conf
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        settings.ROWS_PER_TASK.key: rows_per_task or settings.ROWS_PER_TASK.default,
    }
    for key, value in conf.items():
        spark.conf.set(key, value)
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    metrics = IOMetrics()
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
        for key in conf:
            spark.conf.unset(key)
    for event in map(json.loads, (log_dir / "log").read_text().splitlines()):
        if "Task Metrics" in event:
            metrics.add(event)


def random_links(n_users: int, n_friendships: int, n_at_hub: int = 0) -> list[tuple]:
    """Generate random bidirectional links, also connecting hub user 0 to ``n_at_hub`` users."""
    rng = random.Random(0)
    pairs = [rng.sample(range(n_users), 2) for _ in range(n_friendships)]
    pairs += [(0, user) for user in range(1, n_at_hub + 1)]
    return sorted({link for a, b in pairs for link in ((a, b), (b, a))})


def make_materialized_graph(spark, links: list[tuple]) -> FriendGraph:
    return FriendGraph(
        materialize(spark.createDataFrame(links, SCHEMAS["friend_links"]))
    )
