"""Tests for live tables with out-of-order data, multiple micro-batches, restarts and crashes."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import make_event, make_df, collect_sorted_rows
from tests.comparison import assert_matches_sql, run_in_duckdb
from tests.odd_shop import EdgeCaseDataGenerator, write_edge_case_tables, write_rows
from tests.scan_log import rows_scanned
from tillhouse.plans import live_sql
from tillhouse.sources.files import VersionedJsonLog
from tillhouse.sources.store import TableStore
from tillhouse.streaming import orders, ranges, visits
from tillhouse.streaming.jobs import LIVE_TABLES, read_live_table, start_live_table

REFERENCE_SQL = {
    orders.CURRENT_ORDERS: live_sql.STREAM_ORDER_UPSERTS,
    orders.CUSTOMER_TOTALS: live_sql.STREAM_CUSTOMER_TOTALS,
    orders.MONTHLY_REVENUE: live_sql.STREAM_MONTHLY_REVENUE,
    orders.AB_MONITOR: live_sql.STREAM_AB_MONITOR,
    visits.HOURLY_STAGES: live_sql.STREAM_HOURLY_STAGES,
    visits.SESSIONS: live_sql.STREAM_VISITOR_SESSIONS,
    visits.REMINDERS: live_sql.STREAM_CART_RECOVERY,
}


class StreamHarness:
    """Writes source files one at a time and restarts a live table's streaming query after each."""

    def __init__(self, spark, base_dir, table):
        self.table = table
        self.source = LIVE_TABLES[table].source
        self.landing = write_edge_case_tables(
            base_dir / "landing", leave_out=self.source
        )
        self.store = TableStore(spark, str(base_dir / "store"))
        self.files = 0

    def land(self, rows):
        """Write a temp file and rename it atomically so the stream never reads a partial file."""
        self.files += 1
        temp_path = Path(self.landing, "draft")
        source_dir = Path(self.landing, f"{self.source}.parquet")
        write_rows(temp_path, self.source, rows)
        source_dir.mkdir(exist_ok=True)
        temp_path.rename(source_dir / f"{self.files}.parquet")

    def deliver(self, rows):
        self.land(rows)
        return self.catch_up()

    def catch_up(self):
        start_live_table(self.table, self.landing, self.store).awaitTermination()
        return read_live_table(self.table, self.store)

    def assert_up_to_date(self):
        sql = REFERENCE_SQL[self.table]
        columns = [name for name, _ in run_in_duckdb(sql, self.landing)[0]]
        actual_df = read_live_table(self.table, self.store)
        assert_matches_sql(actual_df.select(columns), sql, self.landing)


@pytest.fixture(scope="module")
def crashed_runs(spark, tmp_path_factory):
    """Run all live tables concurrently, injecting crashes just before and after a commit."""
    pending_crashes = {}
    original_write = VersionedJsonLog.write

    def write_or_crash(log, version, document):
        crash_point = pending_crashes.pop(log.folder.removesuffix("/releases"), None)
        if crash_point != "before":
            original_write(log, version, document)
        if crash_point:
            raise RuntimeError("crashed")

    def run_with_crashes(table, base_dir):
        harness = StreamHarness(spark, base_dir, table)
        rows = getattr(EdgeCaseDataGenerator(seed=3), harness.source)()
        random.Random(0).shuffle(rows)
        for batch_index, crash_point in enumerate([None, "before", "after", None]):
            if crash_point:
                pending_crashes[harness.store.root] = crash_point
                with pytest.raises(StreamingQueryException, match="crashed"):
                    harness.deliver(rows[batch_index::4])
                harness.catch_up()
            else:
                harness.deliver(rows[batch_index::4])
            harness.assert_up_to_date()
        harness.deliver([])
        harness.assert_up_to_date()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(VersionedJsonLog, "write", write_or_crash)
        patch.setattr("tillhouse.sources.store.PARTS_PER_MERGE", 3)
        return {
            name: pool.submit(run_with_crashes, name, tmp_path_factory.mktemp(name))
            for name in LIVE_TABLES
        }


@pytest.mark.parametrize("table", LIVE_TABLES)
def test_live_table_matches_batch_result_after_each_micro_batch(crashed_runs, table):
    crashed_runs[table].result()


def test_running_query_ingests_new_files(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, visits.HOURLY_STAGES)
    harness.land([make_event(1, 1, 0, "viewed")])
    query = start_live_table(
        harness.table, harness.landing, harness.store, every="1 second"
    )
    try:
        query.processAllAvailable()
        harness.land([make_event(1, 1, 0, "viewed"), make_event(2, 1, 59, "viewed")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        harness.store.read(harness.table), "event_count", "visitors"
    ) == [(2, 1)]


def test_late_event_merges_two_sessions(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, visits.SESSIONS)
    initial_events = [make_event(1, 1, 0, "visited"), make_event(2, 1, 60, "purchased")]
    assert collect_sorted_rows(harness.deliver(initial_events), "event_count") == [
        (1,),
        (1,),
    ]
    merged_df = harness.deliver([make_event(3, 1, 30, "viewed"), *initial_events])
    assert collect_sorted_rows(
        merged_df, "event_count", "product_views", "purchased"
    ) == [(3, 1, True)]


def test_reminder_fires_on_global_event_time_and_is_retracted_by_late_purchase(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, visits.REMINDERS)
    assert harness.deliver(
        [make_event(1, 1, 0, "added_to_cart"), make_event(2, 2, 120, "viewed")]
    ).isEmpty()
    assert collect_sorted_rows(
        harness.deliver([make_event(3, 2, 121, "viewed")]), "event_id"
    ) == [(1,)]
    assert harness.deliver([make_event(4, 1, 120, "purchased")]).isEmpty()


def test_reassigned_order_is_removed_from_previous_customer_totals(spark, tmp_path):
    def make_message(message_id, customer_id):
        updated_at = make_event(0, 0, message_id, None)["event_time"]
        return {
            "message_id": message_id,
            "updated_at": updated_at,
            "order_id": "a",
            "customer_id": customer_id,
        }

    harness = StreamHarness(spark, tmp_path, orders.CUSTOMER_TOTALS)
    assert collect_sorted_rows(harness.deliver([make_message(2, 10)])) == [
        (10, 1, 0, 0, None)
    ]
    assert collect_sorted_rows(harness.deliver([make_message(3, 20)])) == [
        (20, 1, 0, 0, None)
    ]
    assert collect_sorted_rows(harness.deliver([make_message(1, 30)])) == [
        (20, 1, 0, 0, None)
    ]


@pytest.mark.parametrize(
    "table", [orders.CUSTOMER_TOTALS, visits.SESSIONS, visits.REMINDERS]
)
def test_rows_scanned_by_small_batch_do_not_scale_with_history_size(
    spark, tmp_path, monkeypatch, table
):
    def make_row(row_id):
        event = make_event(
            row_id, row_id % 200, row_id, "added_to_cart", customer_id=row_id % 200
        )
        return {
            **event,
            "message_id": row_id,
            "updated_at": event["event_time"],
            "order_id": f"O-{row_id:08d}",
        }

    monkeypatch.setattr("tillhouse.sources.store.PARTS_PER_MERGE", 2)
    rows_read = {}
    for history_size in (20_000, 200_000):
        harness = StreamHarness(spark, tmp_path / str(history_size), table)
        for offset in range(2):
            harness.deliver([make_row(i) for i in range(offset, history_size, 2)])
        with rows_scanned(spark) as scan_counts:
            harness.deliver(
                [
                    make_row(i)
                    for i in (700, *range(history_size - 10, history_size + 10))
                ]
            )
        rows_read[history_size] = scan_counts.total()
    assert (
        0 < rows_read[200_000] < 2 * rows_read[20_000] and rows_read[200_000] < 20_000
    )


def test_ranges_cover_all_values_and_split_at_largest_gaps(spark, monkeypatch):
    monkeypatch.setattr(ranges, "MAX_RANGES", 3)
    df = make_df(
        spark,
        "slot long, id string",
        [(n, f"O-{n:03d}") for n in (1, 2, 5, 410, 499, 900)] + [(None, None)],
    )
    assert ranges.get_period_ranges(df, "slot") == [(1, 5), (410, 499), (900, 900)]
    assert sorted(ranges.get_id_prefix_ranges(df, "id")) == [
        ("O-001", "O-005"),
        ("O-410", "O-499"),
        ("O-900", "O-900"),
    ]
    assert ranges.get_period_ranges(df.limit(0), "slot") == []
    assert ranges.get_id_prefix_ranges(df.limit(0), "id") == []
