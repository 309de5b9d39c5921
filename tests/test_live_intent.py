"""Intent from a stream equals intent from all events at once, whatever the batches and restarts."""

from __future__ import annotations

import os

import pytest

from tessera.session import run_folder
from tessera.sources.tables import read_table
from tessera.streaming.intent import live_intent_stream, read_intent
from tests.conftest import assert_same_rows, data_root, duck

INTENT = """
WITH e AS (SELECT DISTINCT event_id, id, category, lower(trim(action)) AS action, event_ts FROM browse_events
           WHERE id IS NOT NULL AND category IS NOT NULL AND lower(trim(action)) IN ('view', 'add_to_cart', 'purchase')),
last AS (SELECT id, category, max(event_ts) FILTER (action = 'view') AS last_view,
                max(event_ts) FILTER (action = 'add_to_cart') AS last_cart,
                max(event_ts) FILTER (action = 'purchase') AS last_purchase FROM e GROUP BY ALL)
SELECT last.*, (SELECT count(*) FROM e WHERE e.id = last.id AND e.category = last.category AND action = 'add_to_cart'
                AND (last_purchase IS NULL OR event_ts > last_purchase)) AS open_carts FROM last
"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_table(spark, folder):
    root = os.path.join(data_root(), folder)
    assert_same_rows(live_intent_stream(spark, root), duck(root), INTENT)


def test_restarts_late_files_and_a_repeated_batch(spark, small_root):
    base = run_folder(spark, "intent_test")
    events = read_table(spark, small_root, "browse_events")
    newest, oldest = events.filter("event_id % 2 = 0"), events.filter("event_id % 2 = 1 or event_id % 10 = 0")
    newest.repartition(3).write.parquet(f"{base}/browse_events.parquet")
    assert live_intent_stream(spark, base, 2, f"{base}/out").count() > 0
    oldest.repartition(3).write.mode("append").parquet(f"{base}/browse_events.parquet")
    live_intent_stream(spark, base, 2, f"{base}/out")
    # A batch that ran but was not recorded as done runs again.
    commits = f"{base}/out/checkpoint/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{commits}/{name}")
    live_intent_stream(spark, base, 2, f"{base}/out")
    assert_same_rows(read_intent(spark, f"{base}/out/facts"), duck(small_root), INTENT)
