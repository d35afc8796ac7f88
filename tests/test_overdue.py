"""Overdue documents are the same for any split of the streams and after restarts, and equal a plain scan."""

import datetime as dt
import json
import os
import tempfile

import pyarrow.parquet as pq

from rinkflow import queries as Q
from rinkflow.session import run_dir
from rinkflow.streaming.overdue import OverdueWatch


def plain_scan(root):
    first, latest = {}, dt.datetime.min
    for kind in ("landing", "boxscore"):
        for r in pq.read_table(os.path.join(root, f"{kind}_docs.parquet")).to_pylist():
            latest = max(latest, r["fetched_at"])
            try:
                doc = json.loads(r["payload"] or "")
            except ValueError:
                continue
            if r["http_status"] == 200 and isinstance(doc, dict) and str(doc.get("id")) == str(r["game_id"]):
                times = first.setdefault(r["game_id"], {})
                times[kind] = min(times.get(kind, r["fetched_at"]), r["fetched_at"])
    found = set()
    for game, times in first.items():
        start, due = min(times.values()), min(times.values()) + dt.timedelta(days=1)
        second = max(times.values()) if len(times) == 2 else None
        if due < latest and (second is None or second > due):
            late = "boxscore" if times.get("landing") == start else "landing"
            found.add((game, late, start, due, second))
    return found


def test_overdue_for_any_split(spark, sf001):
    expected = plain_scan(sf001)
    assert expected and {tuple(r) for r in Q.stream_overdue_documents(spark, sf001).collect()} == expected
    arrivals, path = tempfile.mkdtemp(prefix="overdue-"), run_dir(spark, "test-overdue")
    tables = {k: pq.read_table(os.path.join(sf001, f"{k}_docs.parquet")).sort_by("fetched_at") for k in ("landing", "boxscore")}
    seen = []
    for part, kinds in enumerate((["landing", "boxscore"], ["landing"], ["boxscore"])):   # boxscores lag behind for a while
        for kind in kinds:
            table, half = tables[kind], tables[kind].num_rows // 2
            pq.write_table(table.slice(0, half) if part == 0 else table.slice(half), os.path.join(arrivals, f"{kind}_docs-{part}.parquet"))
        watch = OverdueWatch(spark, path)
        watch.run(arrivals, max_files_per_trigger=1)
        seen.append({tuple(r) for r in watch.overdue().collect()})
    assert seen[0] and seen[-1] == expected
    before = spark.read.parquet(f"{path}/reports").count()
    pq.write_table(tables["landing"].slice(0, 50), os.path.join(arrivals, "landing_docs-9.parquet"))   # fetched again
    watch = OverdueWatch(spark, path)
    watch.run(arrivals)
    assert {tuple(r) for r in watch.overdue().collect()} == expected and spark.read.parquet(f"{path}/reports").count() == before
