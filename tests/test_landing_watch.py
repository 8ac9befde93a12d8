"""Alerts on missing deliveries, on made-up landings and on all observations."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import product

import pytest

from statline.sources.tables import SCHEMAS, read_table
from statline.streaming.landing_watch import LandingWatch, watch_landings

CONTEXT = ["snapshot_date", "platform", "region", "queue", "tier"]


def expected(rows, platforms_tiers, regions) -> set[tuple]:
    """The status of each context, from all rows at once; the business zone is six hours behind UTC."""
    day = lambda t: (t - timedelta(hours=6)).date()
    first, last, now = min(r[3] for r in rows), max(r[3] for r in rows), day(max(r[2] for r in rows))
    landed = {}
    for r in rows:
        key = (r[3], r[5], r[6], r[7], r[8])
        landed[key] = min(landed.get(key, r[2]), r[2])
    out = set()
    for i in range((min(last, now - timedelta(days=1)) - first).days + 1):
        for (platform, tier), region, queue in product(platforms_tiers, regions, (0, 1)):
            key = (first + timedelta(days=i), platform, region, queue, tier)
            at = landed.get(key)
            out.add((*key, at, "missing" if at is None else "on_time" if day(at) <= key[0] else "late"))
    return out


def row(seq: int, day: int, landed: datetime, region: str, queue: int = 0) -> tuple:
    return (seq, 0, landed, date(2025, 5, day), "x", "PC", region, queue, "Gold", None, None)


ROWS = [
    [row(1, 1, datetime(2025, 5, 1, 12), "Asia"), row(2, 1, datetime(2025, 5, 2, 5), "Europe")],
    [row(3, 2, datetime(2025, 5, 2, 20), "Asia"), row(4, 1, datetime(2025, 5, 3, 9), "Asia", 1)],
    [row(5, 4, datetime(2025, 5, 5, 7), "Asia"), row(3, 2, datetime(2025, 5, 2, 20), "Asia"), row(6, 2, datetime(2025, 5, 5, 7), "Nowhere")],
    [row(7, 2, datetime(2025, 5, 6, 9), "Europe"), row(8, 2, datetime(2025, 5, 6, 10), "Europe")],
]


def tables(spark):
    return spark.createDataFrame([(1, "PC", "Quick Play", "Gold"), (2, "PC", "Competitive", "Gold")], SCHEMAS["dim_context"]), \
        spark.createDataFrame([(1, "m", "Asia"), (2, "m", "Europe")], SCHEMAS["dim_scenario"])


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [3, 1, 0, 2]])
def test_alerts_are_raised_once_and_withdrawn(spark, tmp_path, order):
    """Whatever the order of files; every run but the first one starts anew, and one batch is repeated."""
    for i in order:
        watch = LandingWatch(spark, str(tmp_path / "out"), *tables(spark), "America/Merida")
        spark.createDataFrame(ROWS[i], SCHEMAS["raw_observations"]).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        watch.run(str(tmp_path / "landing"), str(tmp_path / "checkpoint"))
    watch.process(spark.createDataFrame(ROWS[order[-1]], SCHEMAS["raw_observations"]), 3)
    every = [r for part in ROWS for r in part]
    status = expected(every, [("PC", "Gold")], ["Asia", "Europe"])
    assert {tuple(r) for r in watch.status().collect()} == status
    events = Counter((*(r[c] for c in CONTEXT), r.event) for r in watch.alerts().collect())
    assert set(events.values()) == {1}
    missing = {(*s[:5], "raised") for s in status if s[6] == "missing"}
    if order == [0, 1, 2, 3]:
        late = {(*s[:5], e) for s in status if s[6] == "late" for e in ("raised", "withdrawn")}
        assert set(events) == missing | late
    else:
        assert missing <= set(events) and {k for k in events if k[5] == "raised" and (*k[:5], "withdrawn") not in events} == missing


def test_status_of_all_observations(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    raw = read_table(spark, folder, "raw_observations")
    raw.repartition(3, "seq").write.parquet(str(tmp_path / "landing"))
    found = watch_landings(spark, folder, str(tmp_path / "landing"), str(tmp_path / "out"), files_per_batch=2)
    pairs = {(r.platform, r.tier) for r in read_table(spark, folder, "dim_context").collect()}
    regions = {r.region for r in read_table(spark, folder, "dim_scenario").collect()}
    assert {tuple(r) for r in found.collect()} == expected([tuple(r) for r in raw.collect()], pairs, regions)
