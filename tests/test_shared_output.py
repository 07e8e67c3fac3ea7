"""Jobs that store something on a cluster whose warehouse is a mounted folder."""

from __future__ import annotations

import datetime as dt

import pytest

from ludex import runtime
from ludex.sources.tables import SCHEMAS

HEADER = "AppID,Name,Release date,Estimated owners,Price,About the game,Genres,Publishers,Positive,Negative"
DELIVERIES = [dt.datetime(2022 + k // 4, 1 + k % 4 * 3, 1) for k in range(8)]


def record(game: int, delivery: int) -> list[str]:
    released = f"{2010 + game % 5}-{1 + game % 12:02d}-15"
    price = str((game + delivery) % 4 * 5)
    return [str(game), f"Game {game}", released, "0 - 20000", price, "", "Action", "Studio", str(20 + game + 10 * delivery), "5"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Eight deliveries of sixty made-up games as fields, and one as a text file."""
    folder = str(tmp_path_factory.mktemp("tables"))
    feeds = [(k, "store", f"{k}.csv", "fields", HEADER, at, 60) for k, at in enumerate(DELIVERIES)]
    feeds.append((8, "store", "8.csv", "text", None, DELIVERIES[-1], 60))
    rows = [(k, g, *record(g, k), at) for k, at in enumerate(DELIVERIES) for g in range(60)]
    lines = [(8, n, line) for n, line in enumerate([HEADER] + [",".join(record(g, 7)) for g in range(60)])]
    for name, content in {"feed_files": feeds, "listing_rows": rows, "feed_lines": lines}.items():
        spark.createDataFrame(content, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture
def cluster(spark, monkeypatch):
    """The session as one of a cluster, whose executors see the driver's files."""
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    monkeypatch.setattr(runtime, "_SHARED_FOLDERS", set())
    return spark


def test_a_warehouse_that_executors_do_not_see_is_refused(cluster, tables, monkeypatch):
    monkeypatch.setattr(runtime, "_is_shared", lambda spark, folder: False)
    with pytest.raises(ValueError, match="set ludex.output.dir"):
        runtime.output_root(cluster, tables)
