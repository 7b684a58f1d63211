"""Streaming jobs: the final tables equal batch answers, also when the job
stops midway and restarts on the same checkpoint."""

from collections import defaultdict

import pandas as pd
import pytest

from screenstats.streaming import feed_stream
from tests.compare import norm, spark_rows


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


def split_feed(spark, folder, tmp_path, parts=6):
    """Lay the feed out as files in receivedAt order; return (early, late) folders."""
    feed = pd.read_parquet(f"{folder}/rating_updates.parquet").sort_values("receivedAt")
    chunks = [feed.iloc[i::parts] for i in range(parts)]
    early, late = tmp_path / "early", tmp_path / "late"
    early.mkdir()
    late.mkdir()
    for i, chunk in enumerate(chunks):
        target = early if i < parts // 2 else late
        chunk.to_parquet(target / f"part-{i:03d}.parquet", index=False)
    return early, late, feed


def expected_latest(feed):
    best, ids = {}, defaultdict(set)
    for r in feed.itertuples(index=False):
        key = (r.updatedAt, r.receivedAt, r.updateId)
        ids[r.tconst].add(r.updateId)
        if r.tconst not in best or key > best[r.tconst][0]:
            best[r.tconst] = (key, r.averageRating, r.numVotes, r.updatedAt)
    return {
        t: (norm(None if pd.isna(v[1]) else float(v[1])), int(v[2]), norm(v[3].to_pydatetime()), len(ids[t]))
        for t, v in best.items()
    }


def test_latest_ratings_with_restart(spark, folder, tmp_path):
    early, late, feed = split_feed(spark, folder, tmp_path)
    arrivals = tmp_path / "arrivals"
    arrivals.mkdir()
    out, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    for f in early.iterdir():
        (arrivals / f.name).write_bytes(f.read_bytes())
    feed_stream.run_latest_ratings(spark, str(arrivals), out, ckpt, files_per_trigger=1, fold=False)
    # the job stops here; more files arrive; it restarts on its checkpoint
    for f in late.iterdir():
        (arrivals / f.name).write_bytes(f.read_bytes())
    feed_stream.run_latest_ratings(spark, str(arrivals), out, ckpt, files_per_trigger=1)
    # a restart with nothing new changes nothing
    feed_stream.run_latest_ratings(spark, str(arrivals), out, ckpt, files_per_trigger=1)
    got = {r[0]: tuple(r[1:]) for r in spark_rows(feed_stream.latest_ratings(spark, out))}
    assert got == expected_latest(feed)
    # after the fold readers see one base holding one row per title; the
    # batches of the last run were removed, earlier runs' batches are skipped
    folders = sorted(p.name for p in (tmp_path / "table").iterdir())
    assert [n for n in folders if n.startswith("base-")]
    assert len(list((tmp_path / "table" / "batches").glob("batch_id=*"))) == 3


def test_hourly_activity(spark, folder, tmp_path):
    early, late, feed = split_feed(spark, folder, tmp_path)
    out, ckpt = str(tmp_path / "hourly"), str(tmp_path / "ckpt")
    feed_stream.run_hourly_activity(spark, str(early), out, ckpt)
    once = feed.drop_duplicates("updateId")
    once = once[once.receivedAt.isin(pd.read_parquet(early).receivedAt)]
    hours = once.updatedAt.dt.floor("h")
    expected = {
        norm(h.to_pydatetime()): (len(g), g.tconst.nunique()) for h, g in once.groupby(hours)
    }
    got = {r[0]: (r[2], r[3]) for r in spark_rows(feed_stream.hourly_activity(spark, out))}
    assert got == expected
    for r in spark_rows(feed_stream.hourly_activity(spark, out)):
        assert (r[1] - r[0]).total_seconds() == 3600
