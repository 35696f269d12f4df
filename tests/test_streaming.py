"""Streaming jobs survive a stop: run over the first files, add the rest, resume from the same
checkpoint, and the result equals the batch answer over everything (repeated and late rows
included)."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from feed_tables import assert_same_rows, data_root, duck
from courtside.plans import reference_sql
from courtside.streaming import jobs as streams

CASES = {
    "stream_dedupe_actions": ("play_by_play", streams.start_dedupe_actions, streams.read_deduped_actions),
    "stream_live_scoreboard": ("play_by_play", streams.start_live_scoreboard, streams.read_live_scoreboard),
    "stream_turnover_counts": ("play_by_play", streams.start_turnover_counts, streams.read_turnover_counts),
    "stream_fetch_health": ("game_docs", streams.start_fetch_health, streams.read_fetch_health),
    "stream_land_game_docs": ("game_docs", streams.start_land_game_docs, streams.read_landed_game_docs),
}


def split_into_files(table_path: str, folder: str, parts: int) -> list[str]:
    """Cut a table into ``parts`` files in reverse row order, so that later files hold earlier
    rows (late arrivals) and copies of a row can land in different files."""
    table = pq.read_table(table_path)
    rows = table.num_rows
    table = table.take(list(range(rows - 1, -1, -1)))
    paths = []
    for i in range(parts):
        lo, hi = i * rows // parts, (i + 1) * rows // parts
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


def test_landing_records_failed_fetches(spark):
    tables_dir = os.path.join(data_root(), "sf0.01")
    scratch = tempfile.mkdtemp(prefix="courtside-stream-")
    output = os.path.join(scratch, "out")
    source = os.path.join(tables_dir, "game_docs.parque[t]")
    streams.start_land_game_docs(spark, source, output, os.path.join(scratch, "ckpt"),
                                 available_now=True).awaitTermination()
    rejects = streams.read_landing_rejects(spark, output)
    expected = duck(tables_dir).execute("SELECT count(*) FROM game_docs WHERE error IS NOT NULL").fetchone()[0]
    assert rejects.count() == expected


def test_landing_holds_keys_but_no_documents(spark, tmp_path, monkeypatch):
    frame, held = type(spark.range(1)), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *a: held.append(df.columns) or persist(df, *a))
    source = os.path.join(data_root(), "sf0.001", "game_docs.parque[t]")
    streams.start_land_game_docs(spark, source, str(tmp_path / "out"), str(tmp_path / "progress"),
                                 available_now=True).awaitTermination()
    assert held and all("game" not in columns for columns in held)


def test_stream_starts_on_an_empty_landing_folder_with_a_schema(spark):
    tables_dir = os.path.join(data_root(), "sf0.001")
    table = os.path.join(tables_dir, "play_by_play.parquet")
    schema = spark.read.parquet(table).schema
    scratch = tempfile.mkdtemp(prefix="courtside-stream-")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    output, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    streams.start_live_scoreboard(spark, landing, output, checkpoint, available_now=True,
                                  schema=schema).awaitTermination()
    shutil.copyfile(table, os.path.join(landing, "part-0.parquet"))
    streams.start_live_scoreboard(spark, landing, output, checkpoint, available_now=True,
                                  schema=schema).awaitTermination()
    assert_same_rows(streams.read_live_scoreboard(spark, output), duck(tables_dir),
                     reference_sql("stream_live_scoreboard"))
