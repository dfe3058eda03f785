"""Compaction of the event table: same rows for every reader, fewer files, nothing lost when stopped."""

import pytest

from seatwise.sources import files, ingest
from seatwise.sources.tables import read_table


@pytest.fixture()
def filled(spark, data_dir, scratch):
    """A table filled in 6 batches, and what ingests another one."""
    root = f"{data_dir}/sf0.001"
    events = read_table(spark, root, "usage_events").where("event_date between '2026-06-20' and '2026-06-24'")
    parents = read_table(spark, root, "subscriptions"), read_table(spark, root, "users")
    table = f"{scratch}/events"
    for i in range(6):
        ingest.append_new_events(events.where(f"event_id % 8 = {i}"), *parents, table)
    return table, lambda i: ingest.append_new_events(events.where(f"event_id % 8 = {i}"), *parents, table)


def rows(df):
    return sorted(map(str, df.collect()))


def test_readers_see_the_same_rows_throughout(spark, filled, monkeypatch):
    table, add = filled
    earlier = ingest.read_event_table(spark, table)
    want, rejected = rows(earlier), rows(ingest.read_quarantine(spark, table))

    # Stopped after the merged rows were written, before readers were switched.
    with monkeypatch.context() as stopped:
        write = ingest._write_stored
        stopped.setattr(ingest, "_write_stored", lambda stored, path: write(stored, path) or 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ingest.compact_event_table(spark, table)
    assert rows(ingest.read_event_table(spark, table)) == want

    done = ingest.compact_event_table(spark, table)
    assert done.batches == 6 and done.files_after < done.files_before / 3
    assert rows(earlier) == want == rows(ingest.read_event_table(spark, table))
    assert rows(ingest.read_quarantine(spark, table)) == rejected
    assert ingest.compact_event_table(spark, table).batches == 0

    add(0)  # known already
    assert rows(ingest.read_event_table(spark, table)) == want
    add(6)
    more = rows(ingest.read_event_table(spark, table))
    assert len(more) > len(want) and set(want) <= set(more)
    again = ingest.compact_event_table(spark, table)
    assert again.batches <= 2 and again.files_after <= done.files_after * 1.2
    assert rows(ingest.read_event_table(spark, table)) == more


def test_a_batch_published_during_compaction_is_kept(spark, filled, monkeypatch):
    table, add = filled
    write = ingest._write_stored

    def write_and_publish(stored, path):
        monkeypatch.setattr(ingest, "_write_stored", write)
        write(stored, path)
        add(7)

    monkeypatch.setattr(ingest, "_write_stored", write_and_publish)
    before = ingest.read_event_table(spark, table).count()
    ingest.compact_event_table(spark, table)
    after = ingest.read_event_table(spark, table)
    assert after.count() == after.select("event_id").distinct().count() > before


def test_an_empty_table_stays_empty(spark, scratch):
    assert ingest.compact_event_table(spark, f"{scratch}/none").files_after == 0
    assert not files.exists(spark, f"{scratch}/none")
