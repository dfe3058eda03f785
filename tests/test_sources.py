"""Loads, ingest, clustering and JDBC settings."""

import pytest
from pyspark.sql import functions as F

from seatwise.operators.usage import seat_last_used
from seatwise.schemas import AUDIT_TABLES, LOAD_ORDER
from seatwise.sources import ingest, jdbc, layout, loading
from seatwise.sources.snapshots import SnapshotStore
from seatwise.sources.tables import read_tables, table_path


def test_load_if_empty_loads_once(spark, data_dir, scratch):
    source = read_tables(spark, f"{data_dir}/sf0.001")
    store = SnapshotStore(spark, f"{scratch}/store")
    first = {r.table_name: r.rows_loaded for r in loading.load_if_empty(store, source).collect()}
    assert first == {n: source[n].count() for n in LOAD_ORDER}
    second = loading.load_if_empty(store, source).collect()
    assert [r.table_name for r in second] == list(LOAD_ORDER) and all(r.rows_loaded == 0 for r in second)


def test_load_into_store_with_empty_teams(spark, data_dir, scratch):
    source = read_tables(spark, f"{data_dir}/sf0.001")
    store = SnapshotStore(spark, f"{scratch}/store")
    store.publish({n: df.where("false") for n, df in source.items()}, kind="empty")
    loaded = {r.table_name: r.rows_loaded for r in loading.load_if_empty(store, source).collect()}
    assert loaded["teams"] == source["teams"].count()


def test_reload_replaces_everything(spark, data_dir, scratch):
    source = read_tables(spark, f"{data_dir}/sf0.001")
    store = SnapshotStore(spark, f"{scratch}/store")
    loading.load_if_empty(store, {n: df.unionAll(df) for n, df in source.items()})
    after = {r.table_name: r.n_rows for r in loading.reload_tables(store, source).collect()}
    assert after == {n: source[n].count() for n in AUDIT_TABLES}


def test_ingest_twice_adds_nothing(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    t = read_tables(spark, root)
    args = (spark, table_path(root, "usage_events"), t["subscriptions"], t["users"], f"{scratch}/events")
    first = ingest.ingest_usage_events(*args)
    n_acc, n_q = first.accepted.count(), first.quarantined.count()
    second = ingest.ingest_usage_events(*args)
    assert second.accepted.count() == n_acc and second.quarantined.count() == n_q
    distinct = t["usage_events"].select("event_id").distinct().count()
    assert n_acc + n_q == distinct
    assert first.accepted.select("event_id").distinct().count() == n_acc


def test_ingest_without_accepted_rows_gives_an_empty_table(spark, data_dir, scratch):
    t = read_tables(spark, f"{data_dir}/sf0.001")
    none = t["usage_events"].limit(0)
    ingest.append_new_events(none, t["subscriptions"], t["users"], f"{scratch}/events")
    assert ingest.read_event_table(spark, f"{scratch}/events").collect() == []
    broken = t["usage_events"].limit(5).withColumn("event_type", F.lit(None).cast("string"))
    ingest.append_new_events(broken, t["subscriptions"], t["users"], f"{scratch}/events")
    assert ingest.read_event_table(spark, f"{scratch}/events").collect() == []
    assert ingest.read_quarantine(spark, f"{scratch}/events").count() == broken.select("event_id").distinct().count()


def test_a_batch_is_invisible_until_it_is_published(spark, data_dir, scratch, monkeypatch):
    t = read_tables(spark, f"{data_dir}/sf0.001")
    args = (t["usage_events"], t["subscriptions"], t["users"], f"{scratch}/events")

    def stop(*_):
        raise RuntimeError("stopped before publishing")

    with monkeypatch.context() as m:
        m.setattr(ingest.files, "create_empty", stop)
        with pytest.raises(RuntimeError):
            ingest.append_new_events(*args)
    assert ingest.read_event_table(spark, f"{scratch}/events").isEmpty()
    ingest.append_new_events(*args)
    rows = ingest.read_event_table(spark, f"{scratch}/events").count() + ingest.read_quarantine(spark, f"{scratch}/events").count()
    assert rows == t["usage_events"].select("event_id").distinct().count()


def test_cluster_events_writes_one_file_per_bucket(spark, data_dir, scratch):
    t = read_tables(spark, f"{data_dir}/sf0.001")
    t["usage_events"].repartition(6).write.parquet(f"{scratch}/many")
    many = spark.read.parquet(f"{scratch}/many")
    clustered = layout.cluster_events(many, f"{scratch}/clustered", 4, table_name="events_one_file_test")
    assert len(clustered.inputFiles()) <= 4
    assert clustered.count() == many.count()


def test_cluster_events_keeps_rows_and_avoids_shuffle(spark, data_dir, scratch):
    t = read_tables(spark, f"{data_dir}/sf0.001")
    clustered = layout.cluster_events(t["usage_events"], f"{scratch}/events", 4, table_name="events_by_seat_test")
    assert sorted(clustered.collect()) == sorted(t["usage_events"].collect())
    a = seat_last_used(t["subscription_seats"], clustered)
    b = seat_last_used(t["subscription_seats"], t["usage_events"])
    assert sorted(a.collect()) == sorted(b.collect())
    per_seat = clustered.groupBy("subscription_id", "user_id").agg(F.max("event_date"))
    plan = per_seat._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_jdbc_settings_fail_clearly():
    with pytest.raises(ValueError, match="password"):
        jdbc.JdbcSettings.from_mapping({"url": "jdbc:x://h/db", "user": "u"})
    with pytest.raises(ValueError):
        jdbc.Slicing("event_id", 10, 1, 4)
    with pytest.raises(ValueError):
        jdbc.Slicing("event_id", 1, 10, 0)


def test_read_tables_registers_tables_and_views(spark, data_dir):
    from seatwise.sources.tables import read_tables_job

    counts = {r.table_name: r.n_rows for r in read_tables_job(spark, f"{data_dir}/sf0.001").collect()}
    assert list(counts) == list(AUDIT_TABLES)
    assert spark.sql("SELECT count(*) FROM usage_events").first()[0] == counts["usage_events"]
    seats = spark.sql("SELECT count(*) FROM seat_last_used").first()[0]
    assert seats == spark.sql("SELECT count(DISTINCT subscription_id, user_id) FROM subscription_seats").first()[0]
    assert spark.sql("SELECT * FROM active_idle_subscriptions").columns[-1] == "seats_with_no_recent_use"


def test_recommended_settings_scale_with_cores():
    from seatwise.session import recommended_settings

    small, large = recommended_settings(8), recommended_settings(8000)
    assert int(large["spark.sql.shuffle.partitions"]) > int(small["spark.sql.shuffle.partitions"])
    assert small["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_jdbc_reads_are_typed_and_every_table_is_sliced(spark):
    raw = spark.createDataFrame([(1, "7", 3, "ACTIVE ", 1.5)], "team_id int, tool_id string, x int, status string, monthly_cost double")
    typed = jdbc.typed(
        raw.select(
            F.col("x").alias("subscription_id"), "team_id", "tool_id", F.lit(None).cast("string").alias("plan_name"),
            "monthly_cost", F.lit(2).alias("seats_purchased"), F.lit("2024-01-01").alias("start_date"), "status",
        ),
        "subscriptions",
    )
    from seatwise.schemas import SCHEMAS

    assert [(f.name, f.dataType) for f in typed.schema] == [(f.name, f.dataType) for f in SCHEMAS["subscriptions"]]
    assert typed.first().status == "ACTIVE "
    with pytest.raises(ValueError, match="slicing"):
        jdbc.read_tables(spark, {"url": "jdbc:x://h/db", "user": "u", "password": "p"},
                         {"teams": jdbc.Slicing("team_id", 1, 10, 2)})
