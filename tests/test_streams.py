"""Test that streaming results are independent of batch boundaries, restarts and replays."""

from __future__ import annotations

import json
import math
import os
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from curbside.plans import backfill, ingest, landing, market_sql, streams, streams_sql
from curbside.sources.tables import load_table
from curbside.streaming import clusters, messages
from curbside.streaming.runtime import MicroBatchState, start_ordered_batches
from curbside.streaming.topics import FolderLog, KafkaLog, open_log
from tests import brute_force, odd_data
from tests.comparison import assert_same_rows, to_sorted_rows, run_sql
from tests.odd_files import FILES, VALID_PARQUET, write_tree

START = odd_data.FEED_START


def delete_last_commit(output: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash after a batch wrote all its output."""
    commits_dir = output / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    for sidecar in [
        *commits_dir.glob(f".{last_batch_id}.*"),
        *commits_dir.glob(f"{last_batch_id}.*"),
    ]:
        sidecar.unlink()


def consume_incrementally(
    spark, job, folder: Path, tables: dict[str, pa.Table], splits: list[int]
):
    """Append the tables in chunks and rerun the job after each, simulating periodic crashes."""
    data_dir = odd_data.write_tables(
        folder, {"zone_lookup": odd_data.tables()["zone_lookup"]}
    )
    for chunk_id, (start, end) in enumerate(zip([0, *splits], [*splits, None])):
        for name, table in tables.items():
            (folder / f"{name}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                table[start:end], folder / f"{name}.parquet" / f"{chunk_id}.parquet"
            )
        if chunk_id % 2:
            delete_last_commit(folder / "out")
        result = job(spark, data_dir, str(folder / "out"))
    return result


def edge_case_feeds() -> dict[str, pa.Table]:
    names = ("trip_messages", "meter_messages")
    return {name: odd_data.tables()[name].sort_by("message_id") for name in names}


def load_vectors(spark, data_dir: str) -> list[tuple]:
    return to_sorted_rows(
        messages.extract_trip_vectors(load_table(spark, data_dir, "meter_messages"))
    )


def make_meter_feed(readings: list[tuple[float, float]]) -> dict[str, pa.Table]:
    """Build synthetic messages for one zone from (arrival offset in seconds, distance) pairs."""
    times = dict.fromkeys(["pickup_datetime", "dropoff_datetime"], START.isoformat())
    base_payload = {**times, "fare_amount": 0.1, "passenger_count": 1}
    rows = [
        {
            "message_id": index,
            "topic": "yellow_stream",
            "msg_key": "1",
            "arrived_at": START + timedelta(seconds=offset_seconds),
            "payload": json.dumps({**base_payload, "trip_distance": distance}),
        }
        for index, (offset_seconds, distance) in enumerate(readings)
    ]
    return {"meter_messages": pa.Table.from_pylist(rows)}


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_decode_messages,
        streams.stream_curate_messages,
        streams.stream_trip_vectors,
        streams.stream_reorder,
        streams.stream_borough_stats,
        streams.stream_location_stats,
        streams.stream_top_locations,
        streams.stream_sliding_window,
    ],
)
def test_results_are_independent_of_batching_and_crashes(spark, odd_dir, tmp_path, job):
    result = consume_incrementally(
        spark, job, tmp_path, edge_case_feeds(), [40, 40, 777, 790]
    )
    assert_same_rows(
        result, run_sql(getattr(streams_sql, job.__name__.upper()), odd_dir)
    )


def test_streaming_top_locations_match_backfill(spark, odd_dir, tmp_path):
    job = partial(streams.stream_running_top_locations, size=7)
    result = consume_incrementally(
        spark, job, tmp_path, edge_case_feeds(), [3, 12, 12, 26, 790]
    )
    assert_same_rows(result, backfill.top_locations_backfill(spark, odd_dir, size=7))


def test_backlog_is_processed_in_bounded_batches(spark, odd_dir, tmp_path):
    feed = edge_case_feeds()["trip_messages"]
    folder = tmp_path / "trip_messages.parquet"
    folder.mkdir()
    for chunk_id in range(3):
        pq.write_table(feed.slice(chunk_id * 500, 500), folder / f"{chunk_id}.parquet")
        os.utime(folder / f"{chunk_id}.parquet", (1e9 + chunk_id, 1e9 + chunk_id))
    blocks = streams.stream_reorder(
        spark, str(tmp_path), str(tmp_path / "out"), per_batch=1
    )
    assert_same_rows(blocks, run_sql(streams_sql.STREAM_REORDER, odd_dir))
    assert len(list((tmp_path / "out" / "blocks").iterdir())) == 3


def test_out_of_order_files_give_same_result_or_raise(spark, odd_dir, tmp_path):
    feed = edge_case_feeds()["trip_messages"]
    folder = tmp_path / "trip_messages.parquet"
    folder.mkdir()
    for chunk_id in range(3):
        pq.write_table(feed.slice(chunk_id * 500, 500), folder / f"{chunk_id}.parquet")
        os.utime(folder / f"{chunk_id}.parquet", (1e9 - chunk_id, 1e9 - chunk_id))
    expected = run_sql(streams_sql.STREAM_REORDER, odd_dir)
    assert_same_rows(streams.stream_reorder(spark, str(tmp_path)), expected)
    with pytest.raises(Exception, match="comes after message"):
        streams.stream_reorder(spark, str(tmp_path), per_batch=1)


def test_restart_retries_only_the_failed_backlog_step(spark, tmp_path):
    data_dir = odd_data.write_tables(tmp_path, make_meter_feed([(0, 1)] * 9))
    calls = []

    def process_batch(batch_df, batch_id: int) -> None:
        calls.append((batch_id, sorted(row.message_id for row in batch_df.collect())))
        if len(calls) == 2:
            raise RuntimeError("made-up failure")

    def run_query() -> None:
        stream = FolderLog(f"{data_dir}/meter_messages.parquet").subscribe(spark)
        start_ordered_batches(
            stream, process_batch, f"{data_dir}/out", least_steps=lambda _: 3
        ).awaitTermination()

    with pytest.raises(Exception, match="made-up failure"):
        run_query()
    run_query()
    assert calls == [(0, [0, 1, 2]), (1, [3, 4, 5]), (1, [3, 4, 5]), (2, [6, 7, 8])]


def test_decode_accepts_only_a_single_json_object(spark):
    # Synthetic payloads that target parser edge cases.
    payloads = {
        '{"total_amount": NaN, "note": "To \\"Infinity\\", INF"}': True,
        '{"total_amount": Infinity}': False,
        '{"other": [+INF]}': False,
        '{"total_amount":3},{"_end_of_payload":true}]': False,
        '{"total_amount":3},{"_end_of_payload":0}]': False,
    }
    payload_df = spark.createDataFrame(
        [(payload,) for payload in payloads], "payload string"
    )
    decoded = messages.decode(payload_df, {"total_amount": "double"})
    assert dict(to_sorted_rows(decoded.select("payload", "is_readable"))) == payloads


def test_curation_feeds_batch_jobs_and_quarantines_rejects_unchanged(
    spark, sample_dir, tmp_path
):
    valid_df = streams.stream_curate_messages(spark, sample_dir, str(tmp_path)).filter(
        "status = 'kept'"
    )
    trips = valid_df.drop("message_id", "status")
    assert_same_rows(
        ingest.unify_trips(spark, str(tmp_path)).select(trips.columns), trips
    )
    source_df = load_table(spark, sample_dir, "trip_messages")
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        source_df.columns
    )
    assert_same_rows(quarantined_df, source_df.join(valid_df, "message_id", "anti"))


def test_batch_rewrites_only_changed_windows(spark, tmp_path):
    feed = make_meter_feed([(0, 1), (3000, 2)])["meter_messages"]
    files = []
    (tmp_path / "meter_messages.parquet").mkdir()
    for chunk_id in range(2):
        pq.write_table(
            feed.slice(chunk_id, 1),
            tmp_path / f"meter_messages.parquet/{chunk_id}.parquet",
        )
        streams.stream_sliding_window(spark, str(tmp_path), str(tmp_path / "out"))
        files.append(set((tmp_path / "out" / "current").rglob("part-*")))
    assert len(files[1] - files[0]) == 4 and len(files[1] & files[0]) >= 3


def test_missing_feed_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="meter_messages"):
        streams.stream_trip_vectors(spark, str(tmp_path))


def test_upsert_matches_full_recompute(spark, odd_dir, tmp_path):
    tables = {
        name: table
        for name, table in odd_data.tables().items()
        if name.endswith("_trips")
    }
    job = streams.stream_daily_trips_upsert
    result = consume_incrementally(spark, job, tmp_path, tables, [100, 300, 1000])
    assert_same_rows(result, run_sql(market_sql.DAILY_SERVICE_TRIPS, odd_dir))


CLUSTERING_CASES = [
    (streams.stream_leader_clusters, brute_force.leader_clusters),
    (streams.stream_decay_clusters, brute_force.decay_clusters),
]


@pytest.mark.parametrize(("job", "plainly"), CLUSTERING_CASES)
@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_clusters_match_brute_force(spark, request, folder, job, plainly):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), plainly(load_vectors(spark, data_dir)))


@pytest.mark.parametrize(("job", "plainly"), CLUSTERING_CASES)
def test_clusters_are_independent_of_batching_and_crashes(
    spark, odd_dir, tmp_path, configure, job, plainly
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    result = consume_incrementally(
        spark, job, tmp_path, edge_case_feeds(), [40, 40, 777, 1150]
    )
    assert_same_rows(result, plainly(load_vectors(spark, odd_dir)))


def test_skewed_zone_is_split_across_tasks_and_unchanged_clusters_are_not_rewritten(
    spark, tmp_path
):
    rng = np.random.default_rng(4)
    seconds = np.cumsum(rng.integers(-20, 45, 1200)).tolist()
    rows = make_meter_feed(list(zip(seconds, rng.normal(3, 0.3, 1200))))[
        "meter_messages"
    ].to_pylist()
    for row in rows:
        random_fields = {
            "passenger_count": int(rng.integers(1, 4)),
            "tip_amount": rng.choice([0, 0.4, 2]),
        }
        row["payload"] = json.dumps(json.loads(row["payload"]) | random_fields)
        row["message_id"] *= 10_000
    feed = {"meter_messages": pa.Table.from_pylist(rows)}
    counts = consume_incrementally(
        spark, streams.stream_decay_clusters, tmp_path, feed, [700, 1199]
    )
    expected = list(brute_force.decay_clusters(load_vectors(spark, str(tmp_path))))
    assert_same_rows(counts, expected)
    assert len({cores for *_, cores, _ in expected}) > 3

    vectors = messages.extract_trip_vectors(
        load_table(spark, str(tmp_path), "meter_messages")
    )
    assert (
        clusters.split_into_bands(vectors, 0.5).select("band").distinct().count() == 6
    )
    assert (
        spark.read.parquet(str(tmp_path / "out" / "clusters" / "batch_id=2")).count()
        == 1
    )


def test_trip_is_assigned_to_oldest_idle_cluster_before_eviction(spark, tmp_path):
    feed = make_meter_feed([(0, 0), (0, 10), (0, 25), (400, 70), (4000, 15)])
    active_clusters_df = streams.stream_leader_clusters(
        spark, odd_data.write_tables(tmp_path, feed)
    )
    expected = [(0, 3, 25 / 3), (3, 1, 70.0)]
    assert_same_rows(
        active_clusters_df.select("opened_by", "member_count", "trip_distance"),
        expected,
    )


def test_null_arrival_time_does_not_advance_decay(spark, tmp_path):
    feed = make_meter_feed([(0, 1), (0, 9), (0, 9)])["meter_messages"]
    feed = feed.drop_columns("arrived_at").append_column(
        "arrived_at", [[None, START, None]]
    )
    data_dir = odd_data.write_tables(tmp_path, {"meter_messages": feed})
    weights = streams.stream_decay_clusters(spark, data_dir).select(
        "message_id", "cluster_weight"
    )
    assert to_sorted_rows(weights) == [(0, 1.0), (1, 1.0), (2, 2.0)]


def test_core_cluster_decays_to_outlier(spark, tmp_path):
    feed = make_meter_feed([(0, 1)] * 4 + [(0, 1.5), (1000, 9), (1000, 1)])
    counts = streams.stream_decay_clusters(spark, odd_data.write_tables(tmp_path, feed))
    expected = [
        (3, 4.0, 0, 1),
        (4, 5.0, 1, 0),
        (5, 1.0, 0, 2),
        (6, 5 / math.e + 1, 0, 2),
    ]
    assert_same_rows(counts.drop("zone_key").filter("message_id >= 3"), expected)


@pytest.mark.parametrize(("min_weight", "outliers"), [(0.0, 4), (0.01, 3)])
def test_decayed_clusters_are_evicted_only_with_min_weight(
    spark, tmp_path, min_weight, outliers
):
    def run_job(spark, data_dir: str, output: str):
        stream = FolderLog(f"{data_dir}/meter_messages.parquet").subscribe(spark)
        clusters.start_decay_clusters(
            stream, output, min_weight=min_weight
        ).awaitTermination()
        return clusters.read_cluster_counts(spark, output)

    feed = make_meter_feed([(0, 1), (8000, 20), (9000, 40), (0, 60)])
    assert (
        to_sorted_rows(consume_incrementally(spark, run_job, tmp_path, feed, [3]))[-1][
            -1
        ]
        == outliers
    )


def check_kmeans(model, vectors: list[tuple]) -> None:
    points = np.array([row[4:] for row in vectors])
    model_rows = np.array(to_sorted_rows(model))
    centroids = model_rows[:, 1:6]
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert model_rows[:, 0].tolist() == [0, 1, 2, 3, 4]
    assert (centroids >= points.min(axis=0)).all() and (
        centroids <= points.max(axis=0)
    ).all()
    assert (
        model_rows[:, 6].tolist()
        == np.bincount(sq_distances.argmin(axis=1), minlength=5).tolist()
    )
    assert model_rows[:, 7] == pytest.approx(
        np.bincount(sq_distances.argmin(axis=1), sq_distances.min(axis=1), 5)
    )
    assert set(model_rows[:, 8]) == {len(points)}
    assert model_rows[:, 7].sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 2


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_kmeans_fit_is_valid_and_deterministic(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    model = streams.stream_kmeans(spark, data_dir)
    check_kmeans(model, load_vectors(spark, data_dir))
    assert_same_rows(streams.stream_kmeans(spark, data_dir), model)


def test_kmeans_trains_on_each_vector_once_and_adapts_to_late_outlier(spark, tmp_path):
    feed = make_meter_feed([(n, n % 50) for n in range(700)] + [(700, 90000)])
    model = consume_incrementally(
        spark, streams.stream_kmeans, tmp_path, feed, [150, 300, 650]
    )
    check_kmeans(model, load_vectors(spark, str(tmp_path)))
    updates = spark.read.parquet(str(tmp_path / "out" / "centres")).groupBy("batch_id")
    assert to_sorted_rows(updates.sum("weight")) == [(1, 300), (2, 650), (4, 701)]


@pytest.mark.parametrize(("count", "weights"), [(150, [150]), (900, [300, 600, 900])])
def test_kmeans_publishes_every_update_and_returns_the_latest(
    spark, tmp_path, count, weights
):
    data_dir = odd_data.write_tables(
        tmp_path, make_meter_feed([(n, n % 50) for n in range(count)])
    )
    model = streams.stream_kmeans(spark, data_dir, f"{data_dir}/out")
    published_df = spark.read.parquet(f"{data_dir}/out/centres")
    updates = to_sorted_rows(published_df.groupBy("batch_id").sum("weight"))
    assert [weight for _, weight in updates] == weights
    latest_df = published_df.filter(f"batch_id = {updates[-1][0]}").drop(
        "weight", "batch_id"
    )
    assert_same_rows(model.select(latest_df.columns), latest_df)


def test_kmeans_with_few_or_no_vectors(spark, empty_dir, tmp_path):
    data_dir = odd_data.write_tables(
        tmp_path, make_meter_feed([(0, 1), (1, 1), (2, 1), (3, 8)])
    )
    check_kmeans(streams.stream_kmeans(spark, data_dir), load_vectors(spark, data_dir))
    assert streams.stream_kmeans(spark, empty_dir).count() == 0


def test_reordered_blocks_are_written_in_order_with_payloads(
    spark, odd_dir, tmp_path, caplog
):
    streams.stream_reorder(spark, odd_dir, str(tmp_path))
    files = sorted((tmp_path / "blocks").glob("*/*.parquet"))
    stored = pa.concat_tables(pq.ParquetFile(file).read() for file in files).to_pydict()
    positions = list(zip(stored["block_no"], stored["block_position"]))
    assert positions == sorted(positions) and all(stored["payload"])
    assert "unreadable messages" in caplog.text and (tmp_path / "unreadable").exists()


def test_stats_are_written_as_csv_partitioned_by_borough(spark, odd_dir, tmp_path):
    streams.stream_borough_stats(spark, odd_dir, str(tmp_path))
    file = next((tmp_path / "stats" / "borough=Manhattan").glob("*/*.csv"))
    assert file.read_text().startswith(
        "message_id,topic,event_time,trip_distance_mean,"
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_published_messages_round_trip(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    published_df = streams.publish_trip_messages(spark, data_dir, str(tmp_path))
    assert_same_rows(
        published_df.drop("payload"), run_sql(streams_sql.PUBLISHED_FIELDS, data_dir)
    )

    sql = "SELECT * EXCLUDE source_file FROM yellow_trips WHERE year(tpep_pickup_datetime) = 2021"
    trips = run_sql(sql, data_dir)
    records = [
        json.loads(payload)
        for (payload,) in to_sorted_rows(published_df.select("payload"))
    ]
    assert all(list(record) == trips.column_names for record in records)

    def to_json_value(value: object) -> object:
        if isinstance(value, datetime):
            return value.isoformat(timespec="microseconds")
        return None if value != value else value

    expected = [map(to_json_value, row) for row in to_sorted_rows(trips)]
    assert to_sorted_rows(record.values() for record in records) == to_sorted_rows(
        expected
    )
    for file in tmp_path.glob("*/*/*.parquet"):
        payloads = pq.read_table(file)["payload"].to_pylist()
        pickups = [json.loads(payload)["tpep_pickup_datetime"] for payload in payloads]
        assert pickups == sorted(pickups)


def test_publish_appends_late_trips_and_rejects_changes_to_published_trips(
    spark, tmp_path
):
    trips = odd_data.tables()["yellow_trips"]
    sink = str(tmp_path / "sink")

    def publish(table: pa.Table) -> list[tuple]:
        data_dir = odd_data.write_tables(
            tmp_path / str(len(table)), {"yellow_trips": table}
        )
        return to_sorted_rows(
            streams.publish_trip_messages(spark, data_dir, sink).select("payload")
        )

    initial_payloads = publish(trips)
    for _ in range(2):
        assert publish(pa.concat_tables([trips, trips])) == sorted(initial_payloads * 2)
    initial_ids, late_ids = (
        pq.read_table(path)["message_id"] for path in sorted(Path(sink).glob("*/*"))
    )
    assert max(initial_ids.to_pylist()) < min(late_ids.to_pylist())
    with pytest.raises(ValueError, match="has published"):
        publish(trips)


def test_replay_resumes_without_duplicates(spark, odd_dir, tmp_path):
    streams.replay_borough_totals(spark, odd_dir, str(tmp_path))
    delete_last_commit(tmp_path)
    totals = streams.replay_borough_totals(spark, odd_dir, str(tmp_path))
    assert_same_rows(totals, run_sql(streams_sql.REPLAY_BOROUGH_TOTALS, odd_dir))


def test_landing_files_are_ingested_exactly_once(spark, tmp_path, caplog):
    names, output = sorted(FILES), tmp_path / "out"
    for run_index in range(3):
        folder = write_tree(
            tmp_path / "in", {name: FILES[name] for name in names[run_index::3]}
        )
        if run_index == 1:
            delete_last_commit(output)
        if run_index == 2:
            for name in names[run_index::3]:
                os.utime(Path(folder, name), (1e9, 1e9))
        totals = landing.stream_ingest_new_files(
            spark, folder, str(output), files_per_batch=4
        )
    assert_same_rows(totals, brute_force.curated_totals(FILES))
    file_status_df = spark.read.parquet(str(output / "files")).select(
        "file_path", "status"
    )
    assert_same_rows(
        file_status_df, [(row[0], row[2]) for row in brute_force.ingest(FILES)]
    )
    assert (
        "04.parquet: unreadable" in caplog.text
        and "07.parquet: unreadable" in caplog.text
    )


def test_bad_files_are_ingested_once_after_redelivery(spark, tmp_path):
    bad_files = {
        path: content for path, content in FILES.items() if path.startswith("bad/")
    }
    folder = write_tree(tmp_path / "in", bad_files)
    output = str(tmp_path / "out")
    assert landing.stream_ingest_new_files(spark, folder, output).count() == 0
    write_tree(tmp_path / "in", dict.fromkeys(bad_files, VALID_PARQUET))
    for _ in range(2):
        totals = landing.stream_ingest_new_files(spark, folder, output)
        assert to_sorted_rows(totals) == [("yellow", 2021, 4 * 450, 4)]


def test_driver_does_not_track_individual_landing_files(spark, tmp_path):
    files = {
        f"drop_{n}/yellow_tripdata_2021-03.parquet": VALID_PARQUET for n in range(200)
    }
    folder = write_tree(tmp_path / "in", files)
    output = tmp_path / "out"
    totals = landing.stream_ingest_new_files(spark, folder, str(output))
    assert to_sorted_rows(totals) == [("yellow", 2021, 200 * 450, 200)]
    _, *log_entries = (
        (output / "checkpoint" / "sources" / "0" / "0").read_text().splitlines()
    )
    assert (
        len(log_entries)
        <= int(spark.conf.get("spark.sql.shuffle.partitions")) + os.cpu_count()
    )
    assert not any("tripdata" in entry for entry in log_entries)


def test_bounded_batches_ingest_oldest_files_first(spark, tmp_path):
    names = [f"{subdir}/yellow_tripdata_2021-03.parquet" for subdir in "cab"]
    folder = write_tree(tmp_path / "in", dict.fromkeys(names, VALID_PARQUET))
    output = tmp_path / "out"
    for offset_seconds, name in enumerate(names):
        os.utime(Path(folder, name), (1e9 + offset_seconds, 1e9 + offset_seconds))
    landing.stream_ingest_new_files(spark, folder, str(output), files_per_batch=2)
    batches = spark.read.parquet(str(output / "files")).select("file_path", "batch_id")
    assert_same_rows(batches, list(zip(names, (0, 0, 1))))


def test_file_missing_on_batch_retry_is_ingested_after_redelivery(
    spark, tmp_path, monkeypatch
):
    def fail(*_):
        raise ValueError("made-up failure")

    files = {
        f"{subdir}/yellow_tripdata_2021-03.parquet": VALID_PARQUET for subdir in "ab"
    }
    folder = write_tree(tmp_path / "in", files)
    output = str(tmp_path / "out")
    ingest_new = partial(landing.stream_ingest_new_files, spark, folder, output)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr("curbside.streaming.landing.clean_trips", fail)
        ingest_new()
    Path(folder, max(files)).unlink()
    assert to_sorted_rows(ingest_new()) == [("yellow", 2021, 450, 1)]
    write_tree(tmp_path / "in", files)
    assert to_sorted_rows(ingest_new()) == [("yellow", 2021, 2 * 450, 2)]


def test_streaming_ingest_rejects_table_written_by_batch_ingest(spark, tmp_path):
    name = "yellow_tripdata_2021-03.parquet"
    output = str(tmp_path / "out")
    folder = write_tree(tmp_path / "in", {name: VALID_PARQUET})
    landing.ingest_landing_files(spark, folder, output)
    with pytest.raises(ValueError, match="batch job"):
        landing.stream_ingest_new_files(spark, folder, output)
    assert spark.read.parquet(f"{output}/trips").count() == 450


def test_state_retains_previous_snapshot_for_batch_retry(spark, tmp_path):
    state = MicroBatchState(spark, str(tmp_path), "id bigint")
    assert state.latest().count() == 0
    for batch_id in (0, 1, 1, 9, 10, 10):
        state.save(
            state.before(batch_id).union(spark.range(batch_id, batch_id + 1)), batch_id
        )
    assert to_sorted_rows(state.latest()) == [(0,), (1,), (9,), (10,)]
    assert len(list((tmp_path / "state").iterdir())) == 2


def test_kafka_burst_is_consumed_once_in_offset_order(
    spark, odd_dir, tmp_path, monkeypatch
):
    # Mock the Kafka brokers with a file source of synthetic records.
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    folder = str(tmp_path / "records")
    output = tmp_path / "out"
    sent_at = START.replace(tzinfo=UTC)
    reader = spark.readStream.schema(schema)
    monkeypatch.setattr(KafkaLog, "records", lambda *_: reader.parquet(folder))
    for offsets in (range(3000), range(3000, 3100)):
        payloads = {
            n: json.dumps({"total_amount": n}).encode() for n in reversed(offsets)
        }
        records = [
            (b"12", payloads[n], "yellow-taxi", 300, n, sent_at) for n in payloads
        ]
        spark.createDataFrame(records, schema).write.parquet(folder, mode="append")
        stats = streams.stream_location_stats(
            spark, "kafka://broker:9092", str(output), f"{odd_dir}/zone_lookup.parquet"
        )
        delete_last_commit(output / "relay")
    expected = [(n, (max(n - 99, 0) + n) / 2) for n in range(3100)]
    assert_same_rows(stats.select("message_id", "total_amount_mean"), expected)
    first_row = spark.read.parquet(
        str(output / "relay" / "messages" / "relayed" / "0")
    ).first()
    assert first_row[1:4] == ("yellow-taxi", "12", START)
    assert open_log("kafka://broker:9092") == KafkaLog("broker:9092")
    assert open_log("messages") == FolderLog("messages")
