"""Check that streaming tables are correct regardless of arrival order, batch size or restarts."""

import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ridegrid.operators.quality import with_ride_hash
from ridegrid.operators.zoning import ZoneMap
from ridegrid.sources.tables import stream_table
from ridegrid.streaming import jobs
from ridegrid.streaming.gauges import SlidingWindowSpeed
from ridegrid.streaming.rides import DistinctRides, PickupSpells
from ridegrid.streaming.zone_centres import ZoneCentres
from tests import awkward, brute_force
from tests.support import (
    NOON,
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    make_table_df,
    add_row_ids,
    ride,
    collect_rows,
    session_settings,
    stop_at_commit,
)


class IncrementalDataset:
    """Test dataset that appends one Parquet file to the trips table per `deliver` call."""

    def __init__(self, base_dir: Path):
        self.data_dir = str(base_dir / "data")
        self.output_dir = str(base_dir / "output")
        self._trips = base_dir / "data" / "trips.parquet"
        self._trips.mkdir(parents=True)
        zone_map = make_arrow_table("zone_map", awkward.zone_map())
        pq.write_table(zone_map, base_dir / "data" / "zone_map.parquet")

    def deliver(self, rides: list[dict]) -> None:
        file_index = len(list(self._trips.iterdir()))
        staging_path = self._trips / "_upload"
        pq.write_table(make_arrow_table("trips", add_row_ids(rides)), staging_path)
        staging_path.rename(self._trips / f"{file_index}.parquet")


@pytest.fixture
def feed(tmp_path) -> IncrementalDataset:
    return IncrementalDataset(tmp_path)


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_hourly_zone_demand,
        jobs.stream_route_stats,
        jobs.stream_sliding_speed,
        jobs.stream_distinct_rides,
        jobs.stream_pickup_spells,
    ],
)
def test_job_matches_sql_after_failures_and_late_trips(spark, feed, job):
    def run():
        return job(spark, feed.data_dir, feed.output_dir)

    rides = awkward.trips()
    feed.deliver(rides[:200])
    run()

    feed.deliver(rides[200:400])
    for committed in (False, True):
        with stop_at_commit(committed), pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            run()

    feed.deliver(rides[400:])
    assert_matches_sql(run(), job, feed.data_dir)
    assert_matches_sql(run(), job, feed.data_dir)


def test_running_stream_picks_up_new_files(spark, feed):
    rides = awkward.trips()
    feed.deliver(rides[:100])
    sink = SlidingWindowSpeed(spark, feed.output_dir)
    query = sink.start(
        stream_table(spark, feed.data_dir, "trips"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        feed.deliver(rides[100:])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(sink.read(), jobs.stream_sliding_speed, feed.data_dir)


def test_stream_caps_state_partitions_and_preserves_session_config(spark, feed):
    feed.deliver([ride()])
    stream = stream_table(spark, feed.data_dir, "trips")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        query = SlidingWindowSpeed(spark, feed.output_dir).start(stream)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 16


def test_resume_fails_without_checkpoint(spark, feed):
    feed.deliver([ride()])
    jobs.stream_distinct_rides(spark, feed.data_dir, feed.output_dir)
    copy_dir = Path(feed.output_dir, "copy")
    shutil.copytree(
        Path(feed.output_dir, "stream_distinct_rides", "table"), copy_dir / "table"
    )
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        DistinctRides(spark, str(copy_dir)).start(
            stream_table(spark, feed.data_dir, "trips")
        )


def test_late_trip_merges_pickup_sessions_across_year_boundary(spark, feed):
    def time_at(minutes: float, microseconds: int = 0) -> datetime:
        start = datetime(2014, 12, 31, 23, 40)
        return start + timedelta(minutes=minutes, microseconds=microseconds)

    def refresh_sessions() -> list[tuple]:
        sink = PickupSpells(spark, feed.output_dir)
        result = sink.catch_up(stream_table(spark, feed.data_dir, "trips"))
        return sorted(row[2:] for row in collect_rows(result))

    feed.deliver(
        [
            ride(at=time)
            for time in (
                time_at(0),
                time_at(10),
                time_at(30),
                time_at(30),
                time_at(40, 1),
                None,
            )
        ]
    )
    assert refresh_sessions() == [
        (time_at(0), time_at(10), 2),
        (time_at(30), time_at(30), 2),
    ]
    feed.deliver([ride(at=time_at(20)), ride(at=time_at(5))])
    assert refresh_sessions() == [(time_at(0), time_at(30), 6)]


def test_hot_cell_pickup_sessions_match_sql_across_micro_batches(spark, feed):
    rng = random.Random(4)
    pickup_time = datetime(2014, 1, 31, 12)
    rides = []
    for _ in range(400):
        pickup_time += timedelta(minutes=rng.choice([0, 1, 4, 9.99, 10, 10.001]))
        rides.append(ride(at=pickup_time))
    for batch_index in range(3):
        feed.deliver(rides[batch_index::3])
    stream = stream_table(spark, feed.data_dir, "trips", files_per_batch=1)
    result = PickupSpells(spark, feed.output_dir).catch_up(stream)
    assert_matches_sql(result, jobs.stream_pickup_spells, feed.data_dir)


def make_half_year_rides() -> list[dict]:
    return [
        ride(at=datetime(2014, 1, 1) + timedelta(hours=hours)) for hours in range(4000)
    ]


@pytest.mark.parametrize("live_table", [PickupSpells, DistinctRides])
def test_small_late_batch_appends_without_rewriting_files(spark, feed, live_table):
    def ingest_and_read(rides: list[dict]):
        feed.deliver(rides)
        sink = live_table(spark, feed.output_dir)
        sink.catch_up(stream_table(spark, feed.data_dir, "trips"))
        return sink.table.read()

    before = ingest_and_read(make_half_year_rides())
    after = ingest_and_read(
        [ride(at=datetime(2014, month, 2, 8, 5)) for month in range(1, 7)]
    )
    assert set(before.inputFiles()) < set(after.inputFiles())
    assert (before.count(), after.count()) == (4000, 4006)


@pytest.mark.parametrize("repeats", [3, 1500])
def test_deduplication_compares_only_stored_rides_with_matching_hash(
    spark, feed, repeats
):
    stored = make_half_year_rides()
    feed.deliver(stored)
    sink = DistinctRides(spark, feed.output_dir)
    sink.catch_up(stream_table(spark, feed.data_dir, "trips"))
    batch = make_table_df(
        spark, "trips", add_row_ids([*stored[:repeats], ride(fare_amount=99.0)])
    )
    assert sink.stored_lookalikes(with_ride_hash(batch)).count() == repeats


def test_zone_centres_are_exponentially_weighted_means(spark, data_dir):
    result = collect_rows(jobs.stream_zone_centres(spark, data_dir))
    assert_same_rows(
        [row[:6] for row in result], brute_force.expected_decayed_centres(data_dir)
    )


def test_zone_centres_track_demand_across_restarts(spark, feed):
    zones = ZoneMap(make_table_df(spark, "zone_map", [("pickup", 5, -74.0, 40.7)]))

    def refresh_centre():
        sink = ZoneCentres(spark, feed.output_dir, zones, half_life_months=1)
        (row,) = sink.catch_up(stream_table(spark, feed.data_dir, "trips")).collect()
        return row

    feed.deliver([ride((-74.0, 40.7), at=NOON, file_month="2014-02")] * 8)
    assert refresh_centre().moved_miles == 0

    feed.deliver([ride((-74.0, 40.8), file_month="2014-04")] * 8)
    with stop_at_commit(committed=True), pytest.raises(StreamingQueryException):
        refresh_centre()
    assert refresh_centre()[2:6] == pytest.approx((-74.0, 40.78, 10, 16))

    feed.deliver([ride((-74.0, 40.78), file_month="2014-01")] * 8)
    centre = refresh_centre()
    assert (centre.weight, centre.trips, centre.as_of_month) == (11, 24, "2014-04")
    assert centre.moved_miles == pytest.approx(0.08 * 69.1149, rel=1e-5)
