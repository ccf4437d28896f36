import pytest

from blotter.plans.updates import IncidentStore
from blotter.sources.files import Journal
from blotter.sources.tables import read_table
from tests.helpers import assert_same_rows, table_to_rows

STORED_LOCATION = {"latitude": 5, "longitude": 5, "srid": 4326}
LARGE_ID = 1 << 25
STORED_ROWS = [
    {
        "id": key,
        "district": "a",
        "latitude": 1,
        "longitude": 1,
        "location": STORED_LOCATION,
    }
    for key in (1, 2, 3, LARGE_ID)
]


def make_update_record(delivery_id, incident_id, day, district="a", latitude=1):
    values = {"district": district, "latitude": latitude, "longitude": 1}
    return {
        "delivery_id": delivery_id,
        "id": incident_id,
        "updated_on": f"2024-01-0{day}",
        **values,
    }


@pytest.fixture
def stored(spark, table, tmp_path):
    store = IncidentStore(spark, str(tmp_path))
    store.load(table("incidents", STORED_ROWS))
    return store


@pytest.mark.parametrize(("recent_bytes", "untouched_parts"), [(0, 1), (1 << 20, 2)])
def test_merge_is_idempotent_and_updates_location_only_when_coordinates_change(
    stored, table, settings, recent_bytes, untouched_parts
):
    settings(
        {"spark.blotter.recentBytes": recent_bytes, "spark.blotter.maxBatchParts": 2}
    )
    feed = [
        make_update_record(1, 1, 2, "b"),
        make_update_record(2, 2, 2, latitude=2),
        make_update_record(3, 3, 2),
        make_update_record(4, 4, 2),
    ]
    feed.append(make_update_record(5, 1, 3, latitude=91))
    expected = [
        (1, "b", 5, "updated"),
        (2, "a", 2, "updated"),
        (3, "a", 5, "loaded"),
        (4, "a", 1, "inserted"),
    ]
    expected.append((LARGE_ID, "a", 5, "loaded"))
    parts_before = set(stored.tables.parts("incidents").values())
    for batch, batch_name in (
        (feed, "first"),
        (feed, "first"),
        ([make_update_record(6, 3, 1, "stale")], "late"),
    ):
        stored.merge(table("incident_feed", batch), batch_name)
        assert_same_rows(
            stored.incidents().select(
                "id", "district", "location.latitude", "last_change"
            ),
            expected,
        )
    assert table_to_rows(stored.quarantine().select("delivery_id", "reason")) == [
        (5, "out_of_range")
    ]
    assert (
        len(parts_before & set(stored.tables.parts("incidents").values()))
        == untouched_parts
    )

    superseded = stored.tables.superseded_folders()
    assert superseded and not any(
        folder in file
        for folder in superseded
        for file in stored.incidents().inputFiles()
    )


def test_single_row_merge_after_large_merge_writes_one_row(
    spark, stored, table, tmp_path
):
    stored.merge(
        table(
            "incident_feed", [make_update_record(key, key, 1) for key in range(10, 500)]
        ),
        "large",
    )
    paths_before = set(tmp_path.glob("incidents/*"))
    stored.merge(table("incident_feed", [make_update_record(500, 10, 2, "b")]), "small")
    assert (
        spark.read.parquet(
            *map(str, set(tmp_path.glob("incidents/*")) - paths_before)
        ).count()
        == 1
    )
    assert_same_rows(
        stored.incidents().groupBy("district").count(), [("a", 493), ("b", 1)]
    )


def test_compaction_bounds_part_count_and_expire_removes_superseded_parts(
    spark, table, tmp_path, settings
):
    settings({"spark.blotter.maxBatchParts": 3})
    IncidentStore(spark, str(tmp_path)).load(table("incidents", STORED_ROWS))
    [previous_run_dir] = tmp_path.glob("incidents/*")
    store = IncidentStore(spark, str(tmp_path), keep_counts=True)
    store.load(table("incidents", STORED_ROWS[:1]))
    for day in (1, 2, 3, 4, 5, 1):
        feed = [
            make_update_record(day, 1, day, str(day)),
            make_update_record(day + 10, day + 10, 1),
            make_update_record(day + 20, None, 1),
        ]
        store.merge(table("incident_feed", feed), f"day_{day}")
        assert (
            len(store.tables.parts("incidents")) <= 4
            and len(store.tables.parts("quarantine")) <= 3
        )

    superseded = store.tables.superseded_folders()
    store.tables.expire()
    assert store.tables.superseded_folders() == superseded
    settings({"spark.blotter.graceSeconds": 0})
    store.tables.expire()
    assert store.tables.superseded_folders() == [str(previous_run_dir)]
    assert_same_rows(
        store.incidents().select("id", "district"),
        [(1, "5"), *((key, "a") for key in range(11, 16))],
    )
    assert_same_rows(store.quarantine().select("delivery_id"), zip(range(21, 26)))


def test_interrupted_merge_leaves_table_unchanged(
    spark, stored, table, tmp_path, monkeypatch
):
    def raise_interrupt(*_args):
        raise KeyboardInterrupt

    monkeypatch.setattr(Journal, "append", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        stored.merge(
            table("incident_feed", [make_update_record(1, 1, 2, "b")]), "first"
        )
    assert set(
        table_to_rows(
            IncidentStore(spark, str(tmp_path)).incidents().select("district")
        )
    ) == {("a",)}


def test_concurrent_writer_fails_on_commit_conflict(spark, stored, table, tmp_path):
    concurrent_store = IncidentStore(spark, str(tmp_path))
    stored.load(table("incidents", STORED_ROWS[:1]))
    with pytest.raises(FileExistsError):
        concurrent_store.load(table("incidents", STORED_ROWS[:2]))


def test_repeated_backfill_is_noop(spark, table, tmp_path):
    store = IncidentStore(spark, str(tmp_path))
    store.load(
        table(
            "incidents",
            [
                {**STORED_ROWS[0], "location": None},
                STORED_ROWS[1],
                {"id": 3, "latitude": 91, "longitude": 1},
            ],
        )
    )
    store.merge(
        table("incident_feed", [make_update_record(1, LARGE_ID, 1, "b")]), "first"
    )
    store.backfill()
    parts = store.tables.parts("incidents")
    store.backfill()
    assert store.tables.parts("incidents") == parts
    expected = [(1, "a", 1), (2, "a", 5), (3, None, None), (LARGE_ID, "b", 1)]
    assert_same_rows(
        store.incidents().select("id", "district", "location.latitude"), expected
    )


def test_small_table_with_sparse_ids_stays_in_one_part(spark, table, tmp_path):
    store = IncidentStore(spark, str(tmp_path))
    store.load(
        table(
            "incidents",
            ({"id": n << 20, "latitude": 1, "longitude": 1} for n in range(1000)),
        )
    )
    store.merge(
        table(
            "incident_feed", [make_update_record(1, 0, 1), make_update_record(2, 1, 1)]
        ),
        "first",
    )
    store.backfill()
    assert len(store.tables.parts("incidents")) == 1
    change_counts_df = store.incidents().groupBy("last_change").count()
    assert_same_rows(change_counts_df, [("inserted", 1), ("backfilled", 1000)])
