import pytest

from blotter.operators.curation import curate, rejects
from blotter.operators.repair import geocode_raw
from blotter.sources.catalog import Database
from blotter.sources.tables import read_table
from tests.helpers import count_shuffled_rows

COLUMNS = ("src_order", "id", "district", "latitude", "longitude", "date")
RAW_ROWS = [
    dict(zip(COLUMNS, row))
    for row in [
        (1, 1, " 008 ", "41.8781136", "-87.6297982"),
        (2, 1, "009", "41.0", "-87.0"),
        (3, 2, "001", None, None),
        (4, 2, "nan", "90", "-180"),
        (5, 3, "001", "90.0000001", "0"),
        (6, 4, "001", "bad", "0"),
        (7, None, "001", "0", "0"),
        (8, 5, "001", "0", "0", "soon"),
        (9, 6, "ELEVEN LONG", "0", "0"),
        (10, 7, "8", "-0.0000001", "1e-6"),
    ]
]


def test_rejects_and_geocoding_shuffle_few_raw_rows(spark, data_dir, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    raw_df = read_table(spark, data_dir, "incident_rows")
    rejected_df = rejects(raw_df, curate(raw_df))
    assert 0 < count_shuffled_rows(rejected_df, "description") < raw_df.count() / 8
    assert rejected_df.count() + curate(raw_df).count() == raw_df.count()
    geocoded_df = geocode_raw(raw_df, read_table(spark, data_dir, "block_points"))
    assert 0 < count_shuffled_rows(geocoded_df, "description") < raw_df.count() / 8


def test_managed_table_with_different_schema_is_not_dropped(spark):
    database = Database.scratch(spark)
    spark.range(3).write.saveAsTable(f"{database.name}.theirs")
    with pytest.raises(ValueError, match="would delete its files"):
        database.replace_table("theirs", spark.sql("SELECT 'text' AS other"))
    assert database.table("theirs").count() == 3
