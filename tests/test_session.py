import pytest

from blotter import cli, session
from blotter.session import (
    INITIAL_PARTITION_NUM,
    PYTHON_BATCH_BYTES,
    SHUFFLE_PARTITIONS,
    estimate_partition_count,
    shuffling_in,
    configure_shuffle_partitions,
    small_python_batches,
)
from tests.helpers import physical_plan, write_tree


@pytest.fixture
def unsized(spark, settings, monkeypatch):
    """Return the session with shuffle partition counts unset and a target of 1,000 input bytes per partition."""
    settings({SHUFFLE_PARTITIONS: 1, INITIAL_PARTITION_NUM: 1})
    for conf_key in (SHUFFLE_PARTITIONS, INITIAL_PARTITION_NUM):
        spark.conf.unset(conf_key)
    monkeypatch.setattr(session, "_INPUT_BYTES_PER_PARTITION", 1000)
    return spark


def get_shuffle_plan(spark):
    return physical_plan(spark.range(9).selectExpr("id % 2 AS key").distinct())


def test_partition_count_scales_with_input_size_and_cores_up_to_limit():
    assert [
        estimate_partition_count(n_bytes, 1000) for n_bytes in (0, 2**40, 10**14)
    ] == [4000, 32_768, 131_072]


@pytest.mark.parametrize(("n_bytes", "n_partitions"), [(10, 200), (700_000, 700)])
def test_shuffle_partitions_increase_only_for_large_input(
    unsized, tmp_path, n_bytes, n_partitions
):
    folder = write_tree(tmp_path, {"part": bytes(n_bytes)})
    assert f", {n_partitions})" in get_shuffle_plan(
        configure_shuffle_partitions(unsized, folder, f"{folder}/*.absent")
    )


@pytest.mark.parametrize("setting", [SHUFFLE_PARTITIONS, INITIAL_PARTITION_NUM])
def test_user_configured_partition_count_is_preserved(unsized, data_dir, setting):
    unsized.conf.set(setting, 37)
    assert ", 37)" in get_shuffle_plan(configure_shuffle_partitions(unsized, data_dir))


def test_cli_configures_shuffle_partitions(unsized, data_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: unsized)
    cli.main(["sql", "SELECT 1", "--tables", data_dir])
    assert int(unsized.conf.get(INITIAL_PARTITION_NUM)) > 1000


@pytest.mark.parametrize(
    ("setting", "wanted", "n_partitions"),
    [
        (SHUFFLE_PARTITIONS, 50, 50),
        (SHUFFLE_PARTITIONS, 5, 37),
        (INITIAL_PARTITION_NUM, 50, 37),
    ],
)
def test_partition_count_override_is_reverted_on_context_exit(
    unsized, setting, wanted, n_partitions
):
    unsized.conf.set(setting, 37)
    with pytest.raises(InterruptedError), shuffling_in(unsized, wanted):
        assert f", {n_partitions})" in get_shuffle_plan(unsized)
        raise InterruptedError
    assert ", 37)" in get_shuffle_plan(unsized)


def test_python_batch_size_override_is_reverted_on_context_exit(spark):
    with pytest.raises(InterruptedError), small_python_batches(spark, 1000):
        assert spark.conf.get(PYTHON_BATCH_BYTES) == "1000"
        raise InterruptedError
    assert spark.conf.get(PYTHON_BATCH_BYTES, None) is None


def test_user_configured_batch_size_is_preserved(spark, settings):
    settings({PYTHON_BATCH_BYTES: "9m"})
    with small_python_batches(spark):
        assert spark.conf.get(PYTHON_BATCH_BYTES) == "9m"
    assert spark.conf.get(PYTHON_BATCH_BYTES) == "9m"
