"""Task count scales with table size while task size stays bounded, even with Spark's defaults."""

import re

import pytest

from pacemill.cli import discover_queries
from pacemill.sources.files import Folder
from pacemill.sources.inputs import Inputs
from tests.comparing import get_physical_plan

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@pytest.fixture
def plain(spark):
    session = spark.newSession()
    for key in (
        MAX_PARTITION_BYTES_KEY,
        ADVISORY_PARTITION_SIZE_KEY,
        LISTING_PARALLELISM_KEY,
    ):
        session.conf.unset(key)
    return session


@pytest.mark.parametrize(
    "name", ["audit_unique", "cross_platform_steps", "steps_trend"]
)
def test_shuffle_partitions_scale_with_table_size(plain, given, monkeypatch, name):
    input_dir = given().folder
    for size_gib in (1, 6):
        monkeypatch.setattr(Folder, "size", lambda *_, size=size_gib << 30: size)
        plan = get_physical_plan(discover_queries()[name](plain, input_dir))
        partition_counts = re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ", plan)
        assert set(partition_counts) == {str(128 * size_gib)}
    assert (
        plain.conf.get(MAX_PARTITION_BYTES_KEY)
        == plain.conf.get(ADVISORY_PARTITION_SIZE_KEY)
        == str(16 << 20)
    )


def test_partition_discovery_parallelism_is_capped(plain, given):
    assert Inputs(plain, given().folder)["raw_steps"].isEmpty()
    assert plain.conf.get(LISTING_PARALLELISM_KEY) == "16"


def test_stricter_settings_are_preserved(plain, given):
    plain.conf.set(MAX_PARTITION_BYTES_KEY, "1m")
    plain.conf.set("spark.sql.shuffle.partitions", "300")
    steps_df = Inputs(plain, given().folder)["raw_steps"]
    assert plain.conf.get(
        MAX_PARTITION_BYTES_KEY
    ) == "1m" and ", 300), " in get_physical_plan(steps_df.distinct())


def test_size_handles_directories_files_and_missing_paths(spark, tmp_path):
    (tmp_path / "table").mkdir()
    for name, size in (("table/a", 3), ("table/b", 4), ("single", 5)):
        (tmp_path / name).write_bytes(bytes(size))
    folder = Folder(spark, str(tmp_path))
    assert [folder.size(name) for name in ("table", "single", "absent")] == [7, 5, 0]
