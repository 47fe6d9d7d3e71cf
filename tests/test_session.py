"""Tests for cloning a Spark session."""

from skillatlas.session import build_session, clone_session

FOLDER = "spark.checkpoint.dir"
SPLIT = "spark.sql.files.maxPartitionBytes"


def test_clones_session_reused_with_different_config(spark, tmp_path):
    checkpoint_dir = spark.conf.get(FOLDER)
    max_partition_bytes = spark.conf.get(SPLIT)
    try:
        clone = clone_session(
            build_session(settings={FOLDER: str(tmp_path)}), {SPLIT: "1234"}
        )
    finally:
        build_session(settings={FOLDER: checkpoint_dir})
    assert (clone.conf.get(SPLIT), spark.conf.get(SPLIT)) == (
        "1234",
        max_partition_bytes,
    )
