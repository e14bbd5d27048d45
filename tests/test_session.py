"""Session sizing for large inputs."""

from loglens.session import MIN_SHUFFLE_PARTITIONS, PARTITION_BYTES, shuffle_partitions_for


def test_shuffle_partitions_grow_with_the_input():
    assert shuffle_partitions_for(0) == MIN_SHUFFLE_PARTITIONS
    assert shuffle_partitions_for(PARTITION_BYTES * 1000 + 1) == 1001
    hundred_tb = 100 * (1 << 40)
    assert shuffle_partitions_for(hundred_tb) == hundred_tb // PARTITION_BYTES == 409_600
