"""Test that reducing arrays by band matches reducing the full arrays."""

import numpy as np
import pytest

from bateia.llm.bands import reduce_by_band, fill_from_bands


@pytest.mark.parametrize("shape", [(5,), (300, 7)])
def test_mean_skips_partitions_without_an_array(spark, shape):
    arrays = np.random.default_rng(0).standard_normal((3, *shape))

    def get_partition_array(batches):
        (partition_id,) = (key for batch in batches for key in batch["id"].to_pylist())
        return arrays[partition_id] if partition_id < len(arrays) else None

    mean = np.zeros(shape)
    fill_from_bands(
        mean,
        reduce_by_band(
            spark.range(4, numPartitions=4), get_partition_array, np.mean, "f8"
        ).collect(),
    )
    assert np.allclose(mean, arrays.mean(axis=0))
