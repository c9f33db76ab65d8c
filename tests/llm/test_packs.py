import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm.packs import (
    group_by_shard,
    pack_array,
    pack_parts,
    packed,
    unpack_columns,
)


@pytest.mark.parametrize(
    "shards", [[], [0], [2, 0, 2, 2, 2, 2, 1], [1 << 40, 256, 0, 70_000, 256]]
)
def test_sharding_preserves_value_order_and_limits_pack_size(shards):
    shards = np.array(shards, np.int64)
    values = np.arange(len(shards)) / 4 - 1
    packs = pa.record_batch(packed(shards, [values], size=3), names=["value", "shard"])
    assert all(
        0 < len(pack) <= 3 * values.itemsize for pack in packs["value"].to_pylist()
    )
    values_by_shard = {
        shard: [
            value
            for batch in batches
            for value in unpack_columns(batch, "value", dtype=np.float64)[0]
        ]
        for shard, batches in group_by_shard([packs])
    }
    assert values_by_shard == {
        shard: values[shards == shard].tolist() for shard in shards
    }


@pytest.mark.parametrize(
    ("first", "end", "bounds", "values"),
    [
        (0, 4, [0, 2, 2, 5, 6], [0, 1, 2, 3, 4, 5]),
        (1, 3, [0, 0, 3], [2, 3, 4]),
        (1, 2, [0, 0], []),
    ],
)
def test_pack_parts_returns_offsets_and_values_of_slice(first, end, bounds, values):
    packs = pack_array(np.array([0, 2, 2, 5, 6]), np.arange(6))
    assert [part.tolist() for part in pack_parts(packs[first:end])] == [bounds, values]
