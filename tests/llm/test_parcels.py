import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newsvet.llm.parcels import (
    colocate_hashes,
    split_by_range,
    delta_encode,
    pack,
    range_of,
    shard_of,
    unpack,
)
from newsvet.llm.ragged import argsort_hashes
from tests.support import make_df

NUMBERS = st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300))


@given(st.lists(NUMBERS, max_size=4))
def test_pack_round_trips_delta_encoded_arrays(arrays):
    payload = pack(*(delta_encode(np.array(array, np.int64)) for array in arrays))
    assert [deltas.cumsum().tolist() for deltas in unpack(payload)] == arrays


def test_spark_and_numpy_agree_on_shards(spark):
    keys = [0, 1, 2**31 - 1, 2**47 + 5, 2**63 - 1]
    shards = (
        make_df(spark, "key bigint", [(key,) for key in keys])
        .select(shard_of(F.col("key"), 211))
        .collect()
    )
    assert [row[0] for row in shards] == shard_of(np.array(keys), 211).tolist()


@given(NUMBERS)
def test_argsort_hashes_is_stable_when_only_lowest_bits_differ(numbers):
    hashes = np.array(
        [*numbers, *(number ^ 1 for number in numbers), *numbers], np.int64
    )
    assert argsort_hashes(hashes).tolist() == np.argsort(hashes, kind="stable").tolist()


def test_spark_and_numpy_agree_on_ranges(spark):
    keys = [-(2**63), -1, 0, 2**62, 2**63 - 1]
    ranges = (
        make_df(spark, "key bigint", [(key,) for key in keys])
        .select(range_of(F.col("key"), 211))
        .collect()
    )
    assert (
        [row[0] for row in ranges]
        == range_of(np.array(keys), 211).tolist()
        == [0, 105, 105, 158, 210]
    )


def test_splits_and_colocates_hashes_at_range_boundaries():
    boundaries = np.arange(-(2**19), 2**19) << 44
    hashes = np.sort(np.concatenate([boundaries, boundaries - 1]))
    for n_ranges in (1, 8, 211):
        range_ids = np.concatenate(
            [
                np.full(len(hashes[span]), range_id)
                for range_id, span in split_by_range(hashes, n_ranges)
            ]
        )
        assert np.array_equal(range_ids, range_of(hashes, n_ranges))
        assert np.array_equal(
            range_ids, range_of(colocate_hashes(hashes[::-1], hashes), n_ranges)
        )
