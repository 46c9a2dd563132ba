import numpy as np
import pyarrow as pa
import pytest

from focuslake.operators.relational import build_key_predicate, might_contain_key


@pytest.mark.parametrize("count", [0, 3000])
def test_numpy_predicate_matches_spark_filter(spark, count):
    values = np.random.default_rng(0).integers(-(1 << 63), 1 << 63, 200_000)
    values[:4] = 0, -1, -(1 << 63), (1 << 63) - 1
    df = spark.createDataFrame(
        pa.table({"number": np.arange(len(values)), "key": values})
    )
    keys_df = df.filter(f"number < {count}").select("key")
    mask = build_key_predicate(keys_df)(values)
    assert mask[:count].all() and mask[count:].mean() < 0.01
    expected = sorted(
        row.number for row in df.filter(might_contain_key(keys_df)).collect()
    )
    assert np.flatnonzero(mask).tolist() == expected
