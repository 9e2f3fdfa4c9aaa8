"""Every query that SQL can state is compared with its DuckDB reference SQL."""

import pytest

from gleaner.plans import models, preparation, profiling, training
from tests.oracle import duck, rows_of

CASES = [
    (profiling, ["count_rows", "label_counts", "raw_label_counts", "label_thresholds", "numeric_profile",
                 "quantile_profile", "log_profile", "distinct_counts", "top_k_vocabulary", "column_mode",
                 "normalization_stats", "drop_uninformative_columns"]),
    (preparation, ["filter_where", "filter_labels", "filter_split_column", "normalize_labels", "coerce_types",
                   "fill_nulls", "null_mask", "format_timestamps", "min_max_scale", "scan_query",
                   "external_test_set", "limit_rows", "assign_batches", "shuffle_rows", "split_pnu", "split_pu",
                   "split_random", "mask_labels", "check_training_table", "scan_table", "parse_timestamps",
                   "binary_encode", "one_hot_fit", "one_hot_encode"]),
    (training, ["export_files", "write_typed_table", "load_files_into_table"]),
    (models, ["shard_pooled", "shard_shared_negatives", "fit_gaussian_ensemble"]),
]
PAIRS = [(mod, name) for mod, names in CASES for name in names]


@pytest.mark.parametrize("mod,name", PAIRS, ids=[n for _, n in PAIRS])
def test_query_matches_reference_sql(spark, sf_dir, mod, name):
    df = getattr(mod, name)(spark, sf_dir)
    got = df.collect()
    cols, expected = duck(sf_dir, getattr(mod, f"{name.upper()}_SQL"))
    assert df.columns == cols
    assert rows_of(got) == rows_of(expected)


@pytest.mark.parametrize("mod,name", [(profiling, "count_rows"), (preparation, "split_pnu"), (preparation, "fill_nulls"), (profiling, "distinct_counts")])
def test_odd_tables(spark, odd_dir, mod, name):
    got = getattr(mod, name)(spark, odd_dir).collect()
    _, expected = duck(odd_dir, getattr(mod, f"{name.upper()}_SQL"))
    assert rows_of(got) == rows_of(expected)
