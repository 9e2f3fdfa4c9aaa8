import numpy as np
import pandas as pd
import pytest
from gleaner.operators.checks import TrainingTableError, enforce, training_table_checks
from gleaner.plans import labeling, preparation, profiling, training
from tests import brute


def test_profile_json_keeps_value_types(spark, small_dir):
    rows = profiling.profile_json(spark, small_dir).collect()
    kinds = {r.column_name: r.value_type for r in rows}
    assert kinds == {"channel": "string", "flagged": "boolean", "item_count": "integer"}
    obs = pd.read_parquet(f"{small_dir}/observations.parquet")
    texts = {
        "channel": obs["channel"].dropna().astype(str),
        "flagged": obs["flagged"].dropna().map(lambda b: "true" if b else "false"),
        "item_count": obs["item_count"].dropna().astype("int64").astype(str),
    }
    for col, values in texts.items():
        counts = values.value_counts()
        top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
        got = sorted((r.rank, r.value, r.n) for r in rows if r.column_name == col)
        assert [(v, n) for _, v, n in got] == top


def test_load_files_truncate_then_append(spark, small_dir):
    rows = training.load_files_into_table(spark, small_dir).collect()
    assert {r.copies for r in rows} == {2}
    assert len(rows) == len(pd.read_parquet(f"{small_dir}/points.parquet"))


def test_labelled_table_csv_and_output_layout(spark, small_dir):
    table = training.write_labeled_table(spark, small_dir)
    assert table.columns[-3:] == ["alpha", "is_pseudolabel", "label"]
    assert dict(table.dtypes)["label"] == "boolean"
    csv_rows = training.write_labeled_csv(spark, small_dir)
    assert csv_rows.count() == table.count()
    assert {r.label for r in csv_rows.select("label").distinct().collect()} <= {0, 1}
    fmt = training.format_output(spark, small_dir).collect()
    assert all(r.label_text == str(r.label_int) and r.label_bool == (r.label_int == 1) for r in fmt)


def test_training_checks():
    assert enforce(training_table_checks(2000, 1, 1, 5)) == []
    assert enforce(training_table_checks(500, 1, 1, 5)) == ["size"]
    for rows, pos, neg in ((0, 0, 0), (4, 1, 1), (100, 0, 0)):
        with pytest.raises(TrainingTableError):
            enforce(training_table_checks(rows, pos, neg, 5))
    with pytest.raises(TrainingTableError):
        enforce(training_table_checks(100, 1, 1, 5, batch_size=101))


def test_check_label_column(spark, small_dir):
    got = {(r.table_name, r.check): r.passed for r in preparation.check_label_column(spark, small_dir).collect()}
    assert got[("points", "exists")] and got[("points", "numeric_type")] and got[("points", "distinct_2_or_3")]
    assert got[("holdout", "exists")] and not got[("holdout", "numeric_type")]


def test_external_test_requires_both_classes(spark):
    one_class = spark.createDataFrame(
        [(1, *[0.5] * 10, "+ve"), (2, *[0.4] * 10, "none")],
        "holdout_id long, " + ", ".join(f"f{i:02d} double" for i in range(1, 11)) + ", outcome string",
    )
    with pytest.raises(ValueError):
        preparation.external_test_rows(one_class)


def test_pnu_and_pu_splits_partition_the_rows(spark, small_dir):
    pnu = preparation.split_pnu(spark, small_dir).toPandas()
    labelled = pnu[pnu.label.isin([0, 1])]
    assert pnu.is_test.sum() == (len(labelled) * 2) // 10
    assert not pnu[pnu.label == -1].is_test.any()
    pu = preparation.split_pu(spark, small_dir).toPandas()
    assert pu[pu.label == 0].is_test.all()
    assert not pu[pu.label == -1].is_test.any()
    assert pu[pu.label == 1].is_test.sum() == (3 * (pu.label == 1).sum()) // 10


def test_label_observations_matches_brute_force(spark, small_dir):
    obs = pd.read_parquet(f"{small_dir}/observations.parquet")
    cols = ["amount", "latency_ms", "balance_delta", "item_count", "retry_count"]
    x = obs[cols].astype(float).to_numpy()
    x = np.where(np.isnan(x), 0.0, x)
    labels = np.array([1 if v == "anomalous" else 0 if v == "normal" else -1 for v in obs["label"]])
    emitted = brute.label_table(x, labels, obs["obs_id"].to_numpy())
    expected = pd.DataFrame(emitted, columns=["obs_id", "label", "alpha", "is_pseudolabel"]).value_counts().reset_index()
    expected = sorted(tuple(r) for r in expected.itertuples(index=False))
    got = sorted(tuple(r) for r in labeling.label_observations_job(spark, small_dir).collect())
    assert got == expected


def _split_labelling(x, labels, ids, fit_on_all):
    """Brute force of a PNU run's training rows: the test rows are the
    floor(0.2 (P+N)) labelled rows with the smallest (h('split', id), id);
    the ensemble is fitted on the training rows or on every row; cut-offs
    and votes use the training rows; thresholds the whole table's counts."""
    labelled = np.flatnonzero(np.isin(labels, [0, 1]))
    k = len(labelled) // 5
    order = sorted(labelled, key=lambda i: (brute.h("split", ids[i]), ids[i]))
    is_test = np.zeros(len(ids), dtype=bool)
    is_test[order[:k]] = True
    train = ~is_test
    p_count, n_count = int((labels == 1).sum()), int((labels == 0).sum())
    p = 100.0 * p_count / (p_count + n_count)
    fit = np.ones(len(ids), dtype=bool) if fit_on_all else train
    members = brute.fit_members(x[fit], labels[fit], ids[fit])
    unl = train & (labels == -1)
    scores = np.stack([brute.gaussian_logpdf(x[unl], m, c) for m, c in members], axis=1)
    return sorted(brute.vote_rows(ids[train], labels[train], scores, p, 100 - p))


def test_fit_before_split_fits_on_every_row(spark, small_dir):
    pdf = pd.read_parquet(f"{small_dir}/points.parquet")
    feats = [f"f{i:02d}" for i in range(1, 11)]
    x = np.nan_to_num(pdf[feats].astype(float).to_numpy(), nan=0.0)
    labels = brute.normal_label(pdf["label"].tolist())
    ids = pdf["point_id"].to_numpy()
    rows = labeling.point_rows(spark.read.parquet(f"{small_dir}/points.parquet"))
    for fit_on_all in (False, True):
        run = training.train_and_evaluate(
            spark, rows, f"fit_order_{int(fit_on_all)}", "PNU", 0.2, num_trees=5, fit_before_split=fit_on_all
        )
        got = sorted(
            (r.point_id, int(r.label), r.alpha, r.is_pseudolabel)
            for r in run.labelled.select("point_id", "label", "alpha", "is_pseudolabel").collect()
        )
        assert got == _split_labelling(x, labels, ids, fit_on_all)
