"""Training runs: split, pseudo-label, train a weighted forest, evaluate, save.

Every run writes its artefacts below the session's shared folder: the
pseudo-labelled training rows, the saved classifier, the test predictions
and the metrics. Metrics are computed from the predictions of the model as
loaded back from storage, so they are the saved model's own numbers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from gleaner.functions.features import feature_value
from gleaner.functions.hashing import row_hash
from gleaner.functions.labels import NEGATIVE, POSITIVE
from gleaner.operators import classifier, metrics
from gleaner.operators.counts import label_counts, thresholds_from_counts
from gleaner.operators.em import fit_mixture_ensemble
from gleaner.operators.mixture import GaussianEnsemble
from gleaner.operators.pseudolabel import MAJORITY, UNANIMOUS
from gleaner.operators.pseudolabel import labeling_summary as summarize_labels
from gleaner.operators.pseudolabel import votes, with_scores
from gleaner.operators.sampling import flag_smallest, ordered_positions
from gleaner.plans.labeling import (
    OBSERVATION_FEATURES,
    POINT_FEATURES,
    label_points,
    label_rows,
    observation_rows,
    point_rows,
)
from gleaner.plans.preparation import external_test_rows
from gleaner.session import run_dir, save_table
from gleaner.sources import sinks


@dataclass
class TrainRun:
    metrics: DataFrame
    model_path: str
    labelled: DataFrame
    predictions: DataFrame


def _exact(f: float) -> Fraction:
    return Fraction(repr(float(f)))


def train_and_evaluate(
    spark: SparkSession,
    rows: DataFrame,
    name: str,
    setting: str = "PNU",
    holdout_fraction: float = 0.2,
    test_rows: DataFrame | None = None,
    num_trees: int = classifier.NUM_TREES,
    fit_before_split: bool = False,
    id_col: str = "point_id",
    features: Sequence[str] = tuple(POINT_FEATURES),
    n_components: int = 1,
    covariance_type: str = "full",
    voting: str = UNANIMOUS,
    alpha: float = 1.0,
    alpha_negative: float | None = None,
) -> TrainRun:
    """Split (unless ``test_rows`` is given), pseudo-label the training rows,
    train, save, reload, predict the test rows and compute the metrics.

    ``rows`` holds ``id_col``, ``label`` (1 / 0 / -1; see ``label_from_spellings``
    for other spellings) and ``features`` as filled doubles. Members have
    ``n_components`` Gaussians each; ``voting`` and the weights are those of
    ``label_rows``. Thresholds come from the whole table's class counts. The
    ensemble is fitted on the training rows only, so no held-out row shapes
    the pseudo-labels; ``fit_before_split=True`` fits it on every row of
    ``rows`` instead (the original method's order, in which held-out normal
    rows reach the ensemble even in the PU setting), while cut-offs and
    votes still use the training rows.
    """
    folder = run_dir(spark, name)
    c = label_counts(rows).first()
    positive, negative = c["positive"], c["negative"]
    low, high = thresholds_from_counts(positive, negative)
    if test_rows is None:
        if setting == "PNU":
            k = math.floor(_exact(holdout_fraction) * (positive + negative))
            split = flag_smallest(rows, "split", id_col, k, among=F.col("label").isin(POSITIVE, NEGATIVE), flag="is_test")
        elif setting == "PU":
            k = math.floor(_exact(holdout_fraction) * positive)
            split = flag_smallest(rows, "split", id_col, k, among=F.col("label") == POSITIVE, flag="is_test")
            split = split.withColumn("is_test", F.col("is_test") | (F.col("label") == NEGATIVE))
        else:
            raise ValueError("setting must be 'PU' or 'PNU'")
        train = split.where(~F.col("is_test")).drop("is_test")
        test = split.where(F.col("is_test")).drop("is_test")
    else:
        train, test = rows, test_rows
    features = list(features)
    fit_rows = rows if fit_before_split else None
    ensemble = None
    if n_components > 1:
        source = train if fit_rows is None else fit_rows
        ensemble, _ = fit_mixture_ensemble(
            source, features, "label", id_col, n_components=n_components, covariance_type=covariance_type
        )
    run = label_rows(
        train,
        hash_id=F.col(id_col),
        keep_cols=[id_col, *features],
        features=features,
        low_pct=low,
        high_pct=high,
        voting=voting,
        alpha=alpha,
        alpha_negative=alpha_negative,
        fit_rows=fit_rows,
        ensemble=ensemble,
    )
    labelled = sinks.write_labeled_table(
        run.labelled, f"{name}_training_rows", f"{folder}/training_rows", features, keep=[id_col]
    )
    run.release()
    return fit_and_test(spark, labelled, test, features, name, folder, num_trees)


def fit_and_test(
    spark: SparkSession,
    labelled: DataFrame,
    test: DataFrame,
    features: Sequence[str],
    name: str,
    folder: str,
    num_trees: int = classifier.NUM_TREES,
    estimator: Estimator | None = None,
) -> TrainRun:
    """Train the forest, or another ``estimator``, on ``labelled`` (weights in ``alpha``), save it, load it
    back, and write its predictions and metrics for ``test``, whose first
    column is its id."""
    train_data = labelled.withColumn("label", F.col("label").cast("int"))
    if estimator is None:
        model = classifier.train_forest(train_data, features, num_trees=num_trees)
    else:
        model = classifier.train(classifier.classifier_pipeline(estimator, features), train_data)
    model_path = classifier.save_model(model, f"{folder}/classifier")
    saved = classifier.load_model(model_path)
    id_col = test.columns[0]
    preds = classifier.predict_proba(saved, test.select(id_col, "label", *features))
    preds = save_table(preds.select(id_col, "label", "prob"), f"{name}_predictions", f"{folder}/predictions")
    rows_out = metrics.metrics_rows(preds, "label", "prob")
    table = save_table(
        spark.createDataFrame(rows_out, metrics.METRICS_SCHEMA), f"{name}_metrics", f"{folder}/metrics"
    )
    return TrainRun(table, model_path, labelled, preds)


def _point_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return point_rows(spark.read.parquet(f"{data_dir}/points.parquet"))


def train_evaluate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """PNU run: 20% of the labelled points held out, the rest pseudo-labelled,
    a 300-tree weighted forest trained; AUC, precision and recall on the test set."""
    return train_and_evaluate(spark, _point_rows(spark, data_dir), "train_evaluate", "PNU", 0.2).metrics


def train_evaluate_fit_before_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """PNU run in the original method's order: the ensemble is fitted on
    every point, the later test rows included, and only then are 20% of the
    labelled points held out; cut-offs, votes and the forest use the
    training rows. Compared with ``train_evaluate_job`` it shows how much
    the held-out rows leaking into the ensemble moves the metrics."""
    rows = _point_rows(spark, data_dir)
    return train_and_evaluate(spark, rows, "train_evaluate_fit_first", "PNU", 0.2, fit_before_split=True).metrics


def pu_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """PU run: all normal points and 30% of the anomalous ones form the test
    set; the ensemble sees only unlabelled training rows."""
    return train_and_evaluate(spark, _point_rows(spark, data_dir), "pu_train", "PU", 0.3).metrics


def evaluate_on_external_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on every point and evaluate on the separately labelled holdout."""
    holdout = external_test_rows(spark.read.parquet(f"{data_dir}/holdout.parquet"))
    run = train_and_evaluate(
        spark, _point_rows(spark, data_dir), "external_test", test_rows=holdout
    )
    return run.metrics


def train_observations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the raw observations as a user would on any table: own label
    spellings and numeric columns, two-component members, majority votes and
    half weight for pseudo-normal rows. Re-delivered copies count once.
    Returns the saved classifier's probability for each held-out row."""
    observations = spark.read.parquet(f"{data_dir}/observations.parquet")
    rows = observation_rows(observations).drop("account_id").distinct()
    run = train_and_evaluate(
        spark, rows, "train_observations", id_col="obs_id", features=OBSERVATION_FEATURES,
        n_components=2, voting=MAJORITY, alpha=1.0, alpha_negative=0.5,
    )
    return run.predictions.select("obs_id", F.col("label").cast("int").alias("label"), "prob")


def pseudo_label_gain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What pseudo-labels add: the same forest trained on the labelled points
    alone and on all rows of the labelling run, both tested on the separately
    labelled source (an error if it lacks a class)."""
    test = external_test_rows(spark.read.parquet(f"{data_dir}/holdout.parquet"))
    rows = _point_rows(spark, data_dir)
    known = rows.where(F.col("label").isin(POSITIVE, NEGATIVE)).withColumn("alpha", F.lit(1.0))
    runs = {
        "labelled_only": fit_and_test(
            spark, known, test, POINT_FEATURES, "labelled_only", run_dir(spark, "labelled_only")
        ),
        "with_pseudo_labels": train_and_evaluate(spark, rows, "with_pseudo_labels", test_rows=test),
    }
    out = []
    for name, run in runs.items():
        total, positive = run.labelled.agg(F.count(F.lit(1)), F.count_if(F.col("label").cast("int") == POSITIVE)).first()
        auc = run.metrics.where("metric = 'auc'").first()["value"]
        out.append((name, total, positive, auc))
    return spark.createDataFrame(out, "run string, training_rows bigint, training_positives bigint, auc double")


def train_in_row_batches(
    spark: SparkSession,
    rows: DataFrame,
    name: str,
    batch_rows: int,
    id_col: str = "point_id",
    features: Sequence[str] = tuple(POINT_FEATURES),
    holdout_fraction: float = 0.2,
) -> tuple[DataFrame, TrainRun]:
    """Label a table in batches of ``batch_rows`` rows by id, each with cut-offs of its own,
    and train one classifier on all of them.

    ``rows`` are as in ``train_and_evaluate``. Test rows are an exact share of each batch's
    labelled rows; one ensemble is fitted on all others. Returns the labelled training rows
    with their batch_id, all rows' batches with ``is_test``, and the run.
    """
    folder, features = run_dir(spark, name), list(features)
    known = F.col("label").isin(POSITIVE, NEGATIVE)
    placed = ordered_positions(rows, [id_col]).withColumn("batch_id", F.expr(f"(position - 1) div {batch_rows}"))
    # A window sees the labelled rows of one batch.
    order = Window.partitionBy("batch_id", known).orderBy(row_hash("split", F.col(id_col)), id_col)
    share = _exact(holdout_fraction)
    tested = F.floor(F.count(F.lit(1)).over(Window.partitionBy("batch_id", known)) * share.numerator / share.denominator)
    placed = placed.withColumn("is_test", known & (F.row_number().over(order) <= tested)).drop("position")
    placed = save_table(placed, f"{name}_split", f"{folder}/split")
    counts = label_counts(placed).first()
    low, high = thresholds_from_counts(counts["positive"], counts["negative"])
    run = label_rows(
        placed.where("NOT is_test"), hash_id=F.col(id_col), keep_cols=[id_col, *features], features=features,
        low_pct=low, high_pct=high, group_cols=["batch_id"],
    )
    path = f"{folder}/training_rows"
    run.labelled.write.partitionBy("batch_id").parquet(path)
    run.release()
    labelled = spark.read.schema(run.labelled.schema).parquet(path)
    trained = fit_and_test(spark, labelled, placed.where("is_test").select(id_col, "label", *features), features, name, folder)
    return placed, trained


def train_in_row_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The points labelled in batches of 1,000 and one forest trained on all of them: per
    batch its test and training rows and pseudo-labels, with the AUC over all test rows."""
    placed, run = train_in_row_batches(spark, _point_rows(spark, data_dir), "row_batches", 1000)
    tests = placed.groupBy("batch_id").agg(F.count_if("is_test").alias("test_rows"))
    pseudo = F.col("is_pseudolabel") == 1
    labelled = run.labelled.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("training_rows"),
        F.count_if(pseudo & (F.col("label") == POSITIVE)).alias("pseudo_positives"),
        F.count_if(pseudo & (F.col("label") == NEGATIVE)).alias("pseudo_negatives"),
    )
    classes = run.predictions.select("label").distinct().count()
    auc = run.metrics.where("metric = 'auc'").first()["value"] if classes == 2 else None
    return tests.join(labelled, "batch_id", "left").na.fill(0).withColumn("auc", F.lit(auc).cast("double"))


def choose_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and boosted trees on the rows of the label-only run, test both
    on the separately labelled source (an error if it lacks a class), and keep a copy of
    the one with the higher AUC."""
    test = external_test_rows(spark.read.parquet(f"{data_dir}/holdout.parquet"))
    test = test.select("holdout_id", "label", *[feature_value(f).alias(f) for f in POINT_FEATURES])
    features = _point_rows(spark, data_dir).select("point_id", *POINT_FEATURES)
    folder = run_dir(spark, "choose_classifier")
    labelled = label_points(spark, data_dir, "choose_classifier").join(features, "point_id")
    labelled = save_table(labelled, "choose_classifier_rows", f"{folder}/rows")
    runs = {
        name: fit_and_test(spark, labelled, test, POINT_FEATURES, f"choose_{name}", f"{folder}/{name}", estimator=estimator)
        for name, estimator in (("random_forest", None), ("boosted_trees", classifier.boosted_trees()))
    }
    auc = {name: run.metrics.where("metric = 'auc'").first()["value"] for name, run in runs.items()}
    best = max(auc, key=auc.get)
    classifier.save_model(classifier.load_model(runs[best].model_path), f"{folder}/chosen")
    rows = labelled.count()
    return spark.createDataFrame(
        [(name, rows, value, name == best) for name, value in auc.items()],
        "classifier string, training_rows long, auc double, chosen boolean",
    )


def score_saved_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of label 1 for every point from the classifier that the
    PNU training run saved, loaded back from storage."""
    run = train_and_evaluate(spark, _point_rows(spark, data_dir), "scored_classifier", "PNU", 0.2)
    model = classifier.load_model(run.model_path)
    return classifier.predict_proba(model, _point_rows(spark, data_dir)).select("point_id", "prob")


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forest on the label-only run's output (features joined back
    by point id) and return each training row's probability of label 1."""
    labelled = label_points(spark, data_dir, "classifier_input")
    feats = _point_rows(spark, data_dir).select("point_id", *POINT_FEATURES)
    train = labelled.join(feats, "point_id")
    model = classifier.train_forest(train, POINT_FEATURES)
    folder = run_dir(spark, "train_classifier")
    classifier.save_model(model, f"{folder}/classifier")
    return classifier.predict_proba(model, train).select("point_id", "label", "prob")


# ------------------------------------------------------------------ metric queries
def _holdout_member_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout test rows scored by the fraction of 'single_full' members under
    which the row's log-density is strictly below that member's 5th
    percentile over these rows."""
    holdout = external_test_rows(spark.read.parquet(f"{data_dir}/holdout.parquet"))
    ens = GaussianEnsemble.from_frame(spark.read.parquet(f"{data_dir}/mixture_params.parquet"), "single_full")
    scored = with_scores(holdout, ens, ens.feature_names)
    voted = votes(scored, ens.k, 5.0, 5.0)
    return voted.select("holdout_id", "label", (F.col("low_votes") / F.lit(float(ens.k))).alias("score"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _holdout_member_score(spark, data_dir)
    return spark.createDataFrame([(metrics.roc_auc(scored, "label", "score"),)], "auc double")


def precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.precision_recall(_holdout_member_score(spark, data_dir), "label", "score")


# ------------------------------------------------------------------ outputs of the label-only run
def _labelled_with_features(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    labelled = label_points(spark, data_dir, name)
    pts = spark.read.parquet(f"{data_dir}/points.parquet").select("point_id", *POINT_FEATURES, "batch_no")
    return labelled.join(pts, "point_id")


def format_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows laid out as features, alpha, is_pseudolabel and the label
    three ways (int, text, boolean)."""
    rows = _labelled_with_features(spark, data_dir, "format_output")
    cols = sinks.output_columns(POINT_FEATURES, label_as="int")[:-1]
    return rows.select(
        "point_id",
        *cols,
        F.col("label").cast("int").alias("label_int"),
        F.col("label").cast("int").cast("string").alias("label_text"),
        (F.col("label") == 1).alias("label_bool"),
    )


def write_labeled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a table with the labelled rows (boolean label) and read it back."""
    rows = _labelled_with_features(spark, data_dir, "write_labeled_table")
    folder = run_dir(spark, "labelled_table")
    return sinks.write_labeled_table(rows, "labelled_points", f"{folder}/table", POINT_FEATURES, keep=["point_id"])


def write_labeled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headed CSV files per day of arrival, read back."""
    rows = _labelled_with_features(spark, data_dir, "write_labeled_csv")
    rows = rows.withColumn("batch_id", (F.col("batch_no") / 24).cast("int"))
    folder = run_dir(spark, "labelled_csv")
    sinks.write_labeled_csv(rows, f"{folder}/csv", POINT_FEATURES)
    back = sinks.read_labeled_csv(spark, f"{folder}/csv", POINT_FEATURES)
    return back.select("batch_id", *POINT_FEATURES, "alpha", "is_pseudolabel", "label")


def export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point's features and boolean label as snappy Parquet, read back."""
    pts = spark.read.parquet(f"{data_dir}/points.parquet")
    out = pts.select(*POINT_FEATURES, (F.col("label") == 1).alias("label"))
    folder = run_dir(spark, "export")
    sinks.export_files(out, f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


LOAD_SCHEMA = T.StructType(
    [T.StructField("point_id", T.LongType())]
    + [T.StructField(f, T.DoubleType()) for f in POINT_FEATURES]
    + [T.StructField("label", T.IntegerType())]
)


def load_files_into_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Parquet files under a fixed schema twice: truncate, then append."""
    folder = run_dir(spark, "load_files")
    sinks.export_files(spark.read.parquet(f"{data_dir}/points.parquet"), f"{folder}/source")
    sinks.load_files_into_table(spark, f"{folder}/source", LOAD_SCHEMA, "loaded_points", f"{folder}/table", "truncate")
    table = sinks.load_files_into_table(
        spark, f"{folder}/source", LOAD_SCHEMA, "loaded_points", f"{folder}/table", "append"
    )
    return table.groupBy(*LOAD_SCHEMA.fieldNames()).agg(F.count(F.lit(1)).alias("copies"))


def write_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points with a non-null label written as a typed table and read back. The
    number of points left out is kept as the table property ``rows_without_label``."""
    pts = spark.read.parquet(f"{data_dir}/points.parquet").select("point_id", *POINT_FEATURES, "label")
    kept = pts.where(F.col("label").isNotNull())
    folder = run_dir(spark, "typed_table")
    table = sinks.write_typed_table(kept, "typed_points", f"{folder}/table", ["point_id", "label"])
    removed = pts.where(F.col("label").isNull()).count()
    spark.sql(f"ALTER TABLE typed_points SET TBLPROPERTIES ('rows_without_label' = '{removed}')")
    return table


def labeling_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and weight per (label, is_pseudolabel) after the label-only run."""
    return summarize_labels(label_points(spark, data_dir, "labeling_summary"))


def running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of arrival: pseudo-label share and positive share of the
    labelled rows, with their running means over days."""
    rows = label_points(spark, data_dir, "running_metrics")
    days = spark.read.parquet(f"{data_dir}/points.parquet").select(
        "point_id", (F.col("batch_no") / 24).cast("int").alias("batch_id")
    )
    per = rows.join(days, "point_id").groupBy("batch_id").agg(
        (F.count_if(F.col("is_pseudolabel") == 1) / F.count(F.lit(1))).alias("pseudo_share"),
        (F.count_if(F.col("label") == 1) / F.count(F.lit(1))).alias("positive_share"),
    )
    entries = F.array(
        F.struct(F.lit("pseudo_share").alias("metric"), F.col("pseudo_share").alias("value")),
        F.struct(F.lit("positive_share").alias("metric"), F.col("positive_share").alias("value")),
    )
    long = per.select("batch_id", F.inline(entries))
    return metrics.running_means(long).select("metric", "batch_id", "value", "running_mean")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

_FEATURE_LIST = ", ".join(POINT_FEATURES)

EXPORT_FILES_SQL = f"SELECT {_FEATURE_LIST}, label = 1 AS label FROM points"

WRITE_TYPED_TABLE_SQL = f"SELECT point_id, {_FEATURE_LIST}, label FROM points WHERE label IS NOT NULL"

LOAD_FILES_INTO_TABLE_SQL = f"SELECT point_id, {_FEATURE_LIST}, label, 2 AS copies FROM points"
