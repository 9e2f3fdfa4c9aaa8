"""Pseudo-labelling as a stage of a Spark ML pipeline."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.functions.features import feature_value
from gleaner.functions.labels import UNLABELED, int_label
from gleaner.operators.counts import label_counts, thresholds_from_counts
from gleaner.operators.mixture import fit_gaussian_ensemble
from gleaner.operators.pseudolabel import MAJORITY, UNANIMOUS, score_cutoffs, with_scores


class PseudoLabeler(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits an ensemble and its cut-offs, and labels any rows by them.

    Fitting reads ``featureCols``, ``labelCol`` (1, 0, anything else unlabelled) and
    ``idCol``. It gives a ``SQLTransformer``, saved and loaded with its pipeline, that adds
    ``outputCol``: the row's own label, else the label it wins by votes (1 if it wins both
    ways), else null. Percentiles left at -1 follow from the labelled share. Rows are
    scored by generated SQL, so this is for tables of some tens of features.
    """

    featureCols = Param(Params._dummy(), "featureCols", "numeric features; null and NaN count as 0", TypeConverters.toListString)
    labelCol = Param(Params._dummy(), "labelCol", "label column", TypeConverters.toString)
    idCol = Param(Params._dummy(), "idCol", "row id, which decides on the member a row trains", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "name of the new column", TypeConverters.toString)
    members = Param(Params._dummy(), "members", "number of ensemble members", TypeConverters.toInt)
    lowPercentile = Param(Params._dummy(), "lowPercentile", "scores below are anomalous", TypeConverters.toFloat)
    highPercentile = Param(Params._dummy(), "highPercentile", "scores above are normal", TypeConverters.toFloat)
    voting = Param(Params._dummy(), "voting", "unanimous or majority", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, featureCols=(), labelCol="label", idCol="id", outputCol="pseudo_label", members=5, lowPercentile=-1.0, highPercentile=-1.0, voting=UNANIMOUS):
        super().__init__()
        self._set(
            featureCols=list(featureCols), labelCol=labelCol, idCol=idCol, outputCol=outputCol, members=members,
            lowPercentile=lowPercentile, highPercentile=highPercentile, voting=voting,
        )

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        names, label, k, voting = (self.getOrDefault(p) for p in ("featureCols", "labelCol", "members", "voting"))
        if voting not in (UNANIMOUS, MAJORITY):
            raise ValueError(f"unknown voting strategy {voting!r}")
        rows = dataset.select(
            F.col(self.getOrDefault("idCol")).alias("id"), int_label(label).alias("label"), *[feature_value(f).alias(f"x{i}") for i, f in enumerate(names)]
        )
        features = [f"x{i}" for i in range(len(names))]
        counts = label_counts(rows).first()
        given = [None if self.getOrDefault(p) < 0 else self.getOrDefault(p) for p in ("lowPercentile", "highPercentile")]
        low, high = thresholds_from_counts(counts["positive"], counts["negative"], *given)
        if low is None or high is None:
            raise ValueError("percentiles need labelled rows or explicit values")
        ensemble = fit_gaussian_ensemble(rows, features, "label", "id", k=k)
        cuts = score_cutoffs(with_scores(rows.where(F.col("label") == UNLABELED), ensemble, features), k, low, high).collect()
        filled = [f"coalesce(nanvl(CAST(`{f}` AS DOUBLE), 0D), 0D)" for f in names]
        scores = ensemble.score_sql(filled)
        need = k if voting == UNANIMOUS else k // 2 + 1
        won = lambda sign, cut: " + ".join(f"int({scores[r['member']]} {sign} {r[cut]!r}D)" for r in cuts) or "0"
        own = f"CASE WHEN `{label}` IN (0, 1) THEN int(`{label}`)"
        votes = f"WHEN {won('<', 'low_cut')} >= {need} THEN 1 WHEN {won('>', 'high_cut')} >= {need} THEN 0 END"
        return SQLTransformer(statement=f"SELECT *, {own} {votes} AS `{self.getOrDefault('outputCol')}` FROM __THIS__")
