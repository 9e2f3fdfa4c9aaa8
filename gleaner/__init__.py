"""gleaner: semi-supervised anomaly labelling on Spark.

A table in which a few rows are labelled anomalous (1) or normal (0) and most
are unlabelled (-1) goes through:

1. profiling and preparation into numeric features (``operators.profile``,
   ``operators.transform``, ``plans.prepare``);
2. an ensemble of Gaussian mixtures fitted on hash shards of the rows not
   known to be anomalous (``operators.mixture``);
3. scoring, per-member percentile cut-offs and a vote (``operators.pseudolabel``);
4. ground truth plus weighted pseudo-labelled rows, written to a table, files
   or a stream (``sources``, ``streaming``);
5. a sample-weighted random forest and its metrics (``operators.classifier``,
   ``operators.metrics``, ``plans.training``).

Every step is a DataFrame plan; only model parameters and bounded summaries
reach the Spark driver.
"""

__version__ = "0.1.0"
