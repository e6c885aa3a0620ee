"""cuvee: train, apply and audit wine-quality classifiers on Spark.

The package turns lab measurements into feature tables, fits and compares
MLlib models, scores samples with saved linear models as plain column
expressions, and reports accuracy, weighted F1 and data-quality figures as
DataFrames.  Every public function takes and returns DataFrames (or a small
model object), so the work stays inside Spark's planner and executors.
"""

__all__ = ["schema"]
