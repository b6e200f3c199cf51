"""Fit Spark ML models that can be serialized and sent to executors."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame


def fit_without_summary(
    estimator: LogisticRegression, training_df: DataFrame
) -> LogisticRegressionModel:
    """Fit the model and drop its training summary, which would otherwise be serialized with every scoring task.

    The summary references the session, and Spark 4.1 can't serialize a session once `observe` has been used on any
    of its DataFrames.
    """
    model = estimator.fit(training_df)
    model._java_obj.setSummary(training_df.sparkSession._jvm.scala.Option.empty())
    return model
