"""Predict whether an answer mentions the client's brand, using logistic regression on hashed features."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citescope.functions.literals import create_literal_df
from citescope.functions.text import folded, normalize_names
from citescope.operators.answers import cited_sites, with_ownership
from citescope.plans.fitting import fit_without_summary
from citescope.settings import Markets

# The model has one weight per hash bucket, regardless of data size. Allow a few buckets per prompt and site.
HASH_BITS = 18

# Precision of the Gaussian prior on each weight (L2 regularisation). Prevents overfitting to rare sites and prompts.
_PRIOR_PRECISION = 5.0


def examples(answers: DataFrame, markets: Markets) -> DataFrame:
    """Build one example per answer, with feature tokens (`traits`) and whether the client is `mentioned`.

    No feature is derived from the answer's mentions, which avoids label leakage.
    """

    def build_feature(*columns: str) -> Column:
        return F.concat_ws("|", F.lit("+".join(columns)), *map(folded, columns))

    def add_prefix(prefix: str, values: Column) -> Column:
        return F.transform(values, lambda value: F.concat(F.lit(f"{prefix}|"), value))

    context_features = F.array(
        *map(build_feature, ("market", "platform", "country", "topic", "prompt")),
        build_feature("market", "platform"),
        build_feature("market", "topic"),
    )
    features = F.concat(
        context_features,
        add_prefix("tag", normalize_names("tags")),
        add_prefix("site", cited_sites()),
    )
    return with_ownership(answers, markets).select(
        "seq", "date", features.alias("traits"), F.col("owned").alias("mentioned")
    )


def train(
    train_df: DataFrame, max_iterations: int = 20, hash_bits: int = HASH_BITS
) -> PipelineModel:
    """Fit a model with 2 ** `hash_bits` weights.

    One synthetic example per class is added so that the model is well defined on empty or single-class data.
    """
    synthetic_rows = ({"traits": [], "mentioned": label} for label in (False, True))
    augmented_df = train_df.select("traits", "mentioned").unionByName(
        create_literal_df(
            train_df.sparkSession,
            synthetic_rows,
            "traits array<string>, mentioned boolean",
        )
    )
    row_count = augmented_df.count()
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=2**hash_bits, binary=True
    )
    estimator = LogisticRegression(
        regParam=_PRIOR_PRECISION / row_count,
        standardization=False,
        maxIter=max_iterations,
    )
    return PipelineModel(
        [
            hashing_tf,
            fit_without_summary(
                estimator, _with_label(hashing_tf.transform(augmented_df))
            ),
        ]
    )


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(df).select("seq", "mentioned", probability)


def area_under_roc(predictions: DataFrame) -> float:
    """Return the ROC AUC: the probability that an answer mentioning the client outscores one that doesn't."""
    return BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        _with_label(predictions)
    )


def _with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col("mentioned").cast("double"))
