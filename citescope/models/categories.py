"""Predict a citation's category from its URL.

Categories are determined by publisher, so the model counts labels per host and backs off to increasingly general
hostname features for rare or unseen hosts. The model is a table with one row per feature and label. It grows with
the number of observed hosts and never needs to fit on a single machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citescope.functions import urls
from citescope.functions.labels import category_label
from citescope.functions.text import empty_if_null, is_not_blank
from citescope.plans.joins import join_lookup

# Weight of each backoff level relative to the next more specific level.
_BACKOFF_WEIGHT = 0.25


def build_examples(citations: DataFrame) -> DataFrame:
    """Return the flattened citations that have a URL, with its `host` and the provider's `label`, if any."""
    host = empty_if_null(
        urls.normalize_host(
            urls.extract_host(urls.with_default_scheme(F.ltrim("url", F.lit("/"))))
        )
    )
    label = category_label("source_category")
    return citations.filter(is_not_blank("url")).select(
        "seq", "place", "date", host.alias("host"), label.alias("label")
    )


def _host_features() -> Column:
    """Explode `host` into backoff features, from most to least specific.

    These are the full host, its last three and two domain labels, its suffix (such as `-journal`) and a catch-all.
    """
    suffix = F.regexp_extract("host", r"(-[^-.]+)\.[^-]*\z", 1)
    features = [
        F.col("host"),
        F.substring_index("host", ".", -3),
        F.substring_index("host", ".", -2),
        suffix,
        F.lit(""),
    ]
    return F.posexplode(F.array(*features)).alias("level", "name")


def train(examples: DataFrame) -> DataFrame:
    """Compute an `evidence` score for each hostname feature and label. Rare features are down-weighted."""
    counts = (
        examples.filter(F.isnotnull("label"))
        .groupBy("host", "label")
        .agg(F.count("*").alias("rows"))
        .select(_host_features(), "label", "rows")
        .groupBy("level", "name", "label")
        .agg(F.sum("rows").alias("rows"))
    )
    totals = counts.groupBy("level", "name").agg(F.sum("rows").alias("total"))
    evidence = (
        F.pow(F.lit(_BACKOFF_WEIGHT), "level") * F.col("rows") / (F.col("total") + 1)
    )
    return counts.join(totals, ["level", "name"]).select(
        "level", "name", "label", evidence.alias("evidence")
    )


def predict(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Add the `predicted` label and its fraction of the total evidence as `confidence`. Each host is scored once."""
    # Each collected list is bounded by the number of categories.
    feature_scores = model.groupBy("level", "name").agg(
        F.collect_list(F.struct("label", "evidence")).alias("votes")
    )
    features = examples.select("host").distinct().select("host", _host_features())
    host_predictions = (
        join_lookup(features, feature_scores, ["level", "name"], "inner")
        .select("host", F.inline("votes"))
        .groupBy("host", "label")
        .agg(F.sum("evidence").alias("evidence"))
        .groupBy("host")
        .agg(
            F.min(F.struct(-F.round("evidence", 12), "label"))["label"].alias(
                "predicted"
            ),
            (F.max("evidence") / F.sum("evidence")).alias("confidence"),
        )
    )
    return join_lookup(examples, host_predictions, ["host"])


def compute_accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of labelled rows that were predicted correctly."""
    return predictions.agg(
        F.avg((F.col("label") == F.col("predicted")).cast("int"))
    ).first()[0]
