"""Dashboard metrics that join the score and citation facts on their shared dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.functions.labels import OWNED
from citescope.functions.text import folded
from citescope.operators.answers import clean_name_columns
from citescope.operators.records import SLICE_KEY
from citescope.operators.scores import ScoreCube
from citescope.settings import Regions

_DIMENSION_COLUMNS = ["country", "topic", "platform"]
_KEY = ["date", *_DIMENSION_COLUMNS]


def slicer_metrics(
    cube: ScoreCube, categorised_citations: DataFrame, regions: Regions
) -> DataFrame:
    """Compute score and citation metrics per date and case-folded country, topic and platform, across all markets.

    Each fact table is aggregated to that grain before the join to avoid fan-out. Implicit zero scores
    are accounted for without being materialized.
    """
    is_owned = F.col("is_owned")
    owned_brand_count = cube.count_of("owned_brands")
    zero_if_absent = F.when(F.count_if(is_owned) < owned_brand_count, 0.0)
    per_market = cube.cells.groupBy(*SLICE_KEY).agg(
        F.greatest(F.max(F.when(is_owned, F.col("visibility"))), zero_if_absent).alias(
            "visibility"
        ),
        F.coalesce(
            F.sum(F.when(is_owned, F.col("share_of_voice"))), zero_if_absent
        ).alias("share"),
    )
    scores = per_market.groupBy(
        "date", *(folded(name).alias(name) for name in _DIMENSION_COLUMNS)
    ).agg(
        F.sum(cube.count_of("brands")).alias("score_rows"),
        F.max("visibility").alias("owned_visibility"),
        F.sum("share").alias("owned_share"),
    )
    citations = (
        clean_name_columns(categorised_citations, folded, *_DIMENSION_COLUMNS)
        .groupBy(*_KEY)
        .agg(
            F.count("*").alias("citations"),
            F.count_if(F.col("category") == OWNED).alias("owned_citations"),
            F.count_distinct("domain").alias("domains"),
        )
    )
    count_cols = ["citations", "owned_citations", "domains"]
    return (
        scores.join(citations, _KEY, "full")
        .fillna(0, ["score_rows", *count_cols])
        .select(
            *_KEY,
            regions.of_country("country").alias("region"),
            *scores.columns[len(_KEY) :],
            *count_cols
        )
        .filter(F.isnotnull("region"))
    )
