"""Licence notice detection using a trained paragraph classifier.

A multinomial logistic regression over unigrams and bigrams classifies each paragraph as a licence family, a licence
of no known family (`unknown`) or other text (`none`). Its probabilities are calibrated on held-out sentences. A
predicted family is accepted only if the paragraph also contains most of one of that family's templates.

Training uses Spark ML on a bounded set of sentences. Scanning uses built-in expressions and joins with the model's
tables, whose size is fixed by the sentences in `license_texts`.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citescope.functions.literals import (
    typed_literal,
    create_literal_df,
    map_lookup,
    sql_in_list,
)
from citescope.llm.documents import (
    select_id_and_text,
    deduplicate_by_id,
    index_range,
    sample_by_id,
)
from citescope.llm.license_texts import (
    FAMILY_NAMES,
    NONE,
    UNKNOWN,
    generate_labelled_sentences,
)
from citescope.plans.fitting import fit_without_summary
from citescope.plans.staging import with_pushdown_barrier, stage

CLASSES = (NONE, UNKNOWN, *FAMILY_NAMES)

# Words that carry no licence signal, except in a bigram with an informative word.
_STOP_WORDS = "a an and any are as be by for has in is it los not of on or that the this to with".split()

# A line break ends a paragraph only after a sentence end or before a blank line, so wrapped sentences aren't split.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\r?\n)|\s*\n)"
_LICENSE_HINT = r"(?i)licen[sc]|copyright|rights|rechte|droits|derechos|permission|public domain|redistribut|\bunder\b"
_NUM_VARIANTS = 4
_WORD_DROPOUT_PERCENT = 8
_UNIQUE_SENTENCE_WEIGHT = 6.0
_TEMPERATURES = [0.3, 0.4, 0.5, 0.6, 0.7, 0.85, 1.0, 1.2, 1.5, 2.0, 3.0]


@dataclass(frozen=True)
class LicenseModel:
    """A trained classifier. `weights` holds per-class weights by `gram`; `templates` holds template n-grams by `family`."""

    weights: DataFrame
    templates: DataFrame
    intercepts: list[float]
    temperature: float
    words: list[str]


def train_license_model(docs: DataFrame, background_size: int = 1000) -> LicenseModel:
    """Fit and calibrate the classifier, using up to `background_size` paragraphs of `docs` as negative examples."""
    spark = docs.sparkSession
    rows = (
        dict(zip(("family", "text", "is_composed"), row))
        for row in generate_labelled_sentences()
    )
    sentences = create_literal_df(
        spark, rows, "family string, text string, is_composed boolean"
    )
    examples = stage(
        _build_examples(
            sentences, _sample_background(docs, background_size)
        ).repartition(1)
    )

    vectorizer = CountVectorizer(inputCol="grams", outputCol="features", binary=True)
    vectorizer = vectorizer.fit(
        examples.filter((F.col("family") != NONE) & (F.col("variant") == 0))
    )
    examples = vectorizer.transform(examples)
    estimator = LogisticRegression(
        family="multinomial", weightCol="weight", regParam=2e-4, standardization=False
    )
    model = fit_without_summary(
        estimator.setMaxIter(40), examples.filter("NOT held_out")
    )

    ngram_coefficients = zip(
        vectorizer.vocabulary, model.coefficientMatrix.toArray().T.tolist()
    )
    weights = (
        {"gram": ngram, "weights": [round(weight, 6) for weight in row]}
        for ngram, row in ngram_coefficients
    )
    templates = _with_ngrams(
        _with_words(sentences.filter(F.col("family").isin(*FAMILY_NAMES)))
    )
    return LicenseModel(
        stage(create_literal_df(spark, weights, "gram string, weights array<double>")),
        stage(
            templates.groupBy("family").agg(F.collect_list("grams").alias("templates"))
        ),
        model.interceptVector.toArray().tolist(),
        _calibrate_temperature(model.transform(examples.filter("held_out"))),
        [ngram for ngram in vectorizer.vocabulary if " " not in ngram],
    )


def find_notices(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.6,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return the paragraphs that are more likely than not to be licence notices. Document ids must be unique.

    Each row has `doc_id`, the `paragraph` index, the `predicted` class, its `probability`, and `similarity`: the
    largest fraction of any of that class's templates found in the paragraph. `family` is the predicted class if both
    scores meet their thresholds, otherwise `unknown`. Ties between classes go to the first in `CLASSES`.
    """
    paragraphs = select_id_and_text(docs).select(
        "doc_id",
        F.posexplode(F.split("text", _PARAGRAPH_BREAK)).alias("paragraph", "text"),
    )
    # Every model n-gram contains a vocabulary word, so a paragraph with none would score as empty text (not a notice).
    paragraphs = _with_words(paragraphs).filter(
        f"exists(words, word -> word IN {sql_in_list(model.words)})"
    )
    ngrams = _with_ngrams(paragraphs).select(
        "doc_id", "paragraph", F.explode("grams").alias("gram")
    )
    logits = F.array(
        *(
            F.sum(F.col("weights")[i]) + intercept
            for i, intercept in enumerate(model.intercepts)
        )
    )
    scored = (
        ngrams.join(F.broadcast(model.weights), "gram")
        .groupBy("doc_id", "paragraph")
        .agg(logits.alias("logits"), F.collect_list("gram").alias("grams"))
    )
    scored = with_pushdown_barrier(
        scored, "chances", _softmax(F.col("logits"), F.lit(model.temperature))
    )

    probs = F.col("chances")
    predicted = F.element_at(
        typed_literal(CLASSES, "array<string>"),
        F.array_position(probs, F.array_max(probs)).cast("int"),
    )
    notices = (
        scored.filter(probs[CLASSES.index(NONE)] < 0.5)
        .withColumn("family", predicted)
        .filter(F.col("family") != NONE)
    )
    similarities = F.transform(
        "templates",
        lambda template: F.size(F.array_intersect(template, "grams"))
        / F.size(template),
    )
    notices = notices.join(F.broadcast(model.templates), "family", "left").select(
        "doc_id",
        "paragraph",
        F.col("family").alias("predicted"),
        F.array_max(probs).alias("probability"),
        F.coalesce(F.array_max(similarities), F.lit(0.0)).alias("similarity"),
    )
    meets_thresholds = (F.col("probability") >= min_probability) & (
        F.col("similarity") >= min_similarity
    )
    return notices.withColumn(
        "family", F.when(meets_thresholds, F.col("predicted")).otherwise(UNKNOWN)
    )


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return each document's `doc_id`, sorted distinct `licenses`, and `notices` in order (see `find_notices`).

    Both arrays are empty for texts without a notice, including null or empty texts. Null and duplicate ids are
    handled by `deduplicate_by_id`.
    """
    docs = deduplicate_by_id(select_id_and_text(docs))
    notice = F.struct("paragraph", "family", "predicted", "probability", "similarity")
    doc_notices = (
        find_notices(docs, model)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(notice)).alias("notices"))
    )
    notices = F.coalesce(
        "notices", F.array().cast(doc_notices.schema["notices"].dataType)
    )
    licenses = F.sort_array(F.array_distinct(notices["family"]))
    return docs.join(doc_notices, "doc_id", "left").select(
        "doc_id", licenses.alias("licenses"), notices.alias("notices")
    )


def _with_words(df: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    return with_pushdown_barrier(df, "words", words)


def _with_ngrams(df: DataFrame) -> DataFrame:
    """Add `grams`: the distinct unigrams and bigrams of `words`, excluding those made up only of stop words."""
    words = F.col("words")
    bigram_starts = F.filter(
        index_range(F.size(words) - 1),
        lambda i: ~(words[i].isin(_STOP_WORDS) & words[i + 1].isin(_STOP_WORDS)),
    )
    bigrams = F.transform(
        bigram_starts, lambda i: F.concat_ws(" ", words[i], words[i + 1])
    )
    return with_pushdown_barrier(
        df,
        "grams",
        F.array_union(F.filter(words, lambda word: ~word.isin(_STOP_WORDS)), bigrams),
    )


def _sample_background(docs: DataFrame, size: int) -> DataFrame:
    """Sample corpus paragraphs that contain no licence keywords."""
    docs = select_id_and_text(docs)
    sampled_docs = docs.join(
        sample_by_id(docs.select("doc_id"), size // 4), "doc_id", "left_semi"
    )
    paragraphs = sampled_docs.select(
        F.explode(F.split("text", _PARAGRAPH_BREAK)).alias("text")
    )
    return (
        paragraphs.filter(~F.col("text").rlike(_LICENSE_HINT))
        .orderBy(F.xxhash64("text"))
        .limit(size)
    )


def _build_examples(sentences: DataFrame, background: DataFrame) -> DataFrame:
    """Build labelled examples, augmenting sentences with word dropout. Hold out 20% of templated and background texts."""
    weight = F.when(F.col("is_composed"), 1.0).otherwise(_UNIQUE_SENTENCE_WEIGHT)
    augmented = sentences.withColumn(
        "variant", F.explode(index_range(F.lit(_NUM_VARIANTS)))
    ).withColumn("weight", weight)
    negative_cols = {
        "family": F.lit(NONE),
        "variant": F.lit(0),
        "is_composed": F.lit(True),
        "weight": F.lit(1.0),
    }
    # Weight the empty example heavily, since most corpus paragraphs contain none of the model's n-grams.
    empty_example_cols = negative_cols | {
        "text": F.lit(""),
        "is_composed": F.lit(False),
        "weight": F.lit(1000.0),
    }
    examples = augmented.unionByName(background.withColumns(negative_cols))
    examples = _with_words(
        examples.unionByName(sentences.limit(1).withColumns(empty_example_cols))
    )

    def should_keep_word(_: Column, i: Column) -> Column:
        return (F.col("variant") == 0) | (
            F.pmod(F.xxhash64("text", "variant", i), F.lit(100))
            >= _WORD_DROPOUT_PERCENT
        )

    return _with_ngrams(
        with_pushdown_barrier(examples, "words", F.filter("words", should_keep_word))
    ).select(
        "family",
        "variant",
        "grams",
        "weight",
        map_lookup(
            {name: i for i, name in enumerate(CLASSES)}, "family", "double"
        ).alias("label"),
        (F.col("is_composed") & (F.pmod(F.xxhash64("text"), F.lit(5)) == 0)).alias(
            "held_out"
        ),
    )


def _softmax(logits: Column, temperature: Column) -> Column:
    exp_logits = [
        F.exp((logits[i] - F.array_max(logits)) / temperature)
        for i in range(len(CLASSES))
    ]
    exp_logits = F.array(*exp_logits)
    return F.aggregate(
        exp_logits,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda total: F.transform(exp_logits, lambda x: x / total),
    )


def _calibrate_temperature(held_out: DataFrame) -> float:
    """Return the softmax temperature with the lowest log loss on the held-out examples."""
    candidates = held_out.select(
        F.col("label").cast("int"),
        vector_to_array("rawPrediction").alias("logits"),
        F.explode(typed_literal(_TEMPERATURES, "array<double>")).alias("temperature"),
    )
    candidates = stage(candidates)
    label_prob = _softmax(F.col("logits"), F.col("temperature"))[F.col("label")]
    losses = candidates.groupBy("temperature").agg(
        F.avg(-F.log(F.greatest(label_prob, F.lit(1e-12)))).alias("loss")
    )
    return losses.orderBy("loss", "temperature").first().temperature
