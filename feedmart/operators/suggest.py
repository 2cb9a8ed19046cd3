"""Propose canonical categories for unmapped raw names from their news texts.

Training rows are the news rows of mapped names: each row's text is its raw
name, title and description, labelled with the name's category.  Tokens are
hashed into term counts and weighted by IDF; a multinomial logistic
regression (distributed L-BFGS) gives each row a posterior over categories.
Each row is weighted by one over its name's row count, so every name
teaches the model equally and a very large name cannot drown the others.
A name's proposal is the average posterior of its rows, computed as an
aggregation, so no name's texts are ever gathered in one place.

A discriminative model is used because much of the vocabulary is specific
to a source's language rather than to a category; Naive Bayes, summed over
many rows, amplifies those imbalances.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.operators.categories import live_mappings
from feedmart.operators.registry import registered_sources

NUM_FEATURES = 1 << 14
REG_PARAM = 0.003


def name_rows(news: DataFrame, feed_sources: DataFrame) -> DataFrame:
    """News rows of registered sources with the text the model reads."""
    text = F.concat_ws(" ", "raw_category", "title",
                       F.coalesce("description", F.lit("")))
    return (news.join(registered_sources(feed_sources).select("source"), "source", "left_semi")
            .select("source", "raw_category", text.alias("text")))


def fit(labelled: DataFrame) -> PipelineModel:
    """Fit the text model on rows with ``text`` and ``category_id``.

    Class labels must be ``0 .. K-1``, so category ids are indexed first;
    :func:`propose` maps the indices back.
    """
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="category_key", outputCol="label", stringOrderType="alphabetAsc",
                      handleInvalid="keep"),
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[\s\p{Punct}]+",
                       toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="tf", outputCol="features", minDocFreq=1),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           family="multinomial", regParam=REG_PARAM, elasticNetParam=0.0,
                           maxIter=50),
    ])
    sizes = labelled.groupBy("source", "raw_category").agg(F.count(F.lit(1)).alias("_rows"))
    weighted = (labelled.join(sizes, ["source", "raw_category"])
                .withColumn("weight", F.lit(1.0) / F.col("_rows"))
                .withColumn("category_key", F.col("category_id").cast("string")))
    return pipeline.fit(weighted)


def propose(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Average posterior per ``(source, raw_category)`` -> best ``category_id`` and its ``score``."""
    categories = F.array(*[F.lit(int(k)) for k in model.stages[0].labels]).cast("array<long>")
    scored = model.transform(rows.withColumn("category_key", F.lit(None).cast("string")))
    mean = (scored.groupBy("source", "raw_category")
            .agg(Summarizer.mean(F.col("probability")).alias("_p"))
            .withColumn("_p", vector_to_array("_p")))
    best = F.array_max("_p")
    return mean.select("source", "raw_category",
                       F.get(categories, F.array_position("_p", best) - 1).alias("category_id"),
                       best.cast("double").alias("score"))


def suggest_category_map(news: DataFrame, category_map: DataFrame, news_categories: DataFrame,
                         feed_sources: DataFrame, unmapped: DataFrame) -> DataFrame:
    """Proposals for the unmapped non-empty names listed in ``unmapped``."""
    rows = name_rows(news, feed_sources)
    labels = live_mappings(category_map, news_categories).filter(F.length("raw_category") > 0)
    model = fit(rows.join(labels, ["source", "raw_category"]))
    targets = unmapped.filter(F.length("raw_category") > 0).select("source", "raw_category")
    return propose(model, rows.join(targets, ["source", "raw_category"], "left_semi"))
