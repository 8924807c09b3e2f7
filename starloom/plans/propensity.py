"""Lead conversion propensity: which unconverted leads look like customers.

A logistic regression (Spark ML, trained across the cluster) learns from
the lead dimension which leads became customers, from the campaign, the
birth decade and whether a last name was given, and scores the leads that
have not converted yet.  The document is no input: how it is written tells
who entered it, not who will buy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import text_key
from starloom.operators.keys import materialize

FOLDS = 2
CATEGORICAL = ["campaign", "birth_decade"]


def lead_features(dim_marketinglead: DataFrame) -> DataFrame:
    """Model inputs per lead, with the label ``converted`` (1.0 or 0.0)."""
    return dim_marketinglead.select(
        "sk_prospective_customer",
        "full_name",
        F.coalesce("campaign", F.lit("(none)")).alias("campaign"),
        F.coalesce((F.floor(F.year("birth_date") / 10) * 10).cast("string"), F.lit("(none)")).alias("birth_decade"),
        F.col("last_name").isNotNull().cast("double").alias("has_last_name"),
        F.col("converted_user").cast("double").alias("converted"),
        # All leads of one person fall in the same fold.
        F.pmod(F.xxhash64(text_key("full_name"), text_key("document"), "birth_date"), F.lit(FOLDS)).alias("fold"),
    )


def fit_propensity(features: DataFrame) -> PipelineModel:
    """Fit the encoder and logistic regression on labelled leads."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + ["has_last_name"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="converted", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, model]).fit(features)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """The probability of conversion of each lead."""
    scored = model.transform(features)
    return scored.select(
        "sk_prospective_customer", "full_name", "campaign", "converted",
        vector_to_array("probability")[1].alias("score"),
    )


def lead_conversion_propensity(dim_marketinglead: DataFrame) -> DataFrame:
    """Score each unconverted lead with a model fitted on other people's leads."""
    features = materialize(lead_features(dim_marketinglead), "lead-features")
    scored = [
        score(fit_propensity(features.where(F.col("fold") != fold)), features.where((F.col("fold") == fold) & (F.col("converted") == 0)))
        for fold in range(FOLDS)
    ]
    return reduce(DataFrame.union, scored).drop("converted")
