"""Labels of short texts, predicted by a naive Bayes model of their terms."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, CountVectorizer, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexalign.functions.text import extract_terms

SMOOTHING = 0.05


def _with_terms(rows: DataFrame, text: str) -> DataFrame:
    return rows.withColumn("_terms", F.coalesce(extract_terms(F.lower(text)), F.array().cast("array<string>")))


def train_labeller(labelled: DataFrame, text: str = "text", label: str = "label") -> PipelineModel | None:
    """A model of ``label`` given the terms of ``text``, or ``None`` when there is nothing to learn.

    Vocabulary, term weights and label frequencies come from these rows alone.
    """
    rows = _with_terms(labelled.where(F.col(label).isNotNull()), text)
    if rows.where(F.size("_terms") > 0).isEmpty():
        return None
    index = StringIndexer(inputCol=label, outputCol="_label", stringOrderType="frequencyDesc").fit(rows)
    return Pipeline(stages=[
        index,
        CountVectorizer(inputCol="_terms", outputCol="_counts"),
        IDF(inputCol="_counts", outputCol="_features"),
        NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_best", probabilityCol="_chances", smoothing=SMOOTHING),
        IndexToString(inputCol="_best", outputCol="predicted_label", labels=index.labels),
    ]).fit(rows)


def predict_labels(model: PipelineModel | None, rows: DataFrame, text: str = "text") -> DataFrame:
    """``rows`` with ``predicted_label`` and its ``probability``.

    A text without a known term gets the most frequent label; without a model both are null.
    """
    if model is None:
        return rows.withColumns({"predicted_label": F.lit(None).cast("string"), "probability": F.lit(None).cast("double")})
    out = _with_terms(rows, text)
    # The label's own column is absent here, so its indexer is left out.
    for stage in model.stages[1:]:
        out = stage.transform(out)
    return out.select(*rows.columns, "predicted_label", F.array_max(vector_to_array("_chances")).alias("probability"))
