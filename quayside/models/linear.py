"""Regularized linear models over numeric and categorical features given as SQL expressions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from quayside.runtime import materialize, temporary_results


def safe_log1p(expr: str) -> str:
    """Return SQL for ln(1 + expr) to reduce skew. Null, negative and infinite values map to 0."""
    return f"IF({expr} > 0 AND {expr} < double('inf'), log1p({expr}), 0D)"


def indicator(condition: str) -> str:
    return f"IF({condition}, 1D, 0D)"


@dataclass(frozen=True)
class Features:
    """SQL feature expressions keyed by name. Numeric features must be finite and non-null.

    Categorical features are hashed, which avoids collecting a vocabulary and handles null and
    unseen values.
    """

    numeric: Mapping[str, str]
    categorical: Mapping[str, str]
    hash_buckets: int = 512

    def of(self, df: DataFrame, *passthrough_exprs: str) -> DataFrame:
        """Select ``passthrough_exprs`` followed by the feature columns."""
        return df.selectExpr(
            *passthrough_exprs,
            *(f"{expr} AS {name}" for name, expr in self.numeric.items()),
            *(
                f"lower(string({expr})) AS {name}"
                for name, expr in self.categorical.items()
            ),
        )

    def fit(
        self, estimator: Estimator, df: DataFrame, label_expr: str
    ) -> PipelineModel | None:
        """Fit a pipeline on rows where ``label_expr`` is not null. Return None if there are none."""
        stages = [
            FeatureHasher(
                inputCols=list(self.categorical),
                outputCol="hashed",
                numFeatures=self.hash_buckets,
            ),
            VectorAssembler(inputCols=[*self.numeric, "hashed"], outputCol="features"),
            estimator,
        ]
        labelled_df = self.of(df, f"{label_expr} AS label").filter("label IS NOT NULL")
        with temporary_results(df.sparkSession):
            train_df = materialize(labelled_df, "examples")
            return None if train_df.isEmpty() else Pipeline(stages=stages).fit(train_df)

    def fit_classifier(self, df: DataFrame, label_expr: str) -> PipelineModel | None:
        """Fit a logistic regression on a 0/1 label, iterating until convergence."""
        estimator = LogisticRegression(regParam=0.005, tol=1e-6, maxIter=2**31 - 1)
        return self.fit(estimator, df, label_expr)

    def probabilities(
        self, model: PipelineModel | None, df: DataFrame, *passthrough_cols: str
    ) -> DataFrame:
        """Return ``passthrough_cols`` and the ``probability`` of label 1 (0.5 without a model)."""
        if model is None:
            return df.selectExpr(*passthrough_cols, "0.5D AS probability")
        scored = model.transform(self.of(df, *passthrough_cols))
        return scored.select(
            *passthrough_cols, vector_to_array("probability")[1].alias("probability")
        )
