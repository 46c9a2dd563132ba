"""Train, save and apply the downgrade, session abandonment and user segmentation models."""

import json
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from focuslake.operators import segments
from focuslake.plans.parallel import run_concurrently
from focuslake.sources.files import Location, publishing
from focuslake.sources.scratch import materialize

DEFAULT_CUTOFF = datetime(2025, 12, 1, tzinfo=UTC)

# Partial sums are combined in nondeterministic order, which adds floating-point noise to each fit.
# Scores are rounded well above that noise to keep reruns reproducible.
_SCORE_DIGITS = 5


def _build_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            HashingTF(
                inputCol="traits", outputCol="hashed", numFeatures=4096, binary=True
            ),
            VectorAssembler(inputCols=["habit", "hashed"], outputCol="features"),
            LogisticRegression(regParam=0.05, maxIter=40, tol=1e-4),
        ]
    )


@dataclass(frozen=True)
class Model:
    """A fitted pipeline, or a constant base rate if the training set is empty or single-class."""

    training_rate: float
    pipeline: PipelineModel | None

    @classmethod
    def fit(cls, examples: DataFrame, cutoff: datetime) -> "Model":
        """Train on the examples whose label was known by the cutoff."""
        labelled = examples.filter(
            F.isnotnull("label") & (F.col("settled_at") <= cutoff)
        )
        train_df = labelled.selectExpr("traits", "habit", "double(label) as label")
        positive_rate = train_df.agg(F.avg("label")).first()[0]
        if positive_rate is None:
            return cls(0.5, None)
        return cls(
            positive_rate,
            _build_pipeline().fit(train_df) if 0 < positive_rate < 1 else None,
        )

    @classmethod
    def load(cls, folder: Location) -> "Model":
        metadata = json.loads((folder / "training.json").read_text())
        pipeline_dir = folder / "pipeline"
        return cls(
            metadata["rate"],
            PipelineModel.load(pipeline_dir.path) if pipeline_dir.exists() else None,
        )

    def save(self, folder: Location) -> None:
        if self.pipeline is not None:
            self.pipeline.save(f"{folder}/pipeline")
        (folder / "training.json").create_text(json.dumps({"rate": self.training_rate}))

    def score(self, examples: DataFrame) -> DataFrame:
        """Add the positive-class ``probability`` to labelled or unlabelled examples."""
        if self.pipeline is None:
            return examples.withColumn("probability", F.lit(self.training_rate))
        probability = F.round(vector_to_array(F.col("probability"))[1], _SCORE_DIGITS)
        predictions = self.pipeline.transform(examples)
        return predictions.select(*examples.columns, probability.alias("probability"))


def evaluate_predictions(predictions: DataFrame, training_rate: float) -> DataFrame:
    """Return one row with the ROC AUC and the mean squared error of the model and the baseline.

    Examples are pre-aggregated by rounded score, so the window is bounded regardless of input size.
    """
    counts_by_score = predictions.groupBy("probability").agg(
        F.expr("double(count_if(label)) as hits"),
        F.expr("double(count_if(not label)) as misses"),
    )
    negatives_below = (
        F.sum("misses").over(Window.orderBy("probability")) - F.col("misses") / 2
    )

    def build_mse_sql(prediction: object) -> str:
        sum_squared_error = (
            f"sum(hits * pow(1 - {prediction}, 2) + misses * pow({prediction}, 2))"
        )
        return f"try_divide({sum_squared_error}, sum(hits + misses))"

    return counts_by_score.withColumn("outranked", negatives_below).selectExpr(
        "bigint(coalesce(sum(hits + misses), 0)) as examples",
        "try_divide(sum(hits * outranked), sum(hits) * sum(misses)) as area_under_roc",
        f"{build_mse_sql('probability')} as mean_squared_error",
        f"{build_mse_sql(training_rate)} as baseline_mean_squared_error",
    )


def train_and_evaluate(
    examples: DataFrame, output: str, name: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on data up to the cutoff and return predictions for examples from the cutoff onward.

    Saves the model to ``<output>/<name>``, with its holdout metrics in ``quality.json``.
    """
    spark = examples.sparkSession
    examples = materialize(examples.filter("label is not null"))
    model = Model.fit(examples, cutoff)
    predictions = materialize(
        model.score(examples.filter(F.col("occurred_at") >= cutoff))
    )
    with publishing(spark, output, name) as folder:
        collect_metrics = evaluate_predictions(predictions, model.training_rate).first
        metrics, _ = run_concurrently(
            spark, collect_metrics, lambda: model.save(folder)
        )
        (folder / "quality.json").create_text(json.dumps(metrics.asDict()))
    return predictions


def publish_segments(sessions: DataFrame, output: str) -> DataFrame:
    """Segment the users and return the stored assignments.

    Writes ``users`` and ``centres`` (each segment's centroid and size) to ``<output>/segments``.
    """
    spark = sessions.sparkSession
    users, centroids = segments.segment_users(segments.build_focus_features(sessions))
    with publishing(spark, output, "segments") as folder:
        users.write.parquet(f"{folder}/users")
        centroids.write.parquet(f"{folder}/centres")
    return spark.read.schema(users.schema).parquet(f"{folder}/users")
