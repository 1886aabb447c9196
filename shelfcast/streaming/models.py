"""Streaming model scoring and incremental training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.models.catalog import Predictor
from shelfcast.models.family import Params
from shelfcast.models.linear import Ridge
from shelfcast.models.roles import Roles
from shelfcast.operators.moments import Moments, compute_moments
from shelfcast.operators.scaling import Scaler
from shelfcast.sources.files import exists, read_json, write_json
from shelfcast.sources.versions import Versions
from shelfcast.streaming.runs import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_foreach_batch,
    publish_once,
    read_appended,
)


class StreamScorer:
    """Scores a stream, appending one prediction per input row."""

    def __init__(self, spark: SparkSession, location: str, predictor: Predictor):
        self.location = location
        self.predictor = predictor
        self.predictions = Versions(spark, f"{location}/predictions")

    def start(
        self, stream_df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start the query.

        Each micro-batch is scored as a static DataFrame, so every model family works, including deep forests.
        """

        def score_batch(batch_df: DataFrame, version: int) -> None:
            publish_once(
                self.predictions,
                version,
                lambda path: self.predictor.score(batch_df).write.parquet(path),
            )

        return start_foreach_batch(stream_df, score_batch, self.location, trigger)

    def read(self) -> DataFrame:
        """Return all predictions written so far."""
        roles = self.predictor.roles
        schema = ", ".join(
            [
                "row_id bigint",
                *(f"{name} double" for name in [*roles.identifiers, roles.target]),
            ]
        )
        return read_appended(self.predictions, schema)


class IncrementalRidgeTrainer:
    """Incrementally fits a scaler and ridge model, equivalent to a batch fit on all valid rows seen so far.

    Each version stores the running moments of the unscaled rows, the model fitted from them, and
    the batch's invalid rows. Earlier rows are never reread.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        params: Params | None = None,
        identifiers: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = location
        self.identifiers = identifiers
        self.family = Ridge()
        self.params = self.family.settings(params)
        self.versions = Versions(spark, f"{location}/{self.family.name}")

    def start(
        self, stream_df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start the query, using the last column of the stream as the target."""
        roles = Roles.of(stream_df, identifiers=self.identifiers)

        def refit(
            batch_df: DataFrame, previous_dir: str | None, version_dir: str
        ) -> None:
            roles.unusable(batch_df).write.parquet(f"{version_dir}/unusable")
            moments = compute_moments(
                roles.usable(batch_df), roles.values(), len(roles.columns)
            )
            if previous_dir:
                moments = (
                    Moments.from_json(
                        read_json(self.spark, f"{previous_dir}/moments.json")
                    )
                    + moments
                )
            write_json(self.spark, f"{version_dir}/moments.json", moments.to_json())
            if moments.rows:
                scaler = Scaler.from_moments(roles.features, moments)
                model = self.family.fit_moments(scaler.rescale(moments), self.params)
                Predictor(self.family, roles, scaler, self.params, model).save(
                    self.spark, version_dir
                )

        def process_batch(batch_df: DataFrame, version: int) -> None:
            publish_once(
                self.versions,
                version,
                lambda path: refit(batch_df, self.versions.find(version - 1), path),
            )

        return start_foreach_batch(stream_df, process_batch, self.location, trigger)

    def predictor(self) -> Predictor | None:
        """Load the latest model, or return None if no valid rows have been processed yet."""
        if not self.versions.published() or not exists(
            self.spark, f"{self.versions.latest()}/model"
        ):
            return None
        return Predictor.load(self.spark, self.versions.latest())

    def unusable_rows(self) -> DataFrame:
        """Return the rows excluded from training so far, each with its ``bad_columns``."""
        return self.spark.read.parquet(
            *(f"{path}/unusable" for path in self.versions.published().values())
        )
