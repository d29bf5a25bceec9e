"""Train a repeat-purchase classifier once, save it with its fitted preprocessing, and score later snapshots."""

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from ledgerloom.datasets.customers import LABEL, PROPENSITY_FEATURES, CustomerEncoding
from ledgerloom.datasets.encoding import RobustScaler, cast_features
from ledgerloom.datasets.splits import STOP, TRAIN, in_split, split_for_early_stopping
from ledgerloom.models.propensity import (
    PROPENSITY_BOOSTING,
    PropensityModel,
    prepare_training_data,
)
from ledgerloom.models.training import BoostingConfig
from ledgerloom.operators.rows import literal_table
from ledgerloom.sources.outputs import OutputFolder

_OUTPUT_COLUMNS = (
    "customer_id",
    "split_name",
    "recency_days",
    "frequency",
    "monetary",
    "region_enc",
    LABEL,
)


@dataclass(frozen=True)
class PropensityScorer:
    """A fitted encoding and model that score any `customer_facts` snapshot without refitting."""

    encoding: CustomerEncoding
    model: PropensityModel

    @classmethod
    def train(
        cls, facts_df: DataFrame, config: BoostingConfig = PROPENSITY_BOOSTING
    ) -> tuple["PropensityScorer", DataFrame]:
        """Fit with early stopping on a stratified 80/20 split. Returns the scorer and the facts with `split_name`."""
        split_df = split_for_early_stopping(facts_df, "customer_id", LABEL, config.seed)
        encoding = CustomerEncoding.fit(facts_df)
        prepared_df = prepare_training_data(encoding.apply(split_df, "split_name"))
        model = PropensityModel.fit(
            prepared_df.filter(in_split(TRAIN)),
            config,
            stop_rows=prepared_df.filter(in_split(STOP)),
        )
        return cls(encoding, model), split_df

    def save(self, folder: OutputFolder) -> None:
        spark, model = folder.spark, self.model
        constants = [(self.encoding.median_rating, model.base_rate, model.n_trees)]
        tables = {
            "constants": literal_table(
                spark, constants, "median_rating double, base_rate double, n_trees int"
            ),
            "scaler": model.scaler.to_table(spark),
        }
        folder.write_all(tables | self.encoding.mean_spend)
        if model.trees is not None:
            model.trees.write().overwrite().save(f"{folder.path}/trees")

    @classmethod
    def load(cls, folder: OutputFolder) -> "PropensityScorer":
        constants = folder.read("constants").first()
        mean_spend = {
            column: folder.read(column) for column in CustomerEncoding.COLUMNS
        }
        trees = (
            GBTClassificationModel.load(f"{folder.path}/trees")
            if constants.n_trees
            else None
        )
        model = PropensityModel(
            RobustScaler.from_table(folder.read("scaler")), trees, constants.base_rate
        )
        return cls(CustomerEncoding(constants.median_rating, mean_spend), model)

    def score(self, facts_df: DataFrame) -> DataFrame:
        """Return each customer's `split_name`, main features, label and `probability`, plus the model's `n_trees`."""
        encoded_df = self.encoding.apply(facts_df, "split_name").withColumn(
            "shown", struct(*_OUTPUT_COLUMNS)
        )
        scored_df = self.model.score(
            cast_features(encoded_df, PROPENSITY_FEATURES), "shown"
        )
        return scored_df.select(
            "shown.*", "probability", lit(self.model.n_trees).alias("n_trees")
        )
