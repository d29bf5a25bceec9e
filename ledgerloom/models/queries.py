"""Queries that train and evaluate the propensity and stockout classifiers from a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from ledgerloom.datasets.encoding import cast_features
from ledgerloom.datasets.splits import STOP, in_split
from ledgerloom.functions.calendar import day_literal
from ledgerloom.models import metrics, propensity, stockout
from ledgerloom.models.propensity import PROPENSITY_BOOSTING, PropensityModel
from ledgerloom.models.scoring import PropensityScorer
from ledgerloom.models.stockout import STOCKOUT_FOREST, ForestConfig
from ledgerloom.models.training import BoostingConfig
from ledgerloom.operators.joins import join_aggregated_by_label
from ledgerloom.operators.rows import literal_table, union_all
from ledgerloom.session import run_concurrently
from ledgerloom.settings import TIMELINE
from ledgerloom.sources.catalog import Catalog
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.sources.storage import materialize
