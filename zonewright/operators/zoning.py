"""Zone classification: DBSCAN clustering, majority labelling of clusters, and k-NN prediction for noise points."""

from collections.abc import Sequence
from dataclasses import asdict
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from zonewright.functions.expressions import with_sql_columns, quoted, summarize
from zonewright.operators.classification import with_knn_prediction
from zonewright.operators.dbscan import dbscan
from zonewright.operators.districts import IS_CLUSTERED, label_clusters_by_majority
from zonewright.operators.neighbours import NeighbourIndex
from zonewright.operators.scaling import Scaler
from zonewright.operators.skew import Lookup
from zonewright.schema import (
    COORDINATES,
    LABEL,
    MODEL_FEATURES,
    RESULT_COLUMNS,
    require_columns,
)
from zonewright.scratch import checkpoint, measured_checkpoint
from zonewright.settings import DEFAULT_SETTINGS, ZoneSettings
from zonewright.sources.tables import list_completed_tables, write_table


class ZoneModel:
    """A zone classifier fitted separately for each dataset.

    Features are standardised within each dataset, and remaining missing values are imputed with the mean. DBSCAN
    on the two coordinates finds the districts, and each is labelled with its most frequent recorded zone. The
    clustered rows then train a distance-weighted k-NN classifier, using their cluster's label rather than their own.

    Args:
        df: Cleaned rows with coordinates. The label and the other features are used where present.
        id_column: An integer column that is unique within each dataset. Used to break ties and order the clusters.
        by: The columns that identify a dataset.
        settings: The hyperparameters, or None if each dataset has its own `eps`, `min_samples` and `k` columns.
        features: The features used for k-NN distances, in addition to the coordinates.

    Attributes:
        features: The features in use, in the order of `vector`.
        areas: Each row's `by`, `id`, `zone_type`, `vector`, `k`, `dbscan_cluster`, `zone_dbscan`, and its
            dataset's `n_clustered`.
    """

    def __init__(
        self,
        df: DataFrame,
        id_column: str,
        by: Sequence[str] = (),
        settings: ZoneSettings | None = DEFAULT_SETTINGS,
        features: Sequence[str] = MODEL_FEATURES,
    ) -> None:
        require_columns(df, [*by, id_column, *COORDINATES], "Zone classification")
        if settings is not None:
            df = df.withColumns(
                {name: lit(value) for name, value in asdict(settings).items()}
            )
        self.id_column = id_column
        self.by = list(by)
        self.features = [
            name
            for name in dict.fromkeys([*COORDINATES, *features])
            if name in df.columns
        ]
        self.scaler = Scaler.fit(df, self.features, by)

        label_sql = f"string({LABEL if LABEL in df.columns else 'NULL'}) AS {LABEL}"
        key_exprs = [*by, f"bigint({quoted(id_column)}) AS id"]
        points = self.scaler.vectors(
            df, *key_exprs, label_sql, *asdict(DEFAULT_SETTINGS), features=COORDINATES
        )
        points, metrics = measured_checkpoint(points, max_k="coalesce(max(k), 1)")
        self._max_k = metrics["max_k"]

        clustered_df = dbscan(points, "eps", "min_samples", by).drop(
            "vector", "eps", "min_samples", "point_kind"
        )
        # Clusters are separated by `eps` in unit-variance coordinates, so even a huge dataset has few of them.
        n_clustered = F.sum(expr(f"IF({IS_CLUSTERED}, n_areas, 0)")).over(
            Window.partitionBy(*by)
        )
        cluster_keys = [*by, "dbscan_cluster"]
        cluster_labels = label_clusters_by_majority(clustered_df, LABEL, by).select(
            *cluster_keys, "zone_dbscan", n_clustered.alias("n_clustered")
        )
        # Join the full feature vectors last so that they are shuffled and stored only once.
        vectors = self.scaler.vectors(df, *key_exprs)
        self.areas = checkpoint(
            vectors.join(
                Lookup(cluster_labels, cluster_keys).join(clustered_df), [*by, "id"]
            )
        )

    @property
    def training(self) -> DataFrame:
        """The k-NN training set: clustered rows from datasets that have at least `k` of them."""
        training_df = self.areas.filter(f"{IS_CLUSTERED} AND n_clustered >= k")
        return training_df.selectExpr(*self.by, "id", "vector", "zone_dbscan AS label")

    @cached_property
    def index(self) -> NeighbourIndex:
        """The nearest-neighbour index over the training set."""
        return NeighbourIndex(self.training, self._max_k, len(self.features), self.by)

    @property
    def undecided(self) -> DataFrame:
        """The rows to classify with k-NN: noise points from datasets with enough training rows."""
        return self.areas.filter(f"NOT {IS_CLUSTERED} AND n_clustered >= k")

    def with_voters(self, queries: DataFrame) -> DataFrame:
        """Replace each query's scaled `vector` with `neighbours`, its nearest training rows."""
        return self.index.search(queries)

    @cached_property
    def predicted(self) -> DataFrame:
        """`areas` with the final `zone_knn`, which is null for datasets with fewer than `k` training rows.

        Only noise points go through k-NN: a clustered row would match itself at distance 0 and keep its label.
        """
        resolved_df = self.areas.filter(f"{IS_CLUSTERED} OR n_clustered < k")
        resolved_df = with_sql_columns(
            resolved_df, zone_knn="IF(n_clustered >= k, zone_dbscan, NULL)"
        )
        predictions = with_knn_prediction(
            self.with_voters(with_sql_columns(self.undecided, scaled="vector")), "k"
        )
        predictions = with_sql_columns(
            predictions, vector="scaled", zone_knn="predicted"
        ).select(*resolved_df.columns)
        return resolved_df.unionByName(checkpoint(predictions))

    def classified(self) -> DataFrame:
        """Return `by`, the ID column, `zone_type`, `dbscan_cluster`, `zone_dbscan` and `zone_knn` for each row."""
        return self.predicted.selectExpr(
            *self.by, f"id AS {quoted(self.id_column)}", LABEL, *RESULT_COLUMNS
        )

    def without_voters(self) -> DataFrame:
        """Return the datasets with too few clustered rows for k-NN, with `n_areas`, `n_clustered` and `k`."""
        return summarize(
            self.areas.filter("n_clustered < k"),
            [*self.by, "n_clustered", "k"],
            n_areas="count(*)",
        )

    def save(self, model_dir: str) -> None:
        """Write the scaler statistics and training set for `SavedZoneModel`. Training rows are sorted by dataset."""
        write_table(self.scaler.moments, f"{model_dir}/scaling")
        write_table(self.training.orderBy(*self.by, "id"), f"{model_dir}/voters")


class SavedZoneModel:
    """A model written by `ZoneModel.save`, which assigns zones to new rows without refitting."""

    def __init__(
        self,
        spark: SparkSession,
        model_dir: str,
        by: Sequence[str] = (),
        k: int = DEFAULT_SETTINGS.k,
    ) -> None:
        if not self.exists(spark, model_dir):
            raise FileNotFoundError(f"no completely saved zone model in {model_dir}")
        self._scaler = Scaler(spark.read.parquet(f"{model_dir}/scaling"), by)
        training_df = spark.read.parquet(f"{model_dir}/voters")
        self._index = NeighbourIndex(
            training_df, k, len(self._scaler.features), by, sparse=True
        )

    @staticmethod
    def exists(spark: SparkSession, model_dir: str) -> bool:
        """Return whether `model_dir` contains a fully written model."""
        completed = list_completed_tables(spark, model_dir)
        return {"scaling", "voters"} <= completed.keys() and completed[
            "scaling"
        ] <= completed["voters"]

    def score(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return `keep`, `zone_knn` and `vote_share` per row; the last two are null if its dataset has no model.

        `keep` must include the dataset keys and uniquely identify each row. Only training rows that could be
        neighbours are read, so small batches are cheap to score.
        """
        require_columns(df, self._scaler.features, "Scoring")
        neighbours_df = self._index.search(
            checkpoint(self._scaler.vectors(df, *keep, how="left"))
        )
        return with_knn_prediction(neighbours_df, self._index.k).selectExpr(
            *keep, "predicted AS zone_knn", "vote_share"
        )
