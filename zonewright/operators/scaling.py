"""Feature standardisation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from zonewright.functions.expressions import (
    array_of,
    melt_by_axis,
    number,
    quoted,
    summarize,
)
from zonewright.operators.skew import Lookup
from zonewright.schema import COORDINATES

# A power of two, so that dividing by it is exact.
OVERFLOW_SCALE = 2.0**600


class Scaler:
    """Standardise features to z-scores using each dataset's mean and population standard deviation.

    A feature that is constant within a dataset scales to 0. `moments` is a regular DataFrame: write it to
    save the scaler, and pass it to the constructor to load it.
    """

    def __init__(self, moments: DataFrame, by: Sequence[str] = ()) -> None:
        self._lookup = Lookup(moments, by)
        self.moments = self._lookup.table
        mean_columns = [
            name
            for name in moments.columns
            if name.startswith("mean_") and name not in by
        ]
        self.features = [name.removeprefix("mean_") for name in mean_columns]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
    ) -> "Scaler":
        """Fit a scaler on the non-missing values of each feature."""
        # Floating-point error can give a constant feature a nonzero standard deviation, so check its range instead.
        std_sql = f"IF(min(value) < max(value), {_overflow_safe_moment_sql('stddev_pop')}, NULL)"
        axis_stats = summarize(
            melt_by_axis(df, features, by),
            [*by, "axis"],
            mean=_overflow_safe_moment_sql("avg"),
            std=std_sql,
        )
        return cls.from_axes(axis_stats, features, by)

    @classmethod
    def from_axes(
        cls, axis_stats: DataFrame, features: Sequence[str], by: Sequence[str] = ()
    ) -> "Scaler":
        """Build a scaler from one row per dataset and feature `axis`, with its `mean` and `std`."""
        dataset_stats = summarize(
            axis_stats, by, axes="sort_array(collect_list(struct(axis, mean, std)))"
        )
        moment_exprs = (
            f"get(axes, {axis}).{moment} AS {quoted(f'{moment}_{name}')}"
            for axis, name in enumerate(features)
            for moment in ("mean", "std")
        )
        return cls(dataset_stats.selectExpr(*map(quoted, by), *moment_exprs), by)

    def z_scores(self, df: DataFrame, *keep: str) -> DataFrame:
        """Select the `keep` SQL expressions and a `z_<feature>` column per feature, null for missing values."""
        z_score_exprs = (
            f"IF({number(name)} IS NULL, NULL, {_z_score_sql(name)}) AS {quoted('z_' + name)}"
            for name in self.features
        )
        return self._lookup.join(df).selectExpr(*keep, *z_score_exprs)

    def vectors(
        self,
        df: DataFrame,
        *keep: str,
        how: str = "inner",
        features: Sequence[str] = (),
    ) -> DataFrame:
        """Select the `keep` SQL expressions and a `vector` of z-scores for `features` (all by default).

        Missing values become 0. With `how='left'`, rows from unfitted datasets are kept with a zero vector.
        """
        vector_sql = array_of(map(_z_score_sql, features or self.features))
        return self._lookup.join(df, how).selectExpr(*keep, f"{vector_sql} AS vector")


def _overflow_safe_moment_sql(moment: str) -> str:
    """Return SQL that aggregates `value`, rescaling values whose sum or square could overflow."""
    return f"IF(max(abs(value)) < 1e140, {moment}(value), {moment}(value / {OVERFLOW_SCALE}D) * {OVERFLOW_SCALE}D)"


def _z_score_sql(name: str) -> str:
    """Return SQL for a z-score. Halving the operands is exact and prevents overflow in the subtraction."""
    return f"coalesce(try_divide({number(name)} / 2 - {quoted('mean_' + name)} / 2, {quoted('std_' + name)}) * 2, 0D)"


def to_scaled_points(
    df: DataFrame,
    id_column: str,
    features: Sequence[str],
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert rows to points: `by`, `id`, `keep` and a feature `vector` standardised within each dataset."""
    scaler = Scaler.fit(df, features, by)
    return scaler.vectors(
        df, *map(quoted, by), f"{quoted(id_column)} AS id", *map(quoted, keep)
    )


def to_geo_points(df: DataFrame, id_column: str, keep: Sequence[str] = ()) -> DataFrame:
    """Convert rows with coordinates to points: `id`, `keep` and a coordinate `vector` in whole microdegrees."""
    geolocated_df = df.filter(
        " AND ".join(f"{number(name)} IS NOT NULL" for name in COORDINATES)
    )
    vector_sql = array_of(f"rint({name} * 1e6)" for name in COORDINATES)
    return geolocated_df.selectExpr(
        f"{quoted(id_column)} AS id", *map(quoted, keep), f"{vector_sql} AS vector"
    )
