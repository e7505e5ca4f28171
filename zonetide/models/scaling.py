"""Z-score standardization of feature columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from zonetide.functions.quoting import quote_identifier
from zonetide.runtime.scratch import materialize


@dataclass(frozen=True)
class Scaler:
    """Z-score scaler using the population standard deviation, where MLlib uses the sample one."""

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]
    n_rows: int

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Compute each feature's mean and standard deviation in a single aggregation."""
        quoted_names = list(map(quote_identifier, features))
        mean_exprs = (f"coalesce(avg({name}), 0)" for name in quoted_names)
        # Rounding errors can give a constant column a tiny stddev, which scaling would amplify.
        stddev_exprs = (
            f"if(min({name}) < max({name}), stddev_pop({name}), 0)"
            for name in quoted_names
        )
        (stats,) = df.selectExpr(
            f"array({', '.join(mean_exprs)})",
            f"array({', '.join(stddev_exprs)})",
            "count(*)",
        ).collect()
        return cls(list(features), *stats)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its z-score, or with 0 if it was constant during fitting."""
        z_scores = {
            name: f"({quote_identifier(name)} - double('{mean}')) / double('{stddev}')"
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
            if stddev
        }
        return df.withColumns(
            {name: expr(z_scores.get(name, "0D")) for name in self.features}
        )


@dataclass(frozen=True)
class Points:
    """A DataFrame that is cheap to rescan, with unique `keys` and one double column per feature."""

    table: DataFrame
    keys: Sequence[str]
    features: Sequence[str]
    n_rows: int

    def count_distinct(self, up_to: int) -> int:
        """Return the number of distinct feature vectors, capped at `up_to`."""
        return self.table.select(*self.features).distinct().limit(up_to).count()


def standardize(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> tuple[Points, Scaler]:
    """Materialize `df` and return its standardized points along with the fitted scaler."""
    # A fixed row order makes floating-point sums reproducible across runs.
    sorted_df = materialize(df.sortWithinPartitions(*keys))
    scaler = Scaler.fit(sorted_df, features)
    return Points(scaler.transform(sorted_df), keys, features, scaler.n_rows), scaler
