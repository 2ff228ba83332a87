"""Multiplicative categorical regression: a global mean times one factor per feature group."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.skew import Lookup
from kerbside.scratch import staged


@dataclass(frozen=True)
class Factor:
    """A multiplier for every combination of ``features``.

    The multiplier is shrunk toward 1, with ``prior_rows`` as the pseudo-count, to avoid
    overfitting rare combinations.
    """

    features: tuple[str, ...]
    prior_rows: float = 0


@dataclass(frozen=True)
class FactorModel:
    """A model of a non-negative target. Unseen feature combinations default to a factor of 1."""

    mean: float
    tables: list[Lookup]

    @classmethod
    def fit(
        cls, train_df: DataFrame, target_col: str, factors: Sequence[Factor]
    ) -> "FactorModel":
        """Fit the factors in order, each to the multiplicative residual of the previous ones.

        The training data is scanned once, aggregating a count and a sum per feature combination.
        """
        features = sorted({name for factor in factors for name in factor.features})
        totals = staged(
            train_df.groupBy(*features).agg(
                F.count("*").alias("rows"),
                F.sum(F.col(target_col).cast("double")).alias("observed"),
            )
        )
        row_count = F.sum("rows")
        observed = F.sum("observed")
        model = cls(totals.agg(F.try_divide(observed, row_count)).first()[0] or 0.0, [])
        ratio = F.try_divide(observed, F.sum(F.col("rows") * F.col("expected")))
        for factor in factors:
            smoothed = (row_count * ratio + factor.prior_rows) / (
                row_count + factor.prior_rows
            )
            grouped = model.predict(totals, "expected").groupBy(*factor.features)
            model.tables.append(
                Lookup(grouped.agg(smoothed.alias("factor")), factor.features)
            )
        return model

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as the column ``output_col``."""
        df = df.withColumn(output_col, F.lit(self.mean))
        for lookup in self.tables:
            df = (
                lookup.join(df, "left")
                .withColumn(
                    output_col, F.col(output_col) * F.coalesce("factor", F.lit(1.0))
                )
                .drop("factor")
            )
        return df.withColumn(output_col, F.greatest(output_col, F.lit(0.0)))
