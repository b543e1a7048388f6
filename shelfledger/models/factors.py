"""Multiplicative adjustment factors for expected counts, fitted using only grouped sums."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from shelfledger.operators.joins import join_aggregate
from shelfledger.scratch import materialize

Keys = tuple[str, ...]


@dataclass(frozen=True)
class Factors:
    """One lookup table per set of key columns, each holding one ``factor`` per key."""

    tables: Mapping[Keys, DataFrame]

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        observed_col: str,
        expected: Column,
        priors: Mapping[Keys, float],
    ) -> "Factors":
        """Fit each key set in turn as the ratio of observed to expected counts, after applying earlier factors.

        Each prior is a pseudocount added to both sums, which shrinks factors with little data toward 1.
        """
        fitted = cls({})
        for keys, prior in priors.items():
            factor = (F.sum(observed_col) + prior) / (F.sum("_expected") + prior)
            table = (
                fitted.apply(df, "_expected", expected)
                .groupBy(*keys)
                .agg(factor.alias("factor"))
            )
            fitted = cls({**fitted.tables, keys: materialize(table)})
        return fitted

    def only(self, *key_sets: Keys) -> "Factors":
        """Return only the factors for the given key sets."""
        return Factors({keys: self.tables[keys] for keys in key_sets})

    def as_rows(self) -> DataFrame:
        """Union all factor tables into one DataFrame, with ``keyed_by`` listing each row's key columns."""
        tagged_tables = (
            table.withColumn("keyed_by", lit(",".join(keys)))
            for keys, table in self.tables.items()
        )
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged_tables
        )

    def apply(self, df: DataFrame, output_col: str, base_value: Column) -> DataFrame:
        """Add ``output_col`` as ``base_value`` times all of the row's factors. Unseen keys default to a factor of 1."""
        df = df.withColumn(output_col, base_value)
        for keys, table in self.tables.items():
            adjusted = col(output_col) * coalesce("factor", lit(1.0))
            df = (
                join_aggregate(df, table, keys, "left")
                .withColumn(output_col, adjusted)
                .drop("factor")
            )
        return df
