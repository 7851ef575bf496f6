"""How far live feature values have moved from those a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranks import with_rows_below
from tillroll.session import computed_once

# Shares below this count as this, so that an empty range gives a finite index.
LEAST_SHARE = 0.0001
RANGES = 10


def feature_drift(reference: DataFrame, live: DataFrame, features: list[str]) -> DataFrame:
    """Population stability index of each feature over the tenths of the reference rows,
    and the share of live rows without a value. Nulls are a range of their own."""
    def counts(df: DataFrame, name: str) -> DataFrame:
        long = df.select(*[F.col(c).cast("double").alias(c) for c in features]).unpivot([], features, "Feature", "_v")
        return long.groupBy("Feature", "_v").agg(F.count(F.lit(1)).alias(name))

    known = computed_once(counts(reference, "_n"))
    total = known.groupBy("Feature").agg(F.sum("_n").alias("_all"))
    ranked = with_rows_below(known.where(F.col("_v").isNotNull()), "_v", "_n", "_below", ["Feature"]).join(total, "Feature")
    # A value is a cut if the rows at or below it reach a tenth that the rows below it don't.
    reached = F.floor((F.col("_below") + F.col("_n")) * RANGES / F.col("_all"))
    missed = F.floor(F.col("_below") * RANGES / F.col("_all"))
    cuts = ranked.where((F.least(reached, F.lit(RANGES - 1)) > missed)).groupBy("Feature").agg(
        F.collect_set("_v").alias("_cuts"))

    both = known.unionByName(counts(live, "_m"), allowMissingColumns=True).join(cuts, "Feature", "left")
    place = F.when(F.col("_v").isNotNull(), F.coalesce(F.size(F.filter("_cuts", lambda cut: cut < F.col("_v"))), F.lit(0)))
    # All ranges count, also those that neither side fills: their shares are equal and add nothing.
    ranges = both.groupBy("Feature", place.alias("_range")).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_n"), F.coalesce(F.sum("_m"), F.lit(0)).alias("_m"))
    sizes = ranges.groupBy("Feature").agg(F.sum("_n").alias("_all_n"), F.sum("_m").alias("_all_m"))
    p, q = (F.greatest(F.coalesce(F.try_divide(F.col(c), F.col(f"_all{c}")), F.lit(0.0)), F.lit(LEAST_SHARE))
            for c in ("_n", "_m"))
    without = F.sum(F.when(F.col("_range").isNull(), F.col("_m")).otherwise(0))
    return ranges.join(sizes, "Feature").groupBy("Feature").agg(
        F.sum((q - p) * F.log(q / p)).alias("PSI"), F.try_divide(without, F.max("_all_m")).alias("NullShare"))
