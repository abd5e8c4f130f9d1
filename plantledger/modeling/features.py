"""Feature assembly and standard scaling fitted on training rows only."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from plantledger.operators.stats import fit_moments


def standard_scale(df: DataFrame, features, train_condition) -> DataFrame:
    """Centre each feature and divide by its population deviation over the training rows.

    A feature with zero deviation becomes 0. Test rows use the training statistics.
    """
    moments = fit_moments(df.where(train_condition), list(features))
    out = df
    for f in features:
        mean, std = moments[f]
        if mean is None or not std:
            scaled = F.lit(0.0)
        else:
            scaled = (F.col(f).cast("double") - F.lit(mean)) / F.lit(std)
        out = out.withColumn(f, scaled.cast("double"))
    return out


def assemble(df: DataFrame, features, output: str = "features") -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=list(features), outputCol=output).transform(df)
