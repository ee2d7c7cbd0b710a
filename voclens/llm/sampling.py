"""Training samples of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1_000_000_000


def sample_about(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has fewer), chosen by a hash of ``key``.

    The choice does not depend on how the data are partitioned, and needs a
    count of the rows but no shuffle of them. The size varies by about the
    square root of ``rows``.
    """
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit(7)), F.lit(_STEPS)) < int(_STEPS * rows / total))
