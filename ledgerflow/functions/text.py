"""Text helpers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text in composed Unicode form (NFC), which Spark has no function for; null stays null."""
    return text.str.normalize("NFC")
