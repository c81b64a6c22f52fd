"""Normalization of manually entered fuel names."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _normalize_and_lowercase(names: pd.Series) -> pd.Series:
    return names.str.normalize("NFC").str.lower()


def normalize_name(name: Column) -> Column:
    """Normalize a name to Unicode NFC, lowercase it and remove spaces.

    Spark has no Unicode normalization, so this uses a pandas UDF: apply it to distinct names only.
    """
    return F.replace(_normalize_and_lowercase(name), F.lit(" "))
