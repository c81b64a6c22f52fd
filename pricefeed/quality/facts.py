"""Data quality checks for the fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricefeed.operators.means import DAY_KEY


def find_date_gaps(facts: DataFrame) -> DataFrame:
    """Return the date ranges with no usable price between each fuel's first and last priced dates."""
    next_date = F.lead("date").over(Window.partitionBy("fuel_type").orderBy("date"))
    return (
        facts.dropna(subset="average_price")
        .select(*DAY_KEY)
        .distinct()
        .select(
            "fuel_type",
            F.date_add("date", 1).alias("gap_from"),
            F.date_sub(next_date, 1).alias("gap_to"),
            (F.datediff(next_date, "date") - 1).alias("missing_days"),
        )
        .filter(F.col("missing_days") > 0)
    )
