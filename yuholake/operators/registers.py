"""Changes between the snapshots of the company register."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# ASCII and full-width spaces.
SPACES = " 　"


def register_changes(companies: DataFrame) -> DataFrame:
    """A row per company and snapshot whose name or industry differs from the snapshot before.

    Of rows with the same load time the greatest by file, name and industry
    counts, nulls last. Spaces around a value are no change, and what is then
    empty is null. A null equals a null.
    """
    def clean(column: str):
        return F.nullif(F.btrim(F.col(column), F.lit(SPACES)), F.lit(""))

    row = F.struct("raw_file_name", "master_filerName", "industry")
    snapshots = (companies.groupBy("edinetCode", "loaded_at").agg(F.max(row).alias("row"))
                 .select("edinetCode", "loaded_at", clean("row.master_filerName").alias("name"),
                         clean("row.industry").alias("industry")))
    before = Window.partitionBy("edinetCode").orderBy("loaded_at")
    changed = snapshots.withColumns({
        "previous_loaded_at": F.lag("loaded_at").over(before), "previous_name": F.lag("name").over(before),
        "previous_industry": F.lag("industry").over(before)}).withColumns({
            "name_changed": ~F.col("name").eqNullSafe(F.col("previous_name")),
            "industry_changed": ~F.col("industry").eqNullSafe(F.col("previous_industry"))})
    return (changed.where(F.col("previous_loaded_at").isNotNull() & (F.col("name_changed") | F.col("industry_changed")))
            .select("edinetCode", "loaded_at", "previous_loaded_at", "previous_name", "name", "previous_industry",
                    "industry", "name_changed", "industry_changed"))
