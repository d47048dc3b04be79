"""Type-2 history of a dimension: one row per version of an entity's tracked attributes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions import surrogate_key


def attribute_versions(
    staged: DataFrame, key: str, tracked: Sequence[str], order: Sequence[str], key_name: str
) -> DataFrame:
    """Versions of each entity's ``tracked`` attributes across batches.

    Rows of one entity are walked in ``order``; a row opens a version when it
    is the first or when any tracked value differs from the previous row's
    (NULL equal to NULL). A change back to earlier values opens a new version.
    ``valid_to`` is the next version's ``valid_from``; the open version is current.
    Both windows partition by the entity key, so the rows are shuffled once.
    """
    # exact copies add no version; collapsing them map-side bounds each key's window
    staged = staged.select(key, *tracked, *order).dropDuplicates()
    walk = Window.partitionBy(key).orderBy(*order)
    unchanged = reduce(
        lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(walk)) for c in tracked], F.lit(True)
    )
    first = F.lag(F.lit(1)).over(walk).isNull()
    opened = staged.select(key, *tracked, *order, (first | ~unchanged).alias("__opens")).where("__opens")
    valid_to = F.lead("load_date").over(walk)
    return opened.select(
        surrogate_key(key).alias(key_name),
        key,
        *tracked,
        F.col("load_date").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


HISTORY_ORDER = ("load_date", "ingestion_ts", "source_file")


def dim_customers_history(stg_customers: DataFrame) -> DataFrame:
    tracked = ("customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")
    return attribute_versions(stg_customers, "customer_id", tracked, HISTORY_ORDER, "customer_key")


def dim_sellers_history(stg_sellers: DataFrame) -> DataFrame:
    tracked = ("seller_zip_code_prefix", "seller_city", "seller_state")
    return attribute_versions(stg_sellers, "seller_id", tracked, HISTORY_ORDER, "seller_key")
