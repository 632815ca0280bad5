"""Change detection: choose a load strategy for each delivered file by comparing digests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from spendsift.sources.scratch import store

FULL = "FULL"
INCREMENTAL = "INCREMENTAL"
UPSERT = "UPSERT"
SKIP = "SKIP"
REFUSED = "REFUSED"
IGNORED = "IGNORED"
# Manifest only: treat the file as never loaded, with rows deleted or retained, respectively.
WITHDRAWN = "WITHDRAWN"
FORGOTTEN = "FORGOTTEN"
# Manifest only: the file's rows were deleted, but its digest still counts as loaded.
BLOCKED = "KEPT_OUT"

STRATEGIES = (FULL, INCREMENTAL, UPSERT, SKIP, REFUSED, IGNORED)
LOAD_STRATEGIES = (FULL, INCREMENTAL, UPSERT)


def has_same_digest() -> Column:
    return col("md5") == col("previous_md5")


def choose_load_strategy(is_first_load: Column, is_unchanged: Column) -> Column:
    """Return a file's load strategy from its `status` and the `previous_md5` for its file name."""
    return (
        when(col("status") == "ignored", IGNORED)
        .when(col("status") != "ok", REFUSED)
        .when(is_first_load, FULL)
        .when(isnull("previous_md5"), INCREMENTAL)
        .when(is_unchanged, SKIP)
        .otherwise(UPSERT)
    )


def plan_deliveries(uploads: DataFrame) -> DataFrame:
    """Add `previous_md5` and `strategy` to validated uploads, as if loaded in `delivery_no` order.

    This is a dry run over a backlog of deliveries; nothing is loaded.
    """
    is_accepted = col("status") == "ok"
    stored = store(uploads, first_accepted=F.min(when(is_accepted, col("delivery_no"))))
    has_silver = col("delivery_no") > lit(stored.metrics["first_accepted"])

    # This window is cheap: a file name has at most one upload per delivery, and the file contents
    # have already been dropped.
    file_window = Window.partitionBy("raw_file").orderBy("delivery_no")
    preceding_window = file_window.rangeBetween(Window.unboundedPreceding, -1)
    previous_upload = F.max(
        when(is_accepted, struct("delivery_no", "upload_id", "md5"))
    ).over(preceding_window)
    planned = stored.frame.withColumn("previous_md5", previous_upload["md5"])
    return planned.withColumn(
        "strategy",
        choose_load_strategy(~has_silver.eqNullSafe(True), has_same_digest()),
    )
