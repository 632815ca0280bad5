"""Propose top-level domains by clustering panels on the words in their designations."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode_outer,
    flatten,
    lit,
    log2,
    pmod,
    row_number,
    xxhash64,
)

from spendsift.defaults import MIN_PANEL_ROWS
from spendsift.functions.text import extract_alpha_words
from spendsift.operators.gold import aggregate_counts
from spendsift.operators.joins import lookup_join
from spendsift.sources.scratch import store

_NUM_FEATURES = 1 << 13
# Cosine distance is undefined for a zero vector, so every term gets a small minimum weight.
_MIN_WEIGHT = 0.01


def cluster_panels(
    gold_df: DataFrame,
    max_clusters: int = 15,
    *,
    min_rows: int = MIN_PANEL_ROWS,
    seed: int = 0
) -> DataFrame:
    """Assign each frequent panel to one of at most `max_clusters` clusters, numbered largest first.

    Runs spherical k-means on one TF-IDF vector per panel, built from all its designations.
    `category_l1` is only passed through for comparison. `gold_df` is scanned twice, so it should be
    materialized.
    """
    panels = store(
        aggregate_counts(gold_df, "panel_clean", "category_l1").filter(
            col("row_count") >= min_rows
        )
    )
    if min(max_clusters, panels.rows) < 2:
        return _number_clusters(panels.frame.withColumn("cluster", lit(0)))

    records_df = lookup_join(
        gold_df, panels, ["panel_clean"], "left_semi", salt_by=["row_hash"]
    )
    terms_df = panels.frame.join(build_panel_terms(records_df), "panel_clean")
    hashing_tf = HashingTF(
        numFeatures=_NUM_FEATURES, inputCol="terms", outputCol="counts"
    )
    tf_df = hashing_tf.transform(store(terms_df).frame)
    idf_weights = IDF(minDocFreq=2, inputCol="counts").fit(tf_df).idf + _MIN_WEIGHT
    idf_scaler = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="counts", outputCol="features"
    )
    tfidf_df = idf_scaler.transform(tf_df)

    # Random initialization gives balanced clusters, whereas the default produces one large catch-all.
    # Unlike the block solver, the row solver handles having fewer distinct vectors than clusters.
    model = KMeans(
        k=max_clusters,
        distanceMeasure="cosine",
        initMode="random",
        solver="row",
        seed=seed,
        predictionCol="cluster",
    ).fit(tfidf_df)
    return _number_clusters(
        store(model.transform(tfidf_df).select(*panels.frame.columns, "cluster")).frame
    )


def build_panel_terms(df: DataFrame) -> DataFrame:
    """Return each panel's hashed words, each repeated `ceil(log2(1 + count))` times (at least once).

    Words are counted per hash bucket, which bounds the array length even for the largest panel.
    Rows without words share a bucket, so no array is empty.
    """
    words_df = df.withColumn(
        "word", explode_outer(extract_alpha_words(col("designation_clean")))
    )
    term = pmod(xxhash64("word"), _NUM_FEATURES).alias("term")
    counts_df = words_df.groupBy("panel_clean", term).count()
    repeated_terms = array_repeat("term", ceil(log2(col("count") + 1)).cast("int"))
    return counts_df.groupBy("panel_clean").agg(
        flatten(collect_list(repeated_terms)).alias("terms")
    )


def _number_clusters(clustered_df: DataFrame) -> DataFrame:
    sizes_df = clustered_df.groupBy("cluster").agg(count("*").alias("cluster_panels"))
    cluster_no = row_number().over(Window.orderBy(desc("cluster_panels"), "cluster"))
    # Small enough to broadcast: one row per cluster.
    sizes_df = broadcast(
        sizes_df.select("cluster", cluster_no.alias("cluster_no"), "cluster_panels")
    )
    return clustered_df.join(sizes_df, "cluster").select(
        "panel_clean", "row_count", "category_l1", "cluster_no", "cluster_panels"
    )
