"""Publish analyst-facing outputs: the gold table, the quality report and the dashboard."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, struct, when

from spendsift.columns import CLASSIFICATION_COLUMNS, GOLD_SORT_COLUMNS
from spendsift.defaults import MAX_TOKENS
from spendsift.operators.gold import build_gold, aggregate_counts
from spendsift.plans.concurrency import run_concurrently
from spendsift.reports import categories, panels
from spendsift.reports.quality import gold_stats, run_totals, silver_stats
from spendsift.sources.file_order import read_sorted
from spendsift.sources.filesystem import FileSystem
from spendsift.sources.scratch import store
from spendsift.sources.small import literal_table
from spendsift.sources.stable_path import write_export
from spendsift.sources.taxonomy import Rule
from spendsift.sources.warehouse import Snapshot, Warehouse

# Exportable tables and their sort columns.
EXPORTS = {
    "gold": GOLD_SORT_COLUMNS,
    "enriched_gold": GOLD_SORT_COLUMNS,
    "taxonomy_map": ("panel_clean",),
}


def publish_gold(
    warehouse: Warehouse, rules: Sequence[Rule], *, max_tokens: int = MAX_TOKENS
) -> DataFrame:
    """Rebuild gold from stored silver using `rules`, and return the published table."""
    if not warehouse.has_silver():
        raise FileNotFoundError(
            f"There is no silver in {warehouse.root}; run a load first."
        )
    return warehouse.gold.publish(
        build_gold(warehouse.read_silver(), rules, max_tokens=max_tokens)
    )


def export_tables(
    warehouse: Warehouse, paths: Mapping[str, str]
) -> dict[str, str | None]:
    """Export the current version of selected `EXPORTS` as plain, sorted Parquet for other tools.

    `paths` maps each table name to its output directory. An existing export is backed up and
    replaced, and the result maps each table to its backup path, if any. Nothing is written if any
    of the tables has not been published.
    """
    spark = warehouse.spark
    output_dirs = [
        f"{FileSystem(spark, path).qualified(path)}/" for path in paths.values()
    ]
    if any(
        output_dir.startswith(other_dir)
        for output_dir, other_dir in permutations(output_dirs, 2)
    ):
        raise ValueError("Each exported table needs a folder of its own.")
    published_tables = {name: getattr(warehouse, name) for name in paths}
    sorted_tables = {
        name: read_sorted(table, table.latest_part(), EXPORTS[name])
        for name, table in published_tables.items()
    }
    export_paths_df = literal_table(
        spark, ([output_dir[:-1]] for output_dir in output_dirs), "path string"
    )
    warehouse.exports.write(export_paths_df.coalesce(1))
    write_actions = (
        partial(write_export, sorted_tables[name], path) for name, path in paths.items()
    )
    return dict(zip(paths, run_concurrently(spark, *write_actions)))


def publish_quality_report(warehouse: Warehouse) -> DataFrame:
    """Write and return a timestamped JSON report on silver, gold and the full run log.

    The run log grows with the data, so its rows are written in parallel as JSON Lines next to the
    report. The report's `chunks` field holds their `folder` and `count`.
    """
    now = datetime.now(UTC)
    snapshot = Snapshot(warehouse)
    part = f"{warehouse.reports.next_part()}-{now:%Y%m%d_%H%M%S}"
    run_log = snapshot.read(warehouse.run_log)
    chunks_dir = f"{warehouse.reports.path}/{part}/chunks"
    report = run_log.agg(
        struct(lit(chunks_dir).alias("folder"), count("*").alias("count")).alias(
            "chunks"
        ),
        struct(*run_totals()).alias("run_summary"),
    ).select(
        lit(now.isoformat(timespec="seconds")).alias("generated_at"),
        _silver_section(snapshot).alias("silver"),
        _gold_section(warehouse).alias("gold"),
        "*",
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.reports.stage(run_log, f"{part}/chunks"),
        lambda: warehouse.reports.stage(report, f"{part}/report"),
    )
    warehouse.reports.finish(part)
    return warehouse.reports.read([f"{part}/report"], schema=report.schema)


def _silver_section(snapshot: Snapshot) -> Column:
    stats = silver_stats(snapshot.read_kept())
    columns = snapshot.read_silver().columns
    return _layer_section(
        stats, columns, snapshot.has_silver(), snapshot.silver_bytes()
    )


def _gold_section(warehouse: Warehouse) -> Column:
    parts = warehouse.gold.parts()[-1:]
    gold = warehouse.gold.read(parts)
    size_bytes = warehouse.gold.size_bytes(parts)
    return _layer_section(gold_stats(gold), gold.columns, bool(parts), size_bytes)


def _layer_section(
    stats: DataFrame, columns: list[str], exists: bool, size_bytes: int
) -> Column:
    """Build a layer's report section. Nulls are omitted: a missing layer is `{"exists": false}`."""
    layer_stats = stats.withColumns(
        {"columns": lit(columns), "size_mb": lit(size_bytes / 2**20)}
    )
    fields = [when(lit(exists), col(name)).alias(name) for name in layer_stats.columns]
    return layer_stats.select(struct(lit(exists).alias("exists"), *fields)).scalar()


def publish_dashboard(
    warehouse: Warehouse, *, enriched: bool = False
) -> dict[str, DataFrame]:
    """Publish the nine reports from one gold version in a single commit; return them by name.

    Gold is scanned twice: once for the distinct designations, and once for the pre-aggregated
    counts that all other reports share.
    """
    gold = (warehouse.enriched_gold if enriched else warehouse.gold).latest()
    counts = store(
        aggregate_counts(gold, "panel_clean", "token_count", *CLASSIFICATION_COLUMNS)
    ).frame
    report_builders = {
        "panel_overview": partial(panels.panel_overview, counts),
        "panels_ranked": partial(panels.panels_ranked, counts),
        "panel_token_buckets": partial(panels.panel_token_buckets, counts),
        "verbosity_extremes": partial(panels.verbosity_extremes, counts),
        "panel_diversity": partial(panels.panel_diversity, gold),
        "canonical_overview": partial(categories.canonical_overview, counts),
        "canonicals_ranked": partial(categories.canonicals_ranked, counts),
        "taxonomy_coverage": partial(categories.taxonomy_coverage, counts),
        "taxonomy_path_counts": partial(categories.taxonomy_path_counts, counts),
    }
    part = warehouse.dashboard.next_part()

    def stage_report(name: str) -> DataFrame:
        report = report_builders[name]()
        warehouse.dashboard.stage(report, f"{part}/{name}")
        return warehouse.dashboard.read([f"{part}/{name}"], schema=report.schema)

    staged_reports = run_concurrently(
        warehouse.spark, *(partial(stage_report, name) for name in report_builders)
    )
    warehouse.dashboard.finish(part)
    return dict(zip(report_builders, staged_reports))


def publish_breakdown(warehouse: Warehouse) -> DataFrame:
    """Publish and return the `breakdown` of the latest enriched gold table, which must exist."""
    return warehouse.breakdown.publish(
        categories.breakdown(warehouse.enriched_gold.latest())
    )
