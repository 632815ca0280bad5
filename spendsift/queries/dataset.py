"""Access to a data directory's tables and the derived inputs shared by most queries."""

from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession

from spendsift.columns import POSITION_COLUMNS
from spendsift.model.clients import (
    Model,
    replayed_auditor,
    replayed_classifier,
    replayed_inducer,
)
from spendsift.operators.dedup import keep_first
from spendsift.operators.gold import is_gold_eligible, aggregate_record_counts
from spendsift.operators.joins import split_repeated_keys, rebalance_if_skewed
from spendsift.operators.records import clean_panels, validate
from spendsift.operators.rules import classify_distinct
from spendsift.plans.settings import EnrichmentSettings, LoadSettings
from spendsift.session import configure_session
from spendsift.sources.clauses import collect_ordered_clauses
from spendsift.sources.filesystem import FileSystem
from spendsift.sources.scratch import new_scratch_path
from spendsift.sources.tables import read_table, table_path
from spendsift.sources.taxonomy import Taxonomy
from spendsift.sources.warehouse import Warehouse

ACTIVE_TAXONOMY = "active"
CURRENT_MODEL = "trieur-2"


class Dataset:
    """A data directory whose reply logs and current cache entries were produced by `model_name`."""

    def __init__(
        self, spark: SparkSession, data_dir: str, model_name: str = CURRENT_MODEL
    ):
        self.spark = configure_session(spark)
        self.model_name = model_name
        self._data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self._data_dir, name)

    def size_bytes(self, name: str) -> int:
        path = table_path(self._data_dir, name)
        return FileSystem(self.spark, path).size_bytes(path)

    def spread_table(self, name: str, *key: str) -> DataFrame:
        """Read a table with enough partitions to run text processing on every core."""
        return rebalance_if_skewed(self.table(name), self.size_bytes(name), *key)

    def records(self) -> DataFrame:
        """Return the raw records of the first delivery."""
        return self.spread_table("purchase_lines", *POSITION_COLUMNS)

    @cached_property
    def clause_rows(self) -> list[Row]:
        return collect_ordered_clauses(self.table("clause_patterns"))

    @property
    def clauses(self) -> list[str]:
        """The boilerplate regexes in the order they are applied."""
        return [clause.regex for clause in self.clause_rows]

    def taxonomy(self, name: str) -> Taxonomy:
        return Taxonomy(self.table("taxonomy_files"), name)

    @cached_property
    def active(self) -> Taxonomy:
        """The active taxonomy."""
        return self.taxonomy(ACTIVE_TAXONOMY)

    @property
    def settings(self) -> LoadSettings:
        return LoadSettings(self.active.rules, self.clauses)

    def new_warehouse(self) -> Warehouse:
        return Warehouse(self.spark, new_scratch_path(self.spark, "warehouse"))

    def silver_rows(self, records: DataFrame | None = None) -> DataFrame:
        """Compute the silver rows for the records without classifying or writing them.

        Duplicates share an id, so records with a unique id skip the sort and shuffle.
        """
        unique_df, repeated_df, _ = split_repeated_keys(
            self.records() if records is None else records, ["id"]
        )
        valid_unique_df = validate(unique_df).filter("is_valid").drop("is_valid")
        return clean_panels(
            valid_unique_df.unionByName(keep_first(validate(repeated_df))), self.clauses
        )

    def gold_rows(self) -> DataFrame:
        """Compute the gold rows without classifying or writing them."""
        return self.silver_rows().filter(is_gold_eligible())

    def gold_tally(self, *columns: str) -> DataFrame:
        """Count gold rows by `panel_clean` and the given columns."""
        return aggregate_record_counts(self.records(), self.clauses, *columns)

    def classified_tally(self, *columns: str) -> DataFrame:
        """Return the `gold_tally` counts classified with the active taxonomy."""
        return classify_distinct(self.gold_tally(*columns), self.active.rules)

    @property
    def enrichment(self) -> EnrichmentSettings:
        """Settings with a classifier and an auditor that replay the directory's reply logs."""
        classifier = replayed_classifier(self.table("model_replies"), self.model_name)
        return EnrichmentSettings(
            classifier, replayed_auditor(self.table("audit_replies"))
        )

    @property
    def inducer(self) -> Model:
        """A model that answers induction requests by replaying the directory's reply log."""
        return replayed_inducer(self.table("induction_replies"))
