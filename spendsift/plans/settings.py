"""Configuration for the load and enrichment jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from spendsift.defaults import AUDIT_THRESHOLD, BATCH_ROWS, MAX_TOKENS, MIN_PANEL_ROWS
from spendsift.model.clients import Model
from spendsift.sources.raw_files import SEPARATOR
from spendsift.sources.taxonomy import Rule


@dataclass(frozen=True)
class LoadSettings:
    """Settings for loading raw files into the warehouse.

    `rules` classify panels, and `clauses` are the boilerplate patterns removed from them.

    Bronze is stored in batches of `batch_rows`, so keep this value fixed for a given warehouse.
    Every file in the raw directory is read to compute its checksum; if `modified_after` is set,
    only files modified after that time are read. Input files are committed in groups of about
    `rows_per_commit` records. Silver data files hold about `rows_per_file` rows, or fewer if a task
    could not sort that many in memory.
    """

    rules: Sequence[Rule] = ()
    clauses: Sequence[str] = ()
    batch_rows: int = BATCH_ROWS
    max_tokens: int = MAX_TOKENS
    separator: str = SEPARATOR
    modified_after: datetime | None = None
    rows_per_commit: int = 1_000_000_000
    rows_per_file: int = 1_000_000


@dataclass(frozen=True)
class EnrichmentSettings:
    """Settings for enriching panels with the `classifier` and `auditor` models.

    A panel needs at least `min_rows` rows to qualify for a model call. `audit_threshold` is the
    confidence threshold that determines which results are audited.

    Calls are made in batches of `calls_per_wave`. Each batch's audited results are cached before
    the next batch starts, so an interrupted job repeats at most one batch.
    """

    classifier: Model
    auditor: Model
    min_rows: int = MIN_PANEL_ROWS
    audit_threshold: float = AUDIT_THRESHOLD
    calls_per_wave: int = 100_000
