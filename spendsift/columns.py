"""Column names and constants shared across the library.

A *panel* is the short, often repeated label of a purchase, and a *designation* is its free-text
description. A *canonical* is the group that panels are merged into; it has a category path of five
levels, from broad domain to specification.
"""

UNCLASSIFIED = "Non classé"
PATH_SEPARATOR = " > "

# A record's source position. Also the sort order that picks the first record when deduplicating.
POSITION_COLUMNS = ("raw_file", "row_seq")
RECORD_FIELDS = ("id", "panel", "designation")

# Level names used in rules and model results, and the matching columns of classified rows.
LEVELS = ("l1", "l2", "l3", "l4", "l5")
CATEGORY_COLUMNS = tuple(f"category_{level}" for level in LEVELS)
CLASSIFICATION_COLUMNS = ("panel_canonical", *CATEGORY_COLUMNS)
CLASSIFICATION_SCHEMA = ", ".join(
    f"{column} string" for column in CLASSIFICATION_COLUMNS
)

SILVER_COLUMNS = (
    *POSITION_COLUMNS,
    *RECORD_FIELDS,
    "designation_clean",
    "panel_clean",
    "row_hash",
    "source_file",
    "run_id",
    "token_count",
    *CLASSIFICATION_COLUMNS,
)
GOLD_COLUMNS = (
    "id",
    "designation_clean",
    "panel_clean",
    *CLASSIFICATION_COLUMNS,
    "token_count",
    "row_hash",
    "source_file",
    "run_id",
)
GOLD_SORT_COLUMNS = ("panel_clean", "token_count", "row_hash")
