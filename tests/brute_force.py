"""Brute-force reference implementations of the library's logic, used as test oracles."""

import gzip
import hashlib
import re
import unicodedata
import zlib
from collections import Counter
from functools import cache
from itertools import combinations

from spendsift.columns import RECORD_FIELDS, UNCLASSIFIED
from spendsift.functions.panel import LEADING_PHRASES, TRAILING_PHRASES
from spendsift.functions.text import NULL_MARKERS
from spendsift.functions.units import UNITS

compile_cached = cache(re.compile)


def base_cleaning_stages(text: str) -> tuple[str, str, str, str]:
    lowered = text.lower()
    unaccented = "".join(
        part
        for character in lowered
        for part in unicodedata.normalize("NFD", character)
        if unicodedata.category(part) != "Mn"
    )
    stripped = "".join(
        c if unicodedata.category(c)[0] in "LN" or c.isspace() or c in "_°/.-" else " "
        for c in unaccented.translate(str.maketrans("⁰¹²³⁴⁵⁶⁷⁸⁹", "0123456789"))
    )
    return lowered, unaccented, stripped, " ".join(stripped.split())


def normalize_units(text: str) -> str:
    def normalize_match(match: re.Match) -> str:
        return "".join(match[0].lower().split()).replace("to", "tb")

    for pattern in (rf"\d+\s*({'|'.join(UNITS)})", r"[dp]n\s*\d+", r"\d+\s*to"):
        text = re.sub(rf"(?i)(?<!\w){pattern}(?!\w)", normalize_match, text)
    return text


def remove_boilerplate(text: str, clauses) -> str:
    for clause in clauses:
        text = re.compile(clause, re.IGNORECASE).sub(" ", text)
    return re.sub(" ([,;.:-]) ?", r"\1 ", re.sub(r"[\s*]+", " ", text)).strip(" ,;.:-")


def clean_designation(text: str | None) -> str | None:
    cleaned = normalize_units(base_cleaning_stages(text or "")[-1])
    return None if cleaned in NULL_MARKERS else cleaned


def clean_panel(text: str | None, clauses=()) -> str | None:
    text = remove_boilerplate(base_cleaning_stages(text or "")[-1], clauses)
    for phrase in LEADING_PHRASES:
        if prefix_match := re.match(f"{phrase} ", text):
            text = text[prefix_match.end() :]
    for phrase in TRAILING_PHRASES:
        suffix_pattern = re.compile(phrase.replace(r"\p{Nd}", r"\d"))
        suffix_starts = (
            i
            for i, c in enumerate(text)
            if c == " " and suffix_pattern.fullmatch(text, i + 1)
        )
        text = text[: next(suffix_starts, None)]
    text = normalize_units(text)
    return None if text in NULL_MARKERS else text


def classify(panel: str | None, rules) -> tuple:
    """Return the panel's rule priority, canonical name and five category levels."""
    if panel is None:
        return (None,) * 7
    matching_rules = (
        rule for rule in rules if compile_cached(rule.regex).search(panel)
    )
    candidates = [
        (rule.priority, rule.canonical, *rule.levels) for rule in matching_rules
    ]
    return min(candidates, default=(None, panel, *[UNCLASSIFIED] * 5))


def fingerprint(record_id: str | None, designation: str | None) -> str | None:
    """Return the record's SHA-256 row hash, or None if the record is invalid."""
    cleaned = clean_designation(designation)
    if cleaned and record_id and not record_id.isspace():
        return hashlib.sha256(f"{record_id}|{cleaned}".encode()).hexdigest()
    return None


def parse_export(
    file_name: str, content: bytes
) -> tuple[str, list[str] | None, list[dict] | None]:
    """Parse a gzipped CSV export character by character into (status, header, records)."""
    if not file_name.endswith(".csv.gz"):
        return "ignored", None, None
    try:
        text = gzip.decompress(content or b"?").decode("utf-8-sig")
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        return "unreadable", None, None

    rows, row, value, state = [], [], "", "line start"
    for char in [*re.findall(r"(?s)\r\n|.", text), "\n"]:
        if state == "quoted":
            state, value = ("closed", value) if char == '"' else (state, value + char)
        elif char == '"' and state != "plain":
            state, value = "quoted", value + '"' * (state == "closed")
        elif char == ";":
            row, value, state = [*row, value], "", "field start"
        elif not char.endswith("\n"):
            state, value = "plain", value + char
        elif state != "line start":
            rows.append([*row, value])
            row, value, state = [], "", "line start"
    quotes_closed = state != "quoted"

    header = rows[0] if rows else []
    if (rows or quotes_closed) and not set(RECORD_FIELDS) <= set(header):
        return "missing_columns", None, None
    if not quotes_closed or any(len(row) > len(header) for row in rows):
        return "malformed", None, None
    return (
        "ok",
        header,
        [dict(zip(header, row + [""] * len(header))) for row in rows[1:]],
    )


class ReferenceSilver:
    """In-memory silver model: maps each fingerprint to its record and the load that inserted it."""

    def __init__(self):
        self.files: dict[str, list[str | None]] = {}
        self.rows: dict[str, tuple[str, int, int]] = {}

    def deliver(self, load_number: int, changed_files: dict[str, list[dict]]) -> None:
        for name, records in changed_files.items():
            self.files[name] = [fingerprint(r["id"], r["designation"]) for r in records]
        self.rows = {
            key: row for key, row in self.rows.items() if row[0] not in changed_files
        }
        for name in sorted(self.files):
            for row_seq, row_hash in enumerate(self.files[name], 1):
                if row_hash:
                    self.rows.setdefault(row_hash, (name, row_seq, load_number))


def are_variants(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) < 5 or len(longer) - len(shorter) > 1:
        return False
    diff_idx = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    skip = len(shorter) == len(longer)
    edited_chars = longer[diff_idx] + shorter[diff_idx : diff_idx + skip]
    return shorter[diff_idx + skip :] == longer[diff_idx + 1 :] and not set(
        edited_chars
    ) & set("0123456789")


def group_variants(row_counts: dict[str, int]) -> list[dict]:
    group_by_panel = {panel: frozenset([panel]) for panel in row_counts}
    for left, right in combinations(row_counts, 2):
        if are_variants(left, right):
            merged = group_by_panel[left] | group_by_panel[right]
            group_by_panel.update(dict.fromkeys(merged, merged))
    return [
        {
            "panel_clean": panel,
            "row_count": row_counts[panel],
            "leader": min(group, key=lambda member: (-row_counts[member], member)),
            "group_panels": len(group),
            "group_rows": sum(map(row_counts.get, group)),
        }
        for panel, group in group_by_panel.items()
    ]


def suggest_rules(
    row_counts: dict[str, int], rules, threshold: float = 0.6
) -> list[dict]:
    trigrams = {p: {f" {p} "[i : i + 3] for i in range(len(p))} for p in row_counts}
    classifications = {panel: classify(panel, rules) for panel in row_counts}
    candidates = [
        panel
        for panel in row_counts
        if classifications[panel][0] and row_counts[panel] >= 5
    ]
    suggestions = []
    for panel in (panel for panel in row_counts if not classifications[panel][0]):
        panel_trigrams = trigrams[panel]
        scores = {
            c: len(panel_trigrams & trigrams[c]) / len(panel_trigrams | trigrams[c])
            for c in candidates
        }
        nearest = min(
            candidates, key=lambda c: (-scores[c], -row_counts[c], c), default=None
        )
        if nearest and scores[nearest] >= threshold:
            suggestions.append(
                {
                    "panel_clean": panel,
                    "row_count": row_counts[panel],
                    "nearest_panel": nearest,
                    "similarity": scores[nearest],
                    "suggested_canonical": classifications[nearest][1],
                }
            )
    return suggestions


def keyword_cover(
    row_counts: dict[str, int], rules, max_keywords: int = 20
) -> list[tuple]:
    uncovered = {panel for panel in row_counts if not classify(panel, rules)[0]}
    selected = []
    while len(selected) < max_keywords:
        gains = Counter()
        for panel in uncovered:
            gains.update(
                {word: row_counts[panel] for word in panel.split(" ") if len(word) >= 5}
            )
        if not gains:
            break
        keyword = min(gains, key=lambda word: (-gains[word], word))
        covered = {panel for panel in uncovered if keyword in panel.split(" ")}
        uncovered -= covered
        remaining_rows = sum(map(row_counts.get, uncovered))
        selected.append(
            (len(selected) + 1, keyword, gains[keyword], len(covered), remaining_rows)
        )
    return selected
