"""Brute-force reference implementations of the corpus operators, used as test oracles."""

import hashlib
import math
import re
import struct
from collections import Counter
from itertools import combinations

import xxhash


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def url_verdict(url: str | None, rules: list[tuple[str, str, str]]) -> tuple:
    after_scheme = (url or "").partition("://")[2]
    host = re.match("[^/?#]*", after_scheme)[0]
    host, path = ascii_lower(host), re.match("[^?#]*", after_scheme[len(host) :])[0]
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if (host == rule_host or host.endswith(f".{rule_host}"))
        and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def simhash(text: str | None, shingle_words: int = 4) -> int:
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - shingle_words, 0) + 1) if words else []
    shingles = (" ".join(words[start : start + shingle_words]) for start in starts)
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_hamming_pairs(values: list[int], max_distance: int) -> list[tuple[int, int]]:
    pairs = combinations(set(values), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def simhash_groups(
    rows: list[tuple], max_distance: int = 4, shingle_words: int = 4
) -> list[tuple]:
    fingerprints = [simhash(text, shingle_words) for _, text in rows]
    roots = connected_components(
        fingerprints, find_hamming_pairs(fingerprints, max_distance)
    )
    ids_by_root: dict[int, list[int]] = {root: [] for root in roots.values()}
    for (doc_id, _), value in zip(rows, fingerprints):
        ids_by_root[roots[value]] += [doc_id] * (doc_id is not None)
    return [
        (row[0], value, min(ids_by_root[roots[value]], default=None))
        for row, value in zip(rows, fingerprints)
    ]


def base_signals(text: str | None) -> tuple:
    words = split_words(text)
    lines = (text or "").split("\n")
    trigram_counts = Counter(
        tuple(words[start : start + 3]) for start in range(len(words) - 2)
    )
    repeated_word_count = sum(
        any(
            trigram_counts[tuple(words[start : start + 3])] > 1
            for start in range(max(n - 2, 0), n + 1)
        )
        for n in range(len(words))
    )
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(
            bool(split_words(line)) and line in lines[:n]
            for n, line in enumerate(lines)
        ),
        repeated_word_count,
        len(words) < 50 or 100 * repeated_word_count > 50 * len(words),
    )


def contamination(
    text: str | None, items: list[tuple], ngram_size: int = 10
) -> tuple[int, set, list]:
    """Return the word count, contaminated word positions and IDs of matching benchmark items."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        width = min(len(item), ngram_size)
        ngrams = {
            tuple(item[start : start + width]) for start in range(len(item) - width + 1)
        }
        for start in range(len(words) if item else 0):
            if tuple(words[start : start + width]) in ngrams:
                matched_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), matched_positions, sorted(matched_ids - {None})


def remove_shared_lines(
    rows: list[tuple], min_documents: int = 10, min_chars: int = 1
) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_freq = Counter(
        k
        for _, text in set(rows)
        for k in set(map(normalize, (text or "").split("\n")))
    )
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            x
            for x in lines
            if len(normalize(x)) < min_chars or doc_freq[normalize(x)] < min_documents
        ]
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return results


def mix_targets(
    sizes: dict, weights: list[int], budget_fraction: float, max_repeats: int
) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weight_by_name = {name: weights[n % len(weights)] for n, name in enumerate(names)}
    capped: dict = {}
    while uncapped := [name for name in names if name not in capped]:
        remaining_budget = budget_fraction * sum(sizes.values()) - sum(capped.values())
        targets = {
            name: remaining_budget
            * weight_by_name[name]
            / sum(map(weight_by_name.get, uncapped))
            for name in uncapped
        }
        newly_capped = {
            n: max_repeats * sizes[n]
            for n in uncapped
            if targets[n] > max_repeats * sizes[n]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped
    return capped


def hard_negatives(rows: list[tuple], anchors, scale: int = 256) -> list[tuple]:
    vectors = {n: [math.floor(scale * x) for x in vector] for n, vector, _ in rows}
    labels = {n: label for n, _, label in rows}
    triplets = []
    for anchor in anchors:
        scores = {
            n: sum(x * y for x, y in zip(vectors[anchor], vectors[n])) for n in vectors
        }
        ranked = sorted(vectors.keys() - {anchor}, key=lambda n: (-scores[n], n))
        negatives = [n for n in ranked if labels[n] != labels[anchor]]
        for positive in [n for n in ranked if labels[n] == labels[anchor]][:5]:
            positive_score = scores[positive]
            hard_ids = [
                n
                for n in negatives
                if 80 * positive_score <= 100 * scores[n] <= 100 * positive_score
            ][:5]
            triplets += [
                (anchor, positive, rank, n, positive_score, scores[n])
                for rank, n in enumerate(hard_ids, 1)
            ]
    return triplets


def fill_in_middle(doc_id: int | None, text: str | None) -> tuple:
    """Return (token count, FIM format, prefix length, middle length, output text)."""
    text = text or ""
    tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).digest()
    draws = struct.unpack(">4I", digest[:16])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    start, end = sorted(draw % (len(tokens) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (tokens[:start], tokens[start:end], tokens[end:])
    )
    if draws[3] % 100 < 80:
        return (
            len(tokens),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(tokens),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def toxicity_score(text: str, weights: dict[int, float], bias: float) -> float:
    def hash_ngram(ngram: str) -> int:
        value = (ord(ngram[0]) + 1) * 0x9E3779B1
        for character in ngram[1:]:
            value = (value ^ ord(character)) * 0x9E3779B1
        return value % 2**32 >> 8

    padded = f" {' '.join(text.lower().split())} "
    passages = [set() for _ in range(math.ceil(len(padded) / 2000))]
    for length in range(3, 9):
        for start in range(len(padded) - length + 1):
            if " " not in (ngram := padded[start : start + length])[1:-1]:
                passages[start * len(passages) // len(padded)].add(hash_ngram(ngram))
    passage_odds = [
        math.exp(bias + sum(weights.get(ngram, 0) for ngram in ngrams))
        for ngrams in passages
    ]
    odds = math.sqrt(sum(value**2 for value in passage_odds) / len(passage_odds))
    return odds / (1 + odds)
