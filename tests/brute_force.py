"""Pure-Python reference implementations used to verify the Spark similarity functions and matchers."""

import csv
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

from twinsift.functions.text import WHITE_SPACE

MATCH_FIELDS = ("name", "address", "city")


@cache
def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return 1 - row[-1] / max(len(a), len(b), 1)


@cache
def jaro_winkler(a, b):
    if a == b:
        return 1.0
    match_window = max(max(len(a), len(b)) // 2 - 1, 0)
    matched_b_indices, matched_a_chars = set(), []
    for i, x in enumerate(a):
        for j in range(max(i - match_window, 0), min(i + match_window + 1, len(b))):
            if j not in matched_b_indices and b[j] == x:
                matched_b_indices.add(j)
                matched_a_chars.append(x)
                break
    m = len(matched_b_indices)
    if not m:
        return 0.0
    t = sum(x != b[j] for x, j in zip(matched_a_chars, sorted(matched_b_indices))) // 2
    jaro = (m / len(a) + m / len(b) + (m - t) / m) / 3
    prefix_len = max(p for p in range(min(4, len(a), len(b)) + 1) if a[:p] == b[:p])
    return jaro + 0.1 * prefix_len * (1 - jaro) if jaro > 0.7 else jaro


def words(text):
    return re.findall(f"[^{WHITE_SPACE}]+", text)


def _subsequence_ratio(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        prev_row, row = row, [0]
        for j, y in enumerate(b):
            row.append(prev_row[j] + 1 if x == y else max(prev_row[j + 1], row[-1]))
    return 2 * row[-1] / (len(a) + len(b))


@cache
def token_set(a, b):
    tokens_a, tokens_b = set(words(a)), set(words(b))
    if not tokens_a or not tokens_b:
        return 0.0
    shared = sorted(tokens_a & tokens_b)
    s, x, y = (
        " ".join(shared + sorted(diff))
        for diff in ((), tokens_a - tokens_b, tokens_b - tokens_a)
    )
    return max(
        _subsequence_ratio(s, x), _subsequence_ratio(s, y), _subsequence_ratio(x, y)
    )


@cache
def bigram_dice(a, b):
    bigrams_a, bigrams_b = (
        {text[i : i + 2] for i in range(max(len(text) - 1, 1))} for text in (a, b)
    )
    return 2 * len(bigrams_a & bigrams_b) / (len(bigrams_a) + len(bigrams_b))


SIMILARITIES = {
    "levenshtein_score": levenshtein,
    "jaro_winkler_score": jaro_winkler,
    "token_set_ratio_score": token_set,
}


def normalize_text(text):
    normalized = (text or "").strip(WHITE_SPACE).lower()
    return None if normalized in ("", "nan", "none") else normalized


def cleaned(records):
    rows = [
        {**record, **{field: normalize_text(record[field]) for field in MATCH_FIELDS}}
        for record in records
    ]
    return sorted(
        (row for row in rows if all(row[field] for field in MATCH_FIELDS)),
        key=lambda row: row["record_id"],
    )


def iter_record_pairs(records):
    for a, b in combinations(sorted(records, key=lambda row: row["record_id"]), 2):
        yield (a["record_id"], b["record_id"]), a, b


def mean_similarity(similarity_fn, a, b, weights=None):
    weights = weights or dict.fromkeys(MATCH_FIELDS, 1.0)
    return sum(
        similarity_fn(a[field], b[field]) * weight for field, weight in weights.items()
    ) / sum(weights.values())


def find_fuzzy_pairs(records, similarity_fn, weights=None, cut=0.8000000000000002):
    means = {
        pair: mean_similarity(similarity_fn, a, b, weights)
        for pair, a, b in iter_record_pairs(records)
    }
    return {pair: mean for pair, mean in means.items() if round(mean, 12) >= cut}


def passing(a, b, field, threshold=0.8):
    similarity = levenshtein(a[field], b[field])
    return similarity if round(similarity, 12) >= threshold else 0.0


def compute_rule_scores(a, b):
    """Return the fuzzy and graph scores that pass their default thresholds for a pair of cleaned records."""
    means = {
        name: mean_similarity(similarity_fn, a, b)
        for name, similarity_fn in SIMILARITIES.items()
    }
    scores = {
        name: round(mean, 4) for name, mean in means.items() if round(mean, 12) > 0.8
    }
    if all(passing(a, b, field) for field in MATCH_FIELDS):
        scores["graph_score"] = means["levenshtein_score"]
    return scores


def fuzzy_mean(scores):
    non_null_scores = [
        scores[name] for name in SIMILARITIES if scores.get(name) is not None
    ]
    return sum(non_null_scores) / len(non_null_scores) if non_null_scores else 0.0


def matching_blocking_rules(a, b):
    rules = {
        "name_city": lambda r: (r["name"], r["city"]),
        "address_city": lambda r: (r["address"], r["city"]),
        "stem_number": lambda r: (r["name"][:3], words(r["address"])[0]),
    }
    return [
        name
        for name, blocking_key in rules.items()
        if blocking_key(a) == blocking_key(b)
    ]


def majority_labels(labels):
    net_votes = Counter()
    for row in labels:
        if row["is_same"] is not None and row["record1_id"] != row["record2_id"]:
            net_votes[tuple(sorted((row["record1_id"], row["record2_id"])))] += (
                1 if row["is_same"] else -1
            )
    return {pair: votes > 0 for pair, votes in net_votes.items() if votes}


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def find_component_roots_and_depths(edges):
    """Map each node to its connected component's root (the smallest ID) and its BFS depth from that root."""
    adjacency, visited = build_adjacency(edges), {}
    for root in sorted(adjacency):
        frontier, depth = {root} - visited.keys(), 0
        while frontier:
            visited.update(dict.fromkeys(frontier, (root, depth)))
            frontier, depth = {
                dst for src in frontier for dst in adjacency[src] if dst not in visited
            }, depth + 1
    return visited


def area_under_roc(predictions):
    """Return the ROC AUC of ``(score, label)`` tuples: the probability that a positive outscores a negative."""
    positives = [s for s, label in predictions if label]
    negatives = [s for s, label in predictions if not label]
    return sum((p > n) + (p == n) / 2 for p in positives for n in negatives) / (
        len(positives) * len(negatives)
    )


def brier_score(predictions):
    return sum((score - label) ** 2 for score, label in predictions) / len(predictions)


def parse_uploaded_records(lines, columns=(*MATCH_FIELDS, "phone", "category")):
    """Parse uploads with Python's strict CSV reader, also rejecting quotes in unquoted fields, which it allows."""
    records, overall_id = [], 0
    for file_id in sorted({row["file_id"] for row in lines}):
        file_lines = sorted(
            (row["line_no"], row["line"] or "")
            for row in lines
            if row["file_id"] == file_id
        )
        texts = [text for _, text in file_lines if words(text)]
        header = next(
            csv.reader(
                [
                    text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
                    for text in texts[:1]
                ]
            ),
            [],
        )
        for record_id, text in enumerate(
            texts[1:] if set(MATCH_FIELDS) <= set(header) else [], 1
        ):
            overall_id += 1
            try:
                values = next(csv.reader([text], strict=True))
            except csv.Error:
                continue
            if '"' not in re.sub(r'(^|,)"([^"]|"")*"', "", text):
                fields = dict(reversed(list(zip(header, values))))
                ids = {
                    "file_id": file_id,
                    "record_id": record_id,
                    "overall_id": overall_id,
                }
                records.append(
                    ids | {column: fields.get(column) or None for column in columns}
                )
    return records


def build_match_edges(pair_rows, known_ids):
    """Return the edge weight (highest score) for each matched pair of distinct known records."""
    edge_weights = {}
    for row in pair_rows:
        pair = tuple(sorted({row["record1_id"], row["record2_id"]} & known_ids))
        score = row["final_score"]
        if len(pair) == 2 and (row["is_match"] or "").lower() == "true":
            edge_weights[pair] = max(
                edge_weights.get(pair, 0.0), score if score == score else 0.0
            )
    return edge_weights
