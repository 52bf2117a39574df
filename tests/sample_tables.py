"""Small vendor tables covering edge cases. All names, replies and corrupted lines are synthetic test data."""

import json
import random
from datetime import UTC, datetime, timedelta
from math import nan

import pyarrow as pa
import pyarrow.parquet as pq

START_TIME = datetime(2024, 3, 1, tzinfo=UTC)
HUGE_ID = 2**62 + 1
ID = pa.int64()
TEXT = pa.string()
SCORE = pa.float64()
TIME = pa.timestamp("us", "UTC")
VENDOR_FIELDS = dict.fromkeys(["name", "address", "city", "phone", "category"], TEXT)
PAIR_FIELDS = {"record1_id": ID, "record2_id": ID}
SCORE_TYPES = [
    "levenshtein_score",
    "jaro_winkler_score",
    "token_set_ratio_score",
    "graph_score",
    "exact_score",
]
WEIGHT_COLUMNS = [
    "fuzzy_weight",
    "levenshtein_weight",
    "jaro_winkler_weight",
    "token_set_ratio_weight",
]
SCHEMAS = {
    "vendor_records": {"record_id": ID, **VENDOR_FIELDS, "updated_at": TIME},
    "vendor_feed": {
        "change_id": ID,
        "record_id": ID,
        "change_type": TEXT,
        **VENDOR_FIELDS,
        "changed_at": TIME,
        "arrived_at": TIME,
    },
    "upload_lines": {"file_id": ID, "line_no": pa.int32(), "line": TEXT},
    "matcher_scores": {
        **PAIR_FIELDS,
        "score_type": TEXT,
        "score": SCORE,
        "source": TEXT,
        "scored_at": TIME,
    },
    "prior_results": {
        **PAIR_FIELDS,
        "final_score": SCORE,
        "is_match": TEXT,
        **dict.fromkeys(SCORE_TYPES, SCORE),
    },
    "payload_lines": {"payload_id": ID, "queued_at": TIME, "line": TEXT},
    "review_replies": {
        "reply_id": ID,
        "payload_id": ID,
        **PAIR_FIELDS,
        "replied_at": TIME,
        "reply_text": TEXT,
    },
    "pair_labels": {"label_id": ID, **PAIR_FIELDS, "is_same": pa.bool_()},
    "run_log_lines": {"run_id": ID, "line_no": pa.int32(), "line": TEXT},
    "ensemble_settings": {
        "setting_id": ID,
        "use_advanced": pa.bool_(),
        "aggregation_method": TEXT,
        **dict.fromkeys(["ensemble_threshold", *WEIGHT_COLUMNS], SCORE),
        "required_votes": pa.int32(),
    },
}

NOTE = "ask at the side gate for the keys and leave all parcels with the night porter of the old mill"
EDGE_CASE_VENDORS = [
    (
        "Blue Heron Caf\N{LATIN SMALL LETTER E WITH ACUTE}",
        "12 Mill Road",
        "Oslo",
        "555-0100",
        "cafes",
    ),
    (
        "Blue Heron Cafe\N{COMBINING ACUTE ACCENT}",
        "12, Mill Road",
        "OSLO\n",
        " 555-0100 ",
        "Cafes",
    ),
    ("\t Blue  Heron Cafe\xa0", "12 Mill Road", "Oslo", None, " "),
    (None, "1 Elm St", "Oslo", "n/a", None),
    (" NaN ", "1 Elm St", "Oslo", "n/a", "None"),
    ("null", "N/A", "unknown", "", ""),
    ("NULL", "n/a", "Unknown", None, "nan"),
    ("Пекарня Луна", "5 Нева", "Тверь", "1", None),
    ("Пекарня Лунa", "5 Нева", "Тверь", "1", None),
    ("🥐🥐", "#", "!", "x", None),
    ("🥐🥐", "#", "!", "X", None),
    ('Say "Hi", Ltd', "2 Back\\Slash\nLane", "Oslo", "007", "a_x000D_b <&>"),
    (f"Mill Dairy - {NOTE}", f"3 Weir Way {NOTE} {NOTE}", "Oslo", None, None),
    (f"Mil Dairy - {NOTE}s", f"3 Weir Wy {NOTE} {NOTE[:70]}", "Tromso", None, None),
    (f"Mill Dairy - {NOTE[:66]}", "3 Weir Way", "Oslo", None, None),
    (f"Mill Dairy - {NOTE[:72]}", "3 Weir Way", "Osl", None, None),
    ("abcde", "fghij", "klmno", None, None),
    ("abcdx", "fghix", "klmnx", None, None),
    ("Ashcraft", "1 Pfister", "Tymczak", None, None),
    ("Ashcroft", "2 Pister", "Tymsak", None, None),
]

VALID_REPLY = '{"llm_verdict": "match", "llm_explanation": "Same door."}'
REPLY_TEXTS = [
    *[
        VALID_REPLY,
        f"Compared.\n```json\n{VALID_REPLY}\n```\nDone.",
        VALID_REPLY.replace("match", "no_match"),
    ]
    * 4,
    f'```json{VALID_REPLY}``` or ```json\n{{"llm_verdict": "unsure", "llm_explanation": ""}}```',
    '{"llm_verdict": "Match", "llm_explanation": null}',
    '{"llm_verdict": null, "llm_explanation": ["a", {"b": 1}]}',
    '{"llm_verdict": "match", "llm_verdict": true, "llm_explanation": 0.5}',
    '{"llm_verdict": "match"}',
    VALID_REPLY.replace('"', "'"),
    VALID_REPLY.replace("}", ",}"),
    f"{VALID_REPLY} junk }}",
    f"{VALID_REPLY}{VALID_REPLY}",
    f"[{VALID_REPLY}]",
    f"```JSON\n{VALID_REPLY}\n```",
    "\xa0" + "🥐 no idea " * 40,
    "",
    None,
]


def _random_word(rng):
    return "".join(
        rng.choice("bdklmprst") + rng.choice("aeiou") for _ in range(rng.randint(2, 4))
    )


def _add_random_typo(text, rng):
    position = rng.randrange(len(text))
    words = text.split()
    variants = [
        text[:position] + text[position + 1 :],
        text[:position] + rng.choice("aexé") + text[position:],
        text[:position] + "zz" + text[position + 2 :],
        " ".join(words[::-1]),
        " ".join(words[:-1] or words),
        f"{text} Co.",
        f" {text.upper()}\t",
    ]
    return rng.choice(variants) if rng.random() < 0.5 else text


def _generate_vendors(rng):
    cities = ["Port Marlow"] * 4 + [
        "Port Barlow",
        "Lake Junction",
        "Pine Junction",
        "Ely",
        "Oslo",
    ]
    rows = []
    for _ in range(55):
        name = f"{_random_word(rng).title()} {rng.choice(['Pharmacy', 'Print Works', 'Dairy'])}"
        address = f"{rng.randint(1, 300)} {_random_word(rng).title()} {rng.choice(['Road', 'St'])}"
        city = rng.choice(cities)
        phone = f"555-{rng.randint(1000, 9999)}"
        for _ in range(rng.choice([1, 1, 2, 3, 5])):
            texts = [_add_random_typo(text, rng) for text in (name, address, city)]
            rows.append(
                (
                    *texts,
                    rng.choice([phone, phone, phone.replace("-", "."), None, "n/a"]),
                    rng.choice(["trades", None]),
                )
            )
    rows += [rows[0]] * 6 + EDGE_CASE_VENDORS
    ids = [-7, 0, HUGE_ID, *rng.sample(range(1, 900), len(rows) - 3)]
    return [
        (id_, *row, rng.choice([None, START_TIME, START_TIME + timedelta(days=9)]))
        for id_, row in zip(ids, rows)
    ]


def _generate_change_feed(rng, vendors):
    rows = []
    for change_id in range(150):
        record_id, *values, _ = rng.choice(vendors[:25] if change_id % 2 else vendors)
        if values[0] and rng.random() < 0.3:
            values[0] = _add_random_typo(values[0], rng)
        record_id = rng.choice(
            [record_id] * 5 + [vendors[0][0], 1000 + change_id, 1000 + change_id, None]
        )
        change_type = rng.choice(["upsert"] * 9 + ["delete", "delete", "UPSERT", None])
        changed_at = START_TIME + timedelta(
            days=rng.choice([0, 2, 7, 9, 16]), microseconds=rng.choice([0, 0, 1])
        )
        rows.append(
            (
                change_id,
                record_id,
                change_type,
                *values,
                changed_at if change_id % 17 else None,
                START_TIME + timedelta(hours=change_id),
            )
        )
    return rows + rows[::9]


def _generate_uploads(vendors):
    def to_csv(values):
        return ",".join(
            '"' + (value or "").replace('"', '""').replace("\n", " ") + '"'
            for value in values
        )

    edge_cases = [
        "",
        None,
        " \t",
        'Open,"quote',
        'In"side,1 Elm St,Oslo',
        '"Closed"late,1 Elm St,Oslo',
        "Short,2 Elm St",
    ]
    edge_cases += [
        'NaN,"",null, 007 ,a,surplus',
        ",,",
        "Twin,3 Elm St,Oslo",
        "Twin,3 Elm St,Oslo",
    ]
    files = {
        10: [
            "\N{ZERO WIDTH NO-BREAK SPACE}name,address,city,phone,category",
            *edge_cases,
            *[to_csv(v[1:6]) for v in vendors[:40]],
        ],
        9: [
            " ",
            '"city",remark,"name",address,name',
            *[to_csv([v[3], "x", v[1], v[2], "y"]) for v in vendors[-45:]],
        ],
        -1: ["name,address,city"],
        3: ["Name,Address,City", "Twin,3 Elm St,Oslo", "Twin,3 Elm St,Oslo"],
        4: ["name,address,town", "Twin,3 Elm St,Oslo"],
        5: [None],
        11: ["name,address,city", "Twin,3 Elm St,Oslo"],
    }
    return [
        (file_id, 2 * i + 1, text)
        for file_id, lines in files.items()
        for i, text in enumerate(lines)
    ][::-1]


def _generate_pairs(rng, ids):
    """Generate id pairs covering a chain, a hub, small components, reversed pairs, self-pairs and unknown ids."""
    pairs = [*zip(ids[:30], ids[1:31]), *[(ids[40], other) for other in ids[41:75]]]
    pairs += [
        tuple(rng.sample(ids[start : start + 5], 2))
        for start in range(60, len(ids) - 5, 4)
        for _ in range(4)
    ]
    pairs += [pair[::-1] for pair in pairs[::8]] + [
        (ids[40], ids[40]),
        (ids[3], 5000),
        (5000, ids[90]),
    ]
    return list(dict.fromkeys(pairs))


def _score(rng):
    return rng.choice(
        [0.2, 0.7, 0.75, 0.85, 0.95, 1.0, nan, *[round(rng.uniform(0.6, 1), 4)] * 6]
    )


def _generate_payloads(rng, pairs, vendors):
    records = {
        v[0]: {
            key: nan if value is None else value
            for key, value in zip(VENDOR_FIELDS, v[1:6])
        }
        for v in vendors
    }
    lines = []
    for a, b in pairs:
        scores = {
            "final_score": _score(rng),
            "graph_score": nan,
            "levenshtein_score": 1,
        }
        payload = {
            "record1": records.get(a, {}),
            "record2": records.get(b, {}),
            "scores": scores,
        }
        lines.append(
            json.dumps(
                payload | {"metadata": {"record1_id": str(a), "record2_id": str(b)}},
                ensure_ascii=a % 2,
            )
        )
    valid_json = '{"record1": {"name": "NaN \\" NaN", "record_id": 1}, "scores": {"final_score": 0.8, "graph_score": "0.9"}}'
    edge_cases = [
        valid_json,
        f"\xa0{valid_json}\n",
        valid_json[:40],
        valid_json * 2,
        f"{valid_json},{valid_json}",
        f"{valid_json}] x",
        f"[{valid_json}]",
        "{}",
        "7",
        "",
        None,
    ]
    edge_cases += [
        '{"scores": {"final_score": "NaN"}}',
        '{"record1": [1], "record2": "x", "scores": {"final_score": 0.7}}',
    ]
    return [
        (i, START_TIME + timedelta(minutes=i), line)
        for i, line in enumerate(lines + edge_cases)
    ]


def _generate_replies(rng, pairs):
    rows = []
    for payload_id, pair in enumerate(pairs):
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            ids = rng.choice([pair] * 4 + [pair[::-1], (pair[0], None)])
            replied_at = START_TIME + timedelta(
                minutes=payload_id + rng.choice([-1, 0, 5, 5, 60, 61])
            )
            rows.append(
                (
                    len(rows),
                    payload_id,
                    *ids,
                    replied_at,
                    REPLY_TEXTS[len(rows) % len(REPLY_TEXTS)],
                )
            )
    return rows + rows[::7]


def _generate_logs():
    runs = {
        1: [
            "2024-03-01 09:15:02,117 - INFO - Loaded input (a -> 1 rows, b.csv) -> 25 rows, 5 columns",
            "2024-03-01 09:15:03,000 - INFO - Data load completed in 1.50s",
            "2024-03-01 09:15:04,000 - INFO - Data load completed in 2s",
            "2024-03-01 09:15:05,000 - WARNING - Slow - still going",
            "2024-03-01 09:15:06,000 - INFO - Preprocessing completed in 3.25s",
            "2024-03-01 09:15:07,000 - INFO - [levenshtein] Completed 30000000000 comparisons. Kept 3",
            "2024-03-01 09:15:08,000 - INFO - Matcher execution completed in 9.75s",
            "2024-03-01 09:15:01,000 - INFO - Fuzzy matcher found 7 matched pairs; done",
        ],
        2: [
            "Generated ensemble output with 13 rows.",
            "2024-02-30 10:00:00,000 - ERROR - Data load completed in 1.00s",
            "2024-03-31 02:30:00,000 - ERROR - Completed 5 comparisons.",
            "2024-03-31 24:00:00,000 - INFO - Completed 99999999999999999999 comparisons.",
            "2024-03-31 03:00:00,000 - INFO - Preprocessing completed in 4.00s",
            "2024-03-31 03",
        ],
        3: [None, "", "Completed 8 comparisons"],
    }
    rows = [
        (run_id, line_no, line)
        for run_id, lines in runs.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return rows[::-1] + rows


def build_tables(seed=7):
    """Build every sample table as a list of dicts, keyed by table name."""
    rng = random.Random(seed)
    vendors = _generate_vendors(rng)
    ids = [vendor[0] for vendor in vendors]
    pairs = _generate_pairs(rng, ids)
    scores = [
        (
            *rng.choice([pair, pair[::-1]]),
            score_type,
            rng.choice([None, *[_score(rng)] * 9]),
            "some_matcher",
            scored_at,
        )
        for pair in pairs[10:]
        for score_type in rng.choices(
            [*SCORE_TYPES, "ml_score", "geo_score", "Geo_score"], k=rng.randint(1, 6)
        )
        for scored_at in [START_TIME + timedelta(minutes=rng.randrange(300))]
    ]
    match_flags = ["True"] * 8 + ["TRUE", "true", "False", "1", "True ", None]
    labeled_pairs = [
        *zip(ids, ids[1:]),
        *zip(ids[2:], ids),
        (ids[0], ids[0]),
        (ids[0], 5000),
    ]
    address_prefixes = {
        vendor[0]: (vendor[2] or "").strip().lower()[:4] for vendor in vendors
    }
    labels = [
        (a, b, address_prefixes[a] == address_prefixes.get(b)) for a, b in labeled_pairs
    ]
    labels += [(b, a, rng.choice([True, False, None])) for a, b, _ in labels[::6]] + [
        (ids[0], ids[50], None)
    ]
    labels += [
        (ids[2], ids[60], True),
        (ids[60], ids[100], True),
        (ids[100], ids[2], False),
    ]
    rows = {
        "vendor_records": vendors,
        "vendor_feed": _generate_change_feed(rng, vendors),
        "upload_lines": _generate_uploads(vendors),
        "matcher_scores": scores + scores[::5],
        "prior_results": [
            (
                *pair,
                _score(rng),
                "True" if i < 30 else rng.choice(match_flags),
                *[_score(rng) for _ in range(4)],
                None,
            )
            for i, pair in enumerate(pairs)
        ],
        "payload_lines": _generate_payloads(rng, pairs, vendors),
        "review_replies": _generate_replies(rng, pairs),
        "pair_labels": [(label_id, *label) for label_id, label in enumerate(labels)],
        "run_log_lines": _generate_logs(),
        "ensemble_settings": [
            (1, None, "median", None, 0.4, 0.4, None, None, None),
            (2, True, None, 0.8, 0.6, 0.3, 0.05, 0.25, None),
            (3, True, "weighted_average", 0.8, 0.6, 0.5, 0.1, 0.4, None),
            (4, True, "weighted_average", None, None, 0.0, 0.0, 0.0, None),
            (5, True, "max_score", 0.95, None, None, None, None, None),
            (6, True, "min_score", 0.7, None, None, None, None, None),
            (7, True, "majority_vote", 0.85, None, None, None, None, None),
            (8, True, "majority_vote", None, None, None, None, None, 2),
            (9, True, "Max_Score", None, None, None, None, None, None),
            (10, True, "simple", None, 0.4, None, None, None, None),
        ],
    }
    return {
        name: [dict(zip(SCHEMAS[name], row)) for row in rows[name]] for name in SCHEMAS
    }


def write_table(name, rows, path):
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name])), path)


def write_tables(tables, data_dir):
    """Write the tables to a directory as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        write_table(name, tables.get(name, []), data_dir / f"{name}.parquet")
    return str(data_dir)
