"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import math
import random
import string
from itertools import product

import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_rows
from twinsift.llm import queries
from twinsift.llm.automata import infer_automaton
from twinsift.llm.format_examples import (
    LABELLED_SCHEMA,
    build_format_examples,
    generate_examples,
)
from twinsift.llm.secret_scan import (
    build_corpus_scanner,
    learn_formats,
    redact_secrets,
    scan_secrets,
)
from twinsift.session import create_small_dataframe

HEX = "0123456789abcdef01234567"
BARE_TOKEN = next(
    value
    for kind, _, value in generate_examples(1, seed=9)
    if kind == "repository_token"
)
EXPECTED_RULE_FINDINGS = {
    f'é🫠 TOKEN = "{HEX}"': "assign:3:36,hex:12:36",
    "api_key':'abcdef Passwd=short secret:  longer.": "assign:0:16,assign:30:46",
    "token: token: swallowed": "",
    "toKen=kelvin token\t=tabbed": "",
    f"AKIA{'Z' * 15} xAKIA{'Z' * 16}x": "access:21:41",
    f"{HEX[1:]} z{HEX}f": "hex:25:50",
    "word " * 50_000 + HEX: "hex:250000:250024",
    "": "",
    None: "",
}


def reference_secret_scan(text):
    """Compute the expected rule-based findings without using regular expressions."""
    lowercase_text = text.encode().lower().decode()

    def skip_chars(pos, allowed, max_chars=math.inf):
        end = pos
        while end < len(text) and end - pos < max_chars and text[end] in allowed:
            end += 1
        return end

    def match_assignment(pos):
        for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if lowercase_text.startswith(name, pos):
                operator_pos = skip_chars(skip_chars(pos + len(name), "'\"", 1), " ")
                start = skip_chars(skip_chars(operator_pos + 1, " "), "'\"", 1)
                end = skip_chars(start, string.ascii_letters + string.digits + "+/_.=-")
                return (
                    (start, end)
                    if skip_chars(operator_pos, ":=", 1) > operator_pos and end > start
                    else (pos, pos)
                )
        return pos, pos

    def match_access_key(pos):
        return pos, (
            skip_chars(pos, string.ascii_uppercase + string.digits)
            if text.startswith("AKIA", pos)
            else pos
        )

    rules = {
        "assign": (match_assignment, 6),
        "access": (match_access_key, 20),
        "hex": (lambda pos: (pos, skip_chars(pos, HEX)), 24),
    }
    findings = []
    for kind, (matcher, min_length) in rules.items():
        pos = 0
        while pos < len(text):
            start, end = matcher(pos)
            findings += [(pos, f"{kind}:{pos}:{end}")] * (end - start >= min_length)
            pos = max(end, pos + 1)
    return ",".join(
        span for _, span in sorted(findings, key=lambda finding: finding[0])
    )


@pytest.fixture(scope="module")
def scanner(spark):
    return learn_formats(build_format_examples(spark))


def test_state_merging_recovers_grammar_with_normalized_probabilities():
    rng = random.Random(0)
    examples = [
        f"k{'-' * int(rng.expovariate(0.5))}_{'+' * int(rng.expovariate(0.5))}"
        for _ in range(3000)
    ]
    automaton = infer_automaton(examples)
    assert (automaton.prefix, len(automaton.states)) == ("k", 2)
    strings = [
        f"k{'-' * n_dashes}_{'+' * n_pluses}"
        for n_dashes, n_pluses in product(range(60), repeat=2)
    ]
    assert sum(
        math.exp(automaton.log_likelihood(value)) for value in strings
    ) == pytest.approx(1)
    assert automaton.log_likelihood("k+_-") < automaton.log_likelihood("k-_+") - 10


def test_held_out_accuracy(scanner):
    outcomes = [
        (is_secret, bool(scanner.find(f"see {value}.")))
        for _, is_secret, value in generate_examples(100, seed=1)
    ]
    assert outcomes.count((True, True)) >= 0.97 * 700
    assert outcomes.count((False, True)) <= 0.005 * 700


def test_code_and_long_words_are_not_flagged(scanner):
    benign_text = (
        "getUserAccountByEmailAddressAndName org.apache.spark.sql.DataFrameWriterV2 4111222233334444 "
        "https://example.com/wiki/List_of_HTTP_status_codes Donaudampfschifffahrtsgesellschaftskapitaen"
    )
    assert scanner.find(benign_text) == []


def test_query_reports_rule_findings_and_formats_learned_from_corpus(spark, tmp_path):
    custom_keys = [
        f"acme-{random.Random(seed).getrandbits(80):020X}" for seed in range(31)
    ]
    texts = [
        *EXPECTED_RULE_FINDINGS,
        f"use {custom_keys[0]} or http://host/{BARE_TOKEN}/x.",
        *[f"secret={key}" for key in custom_keys[1:]],
    ]
    data_dir = corpus.write_documents(
        [corpus.make_document(*row) for row in enumerate(texts)], tmp_path
    )
    actual = collect_by_key(queries.secret_spans(spark, data_dir), "doc_id")
    for doc_id, spans in enumerate(EXPECTED_RULE_FINDINGS.values()):
        counts = [spans.count(kind) for kind in ("assign", "access", "hex")]
        digest = hashlib.sha256(spans.encode()).hexdigest()
        assert list(actual[doc_id].values())[:-1] == [doc_id, *counts, digest, spans, 0]
    assert actual[len(EXPECTED_RULE_FINDINGS)]["n_format"] == 2
    assert actual[len(EXPECTED_RULE_FINDINGS)]["spans"].startswith(
        "format:4:29,format:"
    )
    learned_finding, url_finding = actual[len(EXPECTED_RULE_FINDINGS)]["secrets"]
    assert (
        learned_finding["format"] == "assigned_secret"
        and url_finding["format"]
        and min(learned_finding["score"], url_finding["score"]) >= 6
    )


def test_query_matches_reference_scan(spark, documents, corpus_dir):
    actual = collect_by_key(
        queries.secret_spans(spark, corpus_dir), "doc_id", "base_sha256"
    )
    expected = {
        row["doc_id"]: reference_secret_scan(row["text"] or "") for row in documents
    }
    assert actual == {
        doc_id: hashlib.sha256(spans.encode()).hexdigest()
        for doc_id, spans in expected.items()
    }
    assert any(expected.values()) and all(
        reference_secret_scan(text or "") == spans
        for text, spans in EXPECTED_RULE_FINDINGS.items()
    )


def test_assignment_span_starts_at_key_name_and_sorts_by_match_start(spark, tmp_path):
    texts = [f"AKIA{'Z' * 16}TOKEN = abcdef", f"passwd: {HEX}"]
    data_dir = corpus.write_documents(
        [corpus.make_document(*row) for row in enumerate(texts)], tmp_path
    )
    actual = collect_by_key(queries.secret_spans(spark, data_dir), "doc_id")
    for doc_id, spans in enumerate(
        ["access:0:25,assign:20:34", "assign:0:32,hex:8:32"]
    ):
        assert (
            actual[doc_id]["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
        )
    assert [
        (secret["match_start"], secret["start"]) for secret in actual[1]["secrets"]
    ] == [(0, 8), (8, 8)]


def test_learns_formats_of_any_length_and_logs_rare_formats(spark, caplog):
    def generate_secret(prefix, length, seed):
        return prefix + "".join(
            random.Random(seed).choices("GHJKMNPQ23456789", k=length)
        )

    lengths = {"lng_": 300, "pin_": 6}
    positives = [
        (prefix, True, generate_secret(prefix, length, seed))
        for prefix, length in lengths.items()
        for seed in range(20)
    ]
    negatives = [example for example in generate_examples(50, seed=0) if not example[1]]
    scanner = learn_formats(
        create_small_dataframe(
            spark, [*positives, *negatives, ("seldom", True, HEX)], LABELLED_SCHEMA
        )
    )
    findings = scanner.find(
        " and ".join(
            generate_secret(prefix, length, 99) for prefix, length in lengths.items()
        )
    )
    assert [finding[1:4] for finding in findings] == [
        (0, 304, "lng_"),
        (309, 319, "pin_"),
    ]
    assert "'seldom' from only 1" in caplog.text


def test_redaction_handles_nulls_duplicates_and_conflicting_columns(spark, scanner):
    rows = [
        (None, f'é token = "{HEX}", {BARE_TOKEN}.'),
        (1, "clean"),
        (1, "clean"),
        (2, None),
        (3, ""),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "secrets")
    scanned_rows = collect_rows(scan_secrets(docs_df, scanner))
    kinds = [[secret["kind"] for secret in row["secrets"]] for row in scanned_rows]
    assert kinds == [["assign", "hex", "format"], [], [], [], []]
    assert_conflicting_columns_preserved(scanned_rows, "secrets")
    first_row, *other_rows = collect_rows(docs_df)
    assert collect_rows(redact_secrets(docs_df, scanner)) == [
        first_row | {"text": 'é token = "[REDACTED]", [REDACTED].'},
        *other_rows,
    ]


def test_learn_formats_requires_negative_examples(spark):
    with pytest.raises(ValueError, match="harmless"):
        learn_formats(
            create_small_dataframe(
                spark, [("key", True, HEX), (None, False, None)], LABELLED_SCHEMA
            )
        )


def test_empty_table(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        scan_secrets(docs_df, build_corpus_scanner(docs_df)).select("secrets").collect()
        == []
    )
