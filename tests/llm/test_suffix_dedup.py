import hashlib
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    mutate_text,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_rows
from twinsift.llm import queries
from twinsift.llm.previous_factors import longest_previous_factors
from twinsift.llm.suffix_dedup import remove_repeated_substrings


def removed_spans(texts, width, keep_first):
    """The removed runs of each text, found by listing every window."""
    totals = Counter(
        text[at : at + width] for text in texts for at in range(len(text) - width + 1)
    )
    seen = set()
    for text in texts:
        marks = bytearray(len(text))
        for at in range(len(text) - width + 1):
            window = text[at : at + width]
            if totals[window] > 1:
                if window in seen or not keep_first:
                    marks[at : at + width] = b"x" * width
                seen.add(window)
        yield [run.span() for run in re.finditer(b"x+", marks)]


def covered(spans):
    return sum(end - start for start, end in spans)


@settings(deadline=None, max_examples=300)
@given(st.text("ab\0", min_size=1, max_size=80), st.integers(1, 20), st.integers(1, 3))
def test_previous_factors_are_the_longest_earlier_matches(text, depth, stride):
    data = text.encode() + bytes(depth)
    starts = np.arange(0, len(text), stride)
    heads = [data[start : start + depth] for start in starts]
    for number, (length, source) in enumerate(
        zip(*longest_previous_factors(data, starts, depth))
    ):
        assert length == max(
            (len(commonprefix([heads[number], head])) for head in heads[:number]),
            default=0,
        )
        assert (
            length == 0
            or source < number
            and heads[source][:length] == heads[number][:length]
        )


def test_the_job_removes_every_copy(spark, documents, corpus_dir):
    texts = [(row["text"] or "").encode() for row in documents]
    found = collect_by_key(queries.repeated_substrings(spark, corpus_dir), "doc_id")
    assert len(found) == len(documents)
    by_length = [
        removed_spans(texts, length, keep_first=False) for length in (400, 250)
    ]
    for row, text, spans, shorter in zip(documents, texts, *by_length):
        kept = bytearray(text)
        for start, end in reversed(spans):
            del kept[start:end]
        expected = (
            row["doc_id"],
            len(text),
            len(text) - len(kept),
            len(spans),
            hashlib.sha256(kept).hexdigest(),
        )
        assert tuple(found[row["doc_id"]].values()) == (*expected, covered(shorter))


def test_first_copies_stay_when_copies_and_a_common_phrase_overflow_their_slices(spark):
    original = generate_text(40, 0)
    phrase = "this phrase is just too short for it"
    texts = (
        [original] * 60
        + [mutate_text(original, 1, seed) for seed in range(40)]
        + ["ab" * 300, "c" * 41, "d" * 40]
    )
    texts += [
        f"{generate_text(8, seed)}{phrase}{generate_text(8, -seed - 0.5)}"
        for seed in range(1, 120)
    ]
    cut = remove_repeated_substrings(
        make_documents_df(spark, texts), min_length=40, windows_per_slice=200
    )
    found = collect_by_key(cut, "doc_id", "removed_spans")
    expected = removed_spans([text.encode() for text in texts], 40, keep_first=True)
    assert [
        [tuple(span.values()) for span in found[number]] for number in range(len(texts))
    ] == list(expected)
    assert found[0] == []


@pytest.mark.parametrize("keep_first", [True, False])
def test_two_lengths_from_one_array_when_a_passage_between_them_overflows_its_slices(
    spark, keep_first
):
    phrase = "this phrase is just too short for it"
    original = generate_text(20, 0)
    texts = (
        [original] * 30 + [phrase] * 5 + ["c" * 25, "c" * 39, "d" * 26, "e" * 41, None]
    )
    texts += [
        f"{generate_text(8, seed)}{phrase}{generate_text(seed % 3, -seed - 0.5)}"
        for seed in range(1, 80)
    ]
    cut = collect_by_key(
        remove_repeated_substrings(
            make_documents_df(spark, texts),
            40,
            keep_first,
            windows_per_slice=200,
            report_length=25,
        ),
        "doc_id",
    )
    long, short = [
        list(removed_spans([(text or "").encode() for text in texts], n, keep_first))
        for n in (40, 25)
    ]
    found = [
        (cut[number]["n_removed"], cut[number]["n_repeated"])
        for number in range(len(texts))
    ]
    assert found == list(zip(map(covered, long), map(covered, short)))


def test_ids_that_are_no_whole_numbers_are_refused(spark):
    with pytest.raises(TypeError, match="doc_id"):
        remove_repeated_substrings(
            make_documents_df(spark, ["text"]).selectExpr("'a' AS doc_id", "text")
        )


def test_null_ids_repeated_rows_ties_and_clashing_columns(spark):
    rows = [
        (None, "è shared words é"),
        (1, "ĩ shared words è"),
        (1, "ĩ shared words è"),
        (1, "other text"),
        (2, None),
    ]
    found = collect_rows(
        remove_repeated_substrings(
            with_conflicting_columns(make_documents_df(spark, rows), "n_removed"),
            min_length=8,
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in found) == Counter(
        [(None, "è"), *rows[1:4], (2, "")]
    )
    assert [row["kept_bytes"] for row in found if row["doc_id"] is None] == [
        b"\xc3\xa8\xa9"
    ]
    assert_conflicting_columns_preserved(found, "n_removed")


def test_empty_table(spark):
    assert (
        remove_repeated_substrings(make_documents_df(spark, []))
        .select("text", "n_removed")
        .collect()
        == []
    )
