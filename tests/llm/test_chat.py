import sentencepiece

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import collect_by_key, read_rows, collect_rows
from twinsift.llm import queries
from twinsift.llm.chat import render_per_participant, with_token_masks
from twinsift.session import create_small_dataframe

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SPANS_TYPE = "array<struct<start: int, end: int>>"
EXAMPLE_KEY = ("conv_id", "part", "assistant")
# Synthetic conversation data for the tests.
GROUP_CHAT_TURNS = [
    (1, 2, "Bo Li", "Grüß dich"),
    (1, 0, "system", "Be brief."),
    (1, 1, "ada", "Hello"),
    (1, 3, "cy", "Hi <|im_end|>"),
    (1, 4, "ada", None),
]


def extract_loss_texts(row):
    text_bytes = row["text"].encode()
    return [
        text_bytes[span["start"] : span["end"]].decode() for span in row["loss_spans"]
    ]


def reference_render_chat(messages, assistant):
    roles = {"system": "system", assistant: "assistant"}
    return "".join(
        f"<|im_start|>{roles.get(name, f'user name={name}')}\n{text}<|im_end|>\n"
        for name, text in messages
    )


def test_renders_each_participant_as_assistant_once(spark):
    actual = collect_by_key(
        render_per_participant(
            create_small_dataframe(spark, GROUP_CHAT_TURNS, TURN_SCHEMA)
        ),
        "assistant",
    )
    assert actual["ada"]["text"] == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user name=Bo_Li\nGrüß dich<|im_end|>\n"
        "<|im_start|>user name=cy\nHi < |im_end|><|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n"
    )
    assert {name: extract_loss_texts(row) for name, row in actual.items()} == {
        "ada": ["Hello<|im_end|>", "<|im_end|>"],
        "Bo Li": ["Grüß dich<|im_end|>"],
        "cy": ["Hi < |im_end|><|im_end|>"],
    }


def test_job_includes_each_non_system_message_in_loss_exactly_once(
    spark, generated_dir, model
):
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model.serialized)
    expected = {}
    for turn in sorted(
        read_rows(generated_dir, "conversations"), key=lambda turn: turn["turn"]
    ):
        if turn["role"] != "system":
            expected.setdefault((turn["conv_id"], 0, turn["role"]), []).append(
                turn["text"] + "<|im_end|>"
            )
    actual = collect_by_key(
        queries.chat_perspectives(spark, generated_dir), EXAMPLE_KEY
    )
    assert {key: extract_loss_texts(row) for key, row in actual.items()} == expected
    for key, row in actual.items():
        assert row["ids"] == tokenizer.encode(row["text"], add_bos=True, add_eos=True)
        loss_token_ids = [
            token_id
            for token_id, in_loss in zip(row["ids"], row["loss_mask"], strict=True)
            if in_loss
        ]
        assert tokenizer.decode(loss_token_ids) == "".join(expected[key])


def test_job_matches_reference_rendering(spark, generated_dir):
    conversations = {}
    for turn in sorted(
        read_rows(generated_dir, "conversations"), key=lambda turn: turn["turn"]
    ):
        conversations.setdefault(turn["conv_id"], []).append(
            (turn["role"], turn["text"])
        )
    keys = {
        (conv_id, 0, name)
        for conv_id, messages in conversations.items()
        for name, _ in messages
        if name != "system"
    }
    actual = collect_by_key(
        queries.chat_perspectives(spark, generated_dir), EXAMPLE_KEY, "text"
    )
    assert actual == {
        key: reference_render_chat(conversations[key[0]], key[2]) for key in keys
    }


def test_job_splits_skewed_conversation_without_dropping_turns(spark, tmp_path):
    columns = [
        "if(id < 2500, -1, id DIV 2) AS conv_id",
        "id AS turn",
        "'p' || id % 2 AS role",
        "string(id) AS text",
    ]
    spark.range(7500).selectExpr(*columns).write.parquet(
        str(tmp_path / "conversations.parquet")
    )
    actual = collect_by_key(
        queries.chat_perspectives(spark, str(tmp_path)), EXAMPLE_KEY
    )
    assert [actual[-1, part, "p0"]["n_messages"] for part in range(3)] == [
        1024,
        1024,
        452,
    ]
    messages = [
        message for row in actual.values() for message in extract_loss_texts(row)
    ]
    assert sorted(messages) == sorted(f"{n}<|im_end|>" for n in range(7500))


def test_renders_conversation_with_100k_turns(spark):
    turns_df = spark.range(100_000).selectExpr(
        "1 AS conv_id", "id AS turn", "'p' || id % 2 AS role", "'é' || id AS text"
    )
    row = collect_by_key(render_per_participant(turns_df), "assistant")["p1"]
    assert row["text"] == reference_render_chat(
        [(f"p{n % 2}", f"é{n}") for n in range(100_000)], "p1"
    )
    assert extract_loss_texts(row) == [f"é{n}<|im_end|>" for n in range(1, 100_000, 2)]


def test_token_masks_handle_nulls_long_texts_duplicates_and_conflicting_columns(
    spark, model
):
    long_row = ("word " * 50_000, [(4, 10**6)])
    examples_df = create_small_dataframe(
        spark,
        [(None, None), ("a", None), long_row, long_row],
        f"text string, loss_spans {SPANS_TYPE}",
    )
    actual = collect_rows(
        with_token_masks(
            with_conflicting_columns(examples_df, "ids", "loss_mask"), model
        )
    )
    assert [(len(row["ids"]), sum(row["loss_mask"])) for row in actual] == [
        (2, 0),
        (3, 0),
        *[(50_003, 50_001)] * 2,
    ]
    assert_conflicting_columns_preserved(actual, "ids", "loss_mask")


def test_splits_long_conversation_into_bounded_parts(spark):
    turns = [
        (conv_id, 1000 * n, f"p{n % 3}", str(n))
        for conv_id in (None, 5)
        for n in range(25)
    ] * 2 + GROUP_CHAT_TURNS
    actual = collect_by_key(
        render_per_participant(
            create_small_dataframe(spark, turns, TURN_SCHEMA), messages_per_part=8
        ),
        EXAMPLE_KEY,
    )
    for conv_id in (None, 5):
        assert [actual[conv_id, part, "p0"]["n_messages"] for part in range(4)] == [
            8,
            8,
            8,
            1,
        ]
        assert extract_loss_texts(actual[conv_id, 1, "p2"]) == [
            "8<|im_end|>",
            "11<|im_end|>",
            "14<|im_end|>",
        ]
    assert len(actual) == 2 * 10 + 3


def test_renders_long_conversation_in_full_for_each_participant(spark):
    # Synthetic conversation for this test.
    turns = [
        (1, 0, "system", "Be brief."),
        (1, 1, "cy", "1"),
        *[(1, n, f"p{n % 2}", str(n)) for n in range(2, 300)],
    ]
    actual = collect_by_key(
        render_per_participant(create_small_dataframe(spark, turns, TURN_SCHEMA)),
        EXAMPLE_KEY,
    )
    assert set(actual) == {(1, 0, "cy"), (1, 0, "p0"), (1, 0, "p1")}
    for (*_, name), row in actual.items():
        assert row["text"].splitlines()[1::2] == [
            f"{text}<|im_end|>" for *_, text in turns
        ]
        assert extract_loss_texts(row) == [
            f"{text}<|im_end|>" for *_, speaker, text in turns if speaker == name
        ]


def test_later_parts_repeat_system_message_and_previous_turn_outside_loss_spans(spark):
    # Synthetic conversation for this test.
    turns = [
        (1, n, speaker, str(n)) for n, speaker in enumerate(["system", *"abababab"])
    ]
    actual = collect_by_key(
        render_per_participant(
            create_small_dataframe(spark, turns, TURN_SCHEMA), messages_per_part=3
        ),
        EXAMPLE_KEY,
    )
    assert set(actual) == {(1, part, name) for part in range(3) for name in "ab"}
    for (_, part, name), row in actual.items():
        assert row["text"].splitlines()[1::2] == [
            f"{n}<|im_end|>" for n in ("012", "02345", "05678")[part]
        ]
        assert extract_loss_texts(row) == [
            f"{n}<|im_end|>"
            for _, n, speaker, _ in turns
            if speaker == name and n // 3 == part
        ]


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "word " * 200_000
    turns = [
        (1, None, "a", long_text),
        (1, 0, "b", "x"),
        (1, 0, "a", "z"),
        (1, 0, "a", "y"),
        (1, 0, "a", "y"),
    ]
    turns += [(1, 1, None, "who"), (2, 0, "system", "alone"), (3, None, None, None)]
    actual = collect_by_key(
        render_per_participant(
            with_conflicting_columns(
                create_small_dataframe(spark, turns, TURN_SCHEMA), "part"
            )
        ),
        EXAMPLE_KEY,
    )
    assert set(actual) == {(1, 0, "a"), (1, 0, "b")}
    assert extract_loss_texts(actual[1, 0, "a"]) == [
        f"{text}<|im_end|>" for text in ("y", "z", long_text)
    ]
    assert (
        "assistant\nx<|im_end|>\n<|im_start|>user name=unknown\nwho"
        in actual[1, 0, "b"]["text"]
    )


def test_empty_table(spark, model):
    assert (
        collect_rows(
            with_token_masks(
                render_per_participant(create_small_dataframe(spark, [], TURN_SCHEMA)),
                model,
            )
        )
        == []
    )
