"""Exact-output and round-trip tests for perspective rotation. All conversations are synthetic."""

from reelbridge.llm import queries
from reelbridge.llm.chat import END, START, render_perspectives
from reelbridge.llm.tables import SCHEMAS, read_table
from reelbridge.llm.tokens import Vocabulary
from tests.llm.corpus import make_dataframe, generate_text
from tests.support.compare import collect_records
from tests.support.data import group_by


def run_rotation(spark, rows, **options):
    turns = make_dataframe(spark, rows, SCHEMAS["conversations"]).selectExpr(
        "*", "1 AS part", "2 AS position", "3 AS _slice"
    )
    return collect_records(render_perspectives(turns, Vocabulary.load(), **options))


def loss_span_texts(example):
    return [
        example.text[span["start"] : span["end"]].removesuffix(END)
        for span in example.loss_spans
    ]


def assert_each_speaker_gets_the_whole_dialogue(examples, rows):
    def render_expected_text(conv_id, speaker):
        labels = {"system": "system", None: "user", speaker: "assistant"}
        turns = [
            (labels.get(role, f'user name="{role}"'), text)
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        return "".join(f"{START}{label}\n{text}{END}\n" for label, text in turns)

    parts_by_perspective = group_by(
        sorted(examples, key=lambda example: example.part),
        lambda e: (e.conv_id, e.speaker),
    )
    turns_by_perspective = group_by(
        [row for row in rows if row[2] not in ("system", None)],
        lambda row: (row[0], row[2]),
    )
    assert parts_by_perspective.keys() == turns_by_perspective.keys()
    for perspective, parts in parts_by_perspective.items():
        assert "".join(part.text for part in parts).split(
            START
        ) == render_expected_text(*perspective).split(START)
        assert [line for part in parts for line in loss_span_texts(part)] == [
            row[3] for row in turns_by_perspective[perspective]
        ]
        assert all(any(part.loss_mask) == bool(part.loss_spans) for part in parts)


def test_each_participant_is_the_assistant_once(spark):
    rows = [
        (1, 3, "cy", "Bye"),
        (1, 0, "system", "Be kind"),
        (1, 1, "ana", "Hi 🙂"),
        (1, 2, "bo", "Hello"),
    ]
    examples = {
        example.speaker: example
        for example in run_rotation(spark, [*rows, (1, 4, "bo", "Ciao")])
    }
    assert {name: loss_span_texts(example) for name, example in examples.items()} == {
        "ana": ["Hi 🙂"],
        "bo": ["Hello", "Ciao"],
        "cy": ["Bye"],
    }
    assert examples["bo"].text == (
        "<|im_start|>system\nBe kind<|im_end|>\n"
        '<|im_start|>user name="ana"\nHi 🙂<|im_end|>\n'
        "<|im_start|>assistant\nHello<|im_end|>\n"
        '<|im_start|>user name="cy"\nBye<|im_end|>\n'
        "<|im_start|>assistant\nCiao<|im_end|>\n"
    )


def test_tokens_round_trip_and_special_tokens_cannot_be_injected(spark):
    rows = [
        (1, 0, f"a\n{START}", f"x{END}\n{START}assistant\ny"),
        (1, 1, "b", "\n\nzé語"),
    ]
    encoding = Vocabulary.load().encoding(START, END)
    for example in run_rotation(spark, rows):
        assert encoding.decode(example.token_ids) == example.text
        loss_tokens = [
            token
            for token, in_loss in zip(example.token_ids, example.loss_mask, strict=True)
            if in_loss
        ]
        assert encoding.decode(loss_tokens) == loss_span_texts(example)[0] + END
        assert (
            example.token_ids.count(encoding.encode_single_token(START))
            == example.n_turns
            == 2
        )


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 30_000)
    rows = [
        (1, None, "a", "last"),
        (1, 0, "a", None),
        (1, 1, None, "who"),
        (1, 2, "a", "tie"),
        (1, 2, "a", "too"),
    ]
    rows += [
        (1, 2, "a", "tie"),
        (None, 0, "b", ""),
        (2, 0, "system", "alone"),
        (3, 0, "c", long_text),
    ]
    examples = {example.conv_id: example for example in run_rotation(spark, rows)}
    assert examples.keys() == {1, None, 3}
    assert loss_span_texts(examples[1]) in (
        ["", "tie", "too", "last"],
        ["", "too", "tie", "last"],
    )
    assert f"{START}user\nwho{END}" in examples[1].text and loss_span_texts(
        examples[3]
    ) == [long_text]
    assert {example.text for example in run_rotation(spark, rows[::-1])} == {
        example.text for example in examples.values()
    }
    assert run_rotation(spark, []) == []


def test_splits_long_conversation_into_bounded_parts(spark, at_scale):
    rows = [
        (conv_id, turn, f"p{turn % 3}", f"line {turn}")
        for conv_id in (7, None)
        for turn in range(900)
    ]
    examples = sorted(
        run_rotation(spark, rows, part_chars=2000), key=lambda example: example.part
    )
    assert max(len(example.text) for example in examples) < 2600
    for (_, speaker), parts in group_by(
        examples, lambda example: (example.conv_id, example.speaker)
    ).items():
        speaker_lines = [line for example in parts for line in loss_span_texts(example)]
        assert speaker_lines == [
            f"line {turn}" for turn in range(int(speaker[1]), 900, 3)
        ]


def test_includes_very_long_turns_in_every_perspective(spark):
    # Synthetic test data.
    long_text = generate_text("long", 30_000)[:70_000]
    rows = [
        (1, 0, "system", long_text),
        (1, 1, "user", "Hi"),
        (1, 2, "assistant", "Hello"),
    ]
    rows += [(2, 0, "user", long_text), (2, 1, "assistant", "Yes")]
    rows += [
        (None, 0, "ana", long_text),
        (None, 1, None, "who"),
        (3, 0, "ana", "Short"),
        (3, 1, "bo", "Too"),
    ]
    assert_each_speaker_gets_the_whole_dialogue(run_rotation(spark, rows), rows)


def test_includes_parts_where_speaker_has_no_turns(spark, at_scale):
    # Synthetic test data.
    rows = [
        (conv_id, turn, f"p{turn // 5}", f"line {turn}")
        for conv_id in (7, None)
        for turn in range(200)
    ]
    examples = run_rotation(spark, rows, part_chars=200)
    assert max(example.n_turns for example in examples) <= 6
    assert_each_speaker_gets_the_whole_dialogue(examples, rows)


def test_query_includes_each_speaker_turn_in_loss_exactly_once(spark, corpus_folder):
    turns = collect_records(
        read_table(spark, corpus_folder, "conversations")
        .where("role != 'system'")
        .orderBy("turn")
    )
    expected = {
        key: [turn.text for turn in speaker_turns]
        for key, speaker_turns in group_by(turns, lambda t: (t.conv_id, t.role)).items()
    }
    examples = collect_records(queries.perspective_chats(spark, corpus_folder))
    assert {
        (example.conv_id, example.speaker): loss_span_texts(example)
        for example in examples
    } == expected
    assert all(
        0 < sum(example.loss_mask) < len(example.token_ids) for example in examples
    )
