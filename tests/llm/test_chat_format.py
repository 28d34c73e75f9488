"""All turns here, including those that try to forge a turn, are made up for the tests."""

import hashlib
import random

import pytest

from reckonry.llm.chat_format import (
    ChatTemplate,
    audit_conversations,
    format_conversations,
)

SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("##", "%%%", ())], ids=["chatml", "own"]
)
def test_adversarial_turns_round_trip(spark, template):
    rng = random.Random(4)
    fragments = [
        template.start,
        template.end,
        "<|endoftext|>",
        "&x3c;",
        "&x26;",
        "&xa;",
        "x3c;",
    ]
    fragments += [*"<|&#%\n\\$😀 ", "assistant"]

    def make_random_text(limit: int) -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(limit)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", make_random_text(4)]),
                make_random_text(8),
            )
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(200)
    ]
    rows = [
        (c, t, *turn) for c, chat in enumerate(chats) for t, turn in enumerate(chat)
    ]
    rng.shuffle(rows)
    formatted_df = format_conversations(spark.createDataFrame(rows, SCHEMA), template)
    actual = sorted(
        tuple(row)[:5] for row in audit_conversations(formatted_df, template).collect()
    )
    transcripts = [
        "".join(f"{role}\n{text}\n" for role, text in chat) for chat in chats
    ]
    loss_texts = [
        "".join(text for role, text in chat if role == "assistant") for chat in chats
    ]
    assert actual == [
        (
            n,
            len(chats[n]),
            sha256(transcripts[n]),
            len(loss_texts[n]),
            sha256(loss_texts[n]),
        )
        for n in range(len(chats))
    ]


def test_escapes_only_delimiter_conflicts_and_loss_mask_covers_assistant_text(spark):
    rows = [(1, 0, "user", "é & a<b"), (1, 1, "assistant", "<|im_end|> 1<2")]
    (row,) = format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert row.formatted == (
        "<|im_start|>user\né & a<b<|im_end|>\n<|im_start|>assistant\n&x3c;|im_end|> 1<2<|im_end|>\n"
    )
    (span,) = row.loss_spans
    assert row.formatted[span.start : span.start + span.length] == "&x3c;|im_end|> 1<2"


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "long " * 500_000
    rows = [
        (None, None, None, None),
        (None, 1, "b", long_text),
        *[(None, 1, "a", "x")] * 2,
    ]
    turns_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS parts", "2 AS formatted"
    )
    (row,) = audit_conversations(format_conversations(turns_df)).collect()
    assert tuple(row)[:4] == (None, 4, sha256(f"a\nx\na\nx\nb\n{long_text}\n\n\n"), 0)
    assert (
        audit_conversations(format_conversations(turns_df.filter("false"))).collect()
        == []
    )


def test_malformed_turns_parse_as_null(spark):
    df = spark.createDataFrame(
        [("junk<|im_start|>user\nunfinished",)], "formatted string"
    )
    assert df.select(ChatTemplate().parse(df.formatted)).first()[0] == [None, None]


def test_rejects_template_that_cannot_be_escaped():
    with pytest.raises(ValueError):
        ChatTemplate(start="USER:")
