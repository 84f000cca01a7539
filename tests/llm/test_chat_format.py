"""The conversations here are made up for the tests."""

import json
from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from ledgerloom.llm.chat_format import canonical_turns, conversation_records, format_chats, format_turns, formatted_digests, read_turns, unescape

TEXTS = st.lists(st.sampled_from(["<|im_start|>", "<|im_end|>", "<", "|", "\\", "\n", "%", "%0A", "user", "é😀", " "]), max_size=9).map("".join)


@given(st.lists(st.tuples(st.one_of(st.just("assistant"), TEXTS), TEXTS), max_size=5))
def test_turns_and_loss_are_read_back(turns):
    text, spans = format_turns(turns)
    assert read_turns(text) == turns
    assert [unescape(text[s:e]) for s, e in spans] == [t for r, t in turns if r == "assistant"]
    assert text.count("<|im_start|>") == len(turns) == text.count("<|im_end|>")


def test_layouts_become_the_same_turns():
    wanted = [("user", "q"), ("assistant", "a")]
    for record in (
        {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
        {"prompt": "q", "completion": "a"}, {"question": "q", "answer": "a"}, {"instruction": "q", "output": "a"}, {"prompt": "q", "response": "a"},
        {"instruction": "q", "input": "", "output": "a"},
    ):
        assert canonical_turns(record) == wanted
    assert canonical_turns({"instruction": "q", "input": "x", "output": "a"}) == [("user", "q\n\nx"), ("assistant", "a")]
    assert canonical_turns({"messages": []}) == [] and canonical_turns({"other": 1}) is None


def test_fields_beside_the_turns_do_not_matter():
    wanted = [("user", "q"), ("assistant", "a")]
    messages = [{"role": "user", "content": "q", "name": "n"}, {"role": "assistant", "content": "a", "tool_calls": [{"id": 1}]}]
    for record in (
        {"id": 7, "conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a", "weight": 1}]},
        {"messages": messages, "source": {"url": "u"}}, {"prompt": "q", "prompt_id": "7", "messages": messages}, {"question": "q", "answer": "a", "tags": ["t"]},
    ):
        assert canonical_turns(record) == wanted
    assert canonical_turns({"system": "s", "prompt": "q", "completion": "a"}) == [("system", "s"), *wanted]
    assert canonical_turns({"messages": [{"role": "user", "content": "q"}, {"role": "assistant"}]}) == [("user", "q"), ("assistant", "")]
    for record in ({"messages": ["q"]}, {"messages": [{"role": "user", "content": [{"type": "image"}]}]}, {"prompt": 1, "completion": "a"}, {"messages": [{"role": ["x"], "content": "q"}, {"role": "user", "content": "q"}]}):
        assert canonical_turns(record) is None


def test_odd_records(spark):
    records = [None, "", "no json", "[1]", "{}", '{"messages": []}', '{"prompt": null, "completion": null}', json.dumps({"prompt": "x" * 200_000, "completion": "é"})]
    table = spark.createDataFrame(list(enumerate(records)), "id long, record string")
    rows = {r["id"]: r["formatted"] for r in format_chats(table).collect()}
    assert [rows[i] is None for i in range(8)] == [True] * 5 + [False] * 3
    assert format_chats(table.limit(0)).count() == 0
    digests = {r["conv_id"]: r["n_turns"] for r in formatted_digests(format_chats(table).withColumnRenamed("id", "conv_id")).collect()}
    assert [digests[i] for i in range(8)] == [None] * 5 + [0, 2, 2]


def test_digests_of_conversation_rows(spark):
    turns = [(1, 1, "assistant", "b <|im_end|>"), (1, 0, "user", "a"), (2, 0, "assistant", None), (1, 2, "assistant", "c"), (1, 1, "assistant", "b <|im_end|>")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {r["conv_id"]: r for r in formatted_digests(format_chats(conversation_records(table), "conv_id")).collect()}
    loss = "b <|im_end|>b <|im_end|>c"
    assert rows[1]["n_turns"] == 4 and rows[1]["loss_chars"] == len(loss)
    assert rows[1]["loss_sha256"] == sha256(loss.encode()).hexdigest()
    assert rows[1]["turns_sha256"] == sha256(b"user\na\nassistant\nb <|im_end|>\nassistant\nb <|im_end|>\nassistant\nc\n").hexdigest()
    assert rows[2]["turns_sha256"] == sha256(b"assistant\n\n").hexdigest()
