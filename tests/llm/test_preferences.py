"""Invented chat turns, made up for the tests."""

from storewarden.llm.preferences import format_pairs

SCHEMA = "conv_id long, turn int, role string, text string, extra string"


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)


def test_common_turns_are_the_prompt_and_assistant_text_is_learned(spark):
    start = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "😀 sum?")]
    chosen = frame(spark, [*start, start[0], (1, 3, "assistant", "4<|end|>"), (1, 4, "user", "ok")])
    rejected = frame(spark, [*start, (1, 3, "assistant", "5")])
    row = format_pairs(chosen, rejected).first()
    assert row["prompt_turns"] == 3
    assert row["prompt"] == "<|begin|>user\nhi<|end|>\n<|begin|>assistant\nhello<|end|>\n<|begin|>user\n😀 sum?<|end|>\n"
    assert row["chosen"] == "<|begin|>assistant\n4< |end|><|end|>\n<|begin|>user\nok<|end|>\n"
    assert [row["chosen"][m["start"] : m["end"]] for m in row["chosen_mask"]] == ["4< |end|><|end|>"]
    assert [row["rejected"][m["start"] : m["end"]] for m in row["rejected_mask"]] == ["5<|end|>"]


def test_odd_conversations(spark):
    chosen = frame(spark, [(1, 0, None, None), (2, 0, "user", "only here"), (None, 0, "user", "lost"), (3, None, "assistant", "same")])
    rejected = frame(spark, [(1, 0, "user", ""), (3, None, "assistant", "same")])
    rows = {r["conv_id"]: r for r in format_pairs(chosen, rejected).collect()}
    assert set(rows) == {1, 2, 3}
    assert (rows[1]["prompt_turns"], rows[1]["chosen"], rows[1]["rejected"]) == (1, "", "")
    assert (rows[2]["prompt"], rows[2]["rejected"]) == ("", "") and "only here" in rows[2]["chosen"]
    assert rows[3]["prompt_turns"] == 1 and rows[3]["chosen_mask"] == []
    assert format_pairs(frame(spark, []), frame(spark, [])).count() == 0
