"""Conversations here are made up for the tests."""

from shiplens.llm.chat import chat_digests, format_chats, read_chats

SCHEMA = "conv_id long, turn long, role string, text string, segments string"


def chats(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)


def test_texts_with_control_strings_are_read_back(spark):
    odd = ["\\### Assistant: </turn> ok", "\\0\\1.\\x.", "### =: ", "</turn></turn>", "\n\n", "", "é\\"]
    roles = ["user", "assistant", "tool: \\x.</turn>", "Assistant", "", "=", "system"]
    rows = [(1, i, r, t) for i, (r, t) in enumerate(zip(roles, odd, strict=True))]
    read = read_chats(format_chats(chats(spark, rows))).first()
    assert [(t["role"], t["text"]) for t in read["turns"]] == list(zip(roles, odd, strict=True))
    assert read["trained_text"] == odd[1]
    assert read["formatted"].count("</turn>") == len(rows)


def test_order_of_turns(spark):
    rows = [(1, 0, "system", "s"), (1, 1, "user", "u"), (1, 2, "assistant", "a"),
            (2, 0, "user", "u"), (2, 1, "user", "u"), (2, 2, "assistant", "a"),
            (3, 0, "user", "u"), (4, 0, "assistant", "a"), (5, 0, "tool", "t")]
    found = {r["conv_id"]: r["first_bad_turn"] for r in format_chats(chats(spark, rows)).collect()}
    assert found == {1: None, 2: 1, 3: 1, 4: 0, 5: 0}


def test_nulls_ties_and_empty_tables(spark):
    rows = [(None, 1, "user", "b"), (None, 1, "user", "a"), (None, None, None, None), (None, 2, "assistant", "c"), (None, 2, "assistant", "c")]
    read = read_chats(format_chats(chats(spark, rows))).first()
    assert [(t["role"], t["text"]) for t in read["turns"]] == [("", ""), ("user", "a"), ("user", "b"), ("assistant", "c"), ("assistant", "c")]
    assert chat_digests(chats(spark, [])).count() == 0
