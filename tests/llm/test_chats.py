"""Formatted conversations: exact round trips, the loss mask and the order of roles."""

from hashlib import sha256

from pyspark.sql import functions as F

from barsmith.llm.chats import ChatTemplate, chat_digests, format_chats, learned_texts, read_turns

TURNS = "conv_id long, turn long, role string, text string, segments string"
#: Made up to look like the markers and their escapes.
TRICKY = ["<|/turn|>\n", r"<\|user|>", r"<\\|<|", "<", "|>", "\\", "a<", "|b", "", None, "\n\n", "$1 \\1", "日本語 😀 <|assistant|>", "x" * 300_000 + "<|"]


def sha(text):
    return sha256(text.encode()).hexdigest()


def test_round_trip_of_texts_that_look_like_markers(spark):
    roles = ["user", "assistant", "tool|>", "/turn", None, ">", " a+b%20"]
    rows = [(i % 3, i, roles[i % len(roles)], text, "clash") for i, text in enumerate(TRICKY * 3)]
    chats = format_chats(spark.createDataFrame(rows, TURNS))
    read = chats.select("conv_id", read_turns(F.array_join("segments.text", "")).alias("turns"), learned_texts(F.col("segments")).alias("learned")).collect()
    assert len(read) == 3
    for chat in read:
        own = [(role or "", text or "") for conv, _, role, text, _ in rows if conv == chat.conv_id]
        assert [tuple(turn) for turn in chat.turns] == own
        assert chat.learned == [text for role, text in own if role == "assistant"]


def test_digests_equal_those_of_the_input(spark):
    rows = [(1, 2, "assistant", "é<|", ""), (1, 1, "user", None, ""), (1, 2, "assistant", "é<|", ""), (None, 1, "user", "a", ""), (None, 1, "user", "a", "")]
    found = {(row.conv_id, row.n_turns): row for row in chat_digests(spark.createDataFrame(rows, TURNS)).collect()}
    whole = found[1, 3]
    assert whole.turns_sha256 == sha("user\n\n" + "assistant\né<|\n" * 2)
    assert (whole.loss_chars, whole.loss_sha256) == (6, sha("é<|é<|"))
    assert found[None, 1].loss_sha256 == sha("")
    assert chat_digests(spark.createDataFrame([], TURNS)).count() == 0
    assert chat_digests(spark.createDataFrame(rows, TURNS)).where("conv_id is null").count() == 2


def test_order_of_roles(spark):
    orders = {0: "user assistant", 1: "system user assistant user", 2: "assistant user", 3: "user user assistant", 4: "system user assistant system", 5: "user assistant user assistant"}
    rows = [(conv, i, role, "t", "") for conv, order in orders.items() for i, role in enumerate(order.split())]
    table = spark.createDataFrame(rows, TURNS)
    places = {row.conv_id: row.broken_at for row in format_chats(table).collect()}
    assert places == {0: None, 1: 4, 2: 0, 3: 1, 4: 3, 5: None}
    echo = ChatTemplate(moves={("start", "user"): "start"}, final=("start",), learned=("user",))
    assert format_chats(table.where("role = 'user'"), echo).where("broken_at is null").count() == 6
