"""Chat logs replayed and rendered. All turns are made up for the tests."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrun.llm import chats

LOG = "conv_id long, seq long, message string, role string, event string, text string, turns int"


def replay(rows):
    """Final (role, text) of each message, one event after another."""
    found = {}
    for conv, _, message, role, event, text, _ in sorted(rows, key=lambda r: r[1]):
        turns = found.setdefault(conv, {})
        kept = turns.get(message, (role or "", ""))
        turns[message] = (kept[0], ("" if event in ("edit", "regenerate") else kept[1]) + (text or ""))
    return {conv: list(turns.values()) for conv, turns in found.items()}


def test_log_with_deltas_edits_and_regenerations(spark):
    rows = [(1, 0, "a", "user", "delta", "Hi", 0), (1, 1, "b", "assistant", "delta", "Hel", 0),
            (1, 2, "b", "assistant", "delta", "lo", 0), (1, 3, "a", "user", "edit", "Hi there", 0),
            (1, 4, "b", "assistant", "regenerate", None, 0), (1, 5, "b", None, "delta", "Good ", 0),
            (1, 6, "b", None, "delta", "day", 0), (2, 7, "a", None, None, None, 0), (3, 8, "a", "tool", "edit", "x", 0)]
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in chats.messages(spark.createDataFrame(rows[::-1], LOG)).collect()}
    assert got == replay(rows) == {1: [("user", "Hi there"), ("assistant", "Good day")], 2: [("", "")], 3: [("tool", "x")]}
    assert chats.digests(chats.render(chats.messages(spark.createDataFrame([], LOG)))).isEmpty()


pieces = st.lists(st.sampled_from([*chats.RESERVED, "<", "[", "\\", "|", "end|>", "s>", "é\n", "🙂", "word "]), max_size=8)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.tuples(pieces.map("".join), pieces.map("".join)), min_size=1, max_size=30))
def test_every_turn_is_read_back(spark, texts):
    turns = [(0, [("assistant" if i % 2 else role, text) for i, (role, text) in enumerate(texts)])]
    rendered = chats.render(spark.createDataFrame(turns, "conv_id long, turns array<struct<role string, text string>>"))
    text, learned = chats.training_text("segments"), chats.learned_text("segments")
    r = rendered.select(text.alias("text"), learned.alias("learned"), chats.read_back(text).alias("turns"),
                        F.filter("segments", lambda s: s.learn).alias("spans")).first()
    assert [tuple(t) for t in r.turns] == turns[0][1]
    assert r.learned == "".join(t for role, t in turns[0][1] if role == "assistant")
    for mark in (chats.START, chats.BODY, chats.END):
        assert r.text.count(mark) == len(texts)
    assert not any(mark in s.text for s in r.spans for mark in chats.RESERVED)


def test_a_long_conversation_with_long_texts(spark):
    rows = spark.range(20_000).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("seq"), F.col("id").cast("string").alias("message"),
        F.lit("assistant").alias("role"), F.lit("delta").alias("event"),
        F.when(F.col("id") == 7, F.repeat(F.lit("<\\\\"), 500_000)).otherwise("</s>").alias("text"))
    r = chats.digests(chats.render(chats.messages(rows))).first()
    assert (r.n_turns, r.loss_chars) == (20_000, 1_500_000 + 19_999 * 4)
