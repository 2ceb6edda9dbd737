"""Replies whose first quoted level alone doesn't tell what they answer."""

from ingot.llm import quotations


def test_deeper_quotations_settle_the_parent(spark):
    # Made-up mail: two threads with the same short answer, and an answer without words.
    mail = [(1, 10, "Shall we meet?"), (2, 11, "Thanks!\n> Shall we meet?"), (3, 12, "Is the report done?"), (4, 13, "Thanks!\n> Is the report done?"),
            (5, 14, "Any time.\n> Thanks!\n>> Is the report done?"), (6, 15, "Sure.\n> Thanks!\n>> Shall we meet?"),
            (7, 16, ":-)\n> Is the report done?"), (8, 17, "Funny.\n> :-)\n>> Is the report done?")]
    messages = spark.createDataFrame(mail, "message_id bigint, sent bigint, text string")
    got = {r.message_id: (r.conversation_id, r.parent_id) for r in quotations.build_conversations(messages).collect()}
    assert got == {1: (1, None), 2: (1, 1), 3: (3, None), 4: (3, 3), 5: (3, 4), 6: (1, 2), 7: (3, 3), 8: (3, 3)}
