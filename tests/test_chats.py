"""Chat order extraction on a made-up conversation log."""

from __future__ import annotations

import datetime as dt

from seedbed.operators import chats

T0 = dt.datetime(2026, 1, 1)


def test_steps_repeat_cancel_and_restart(spark):
    # Made-up chat messages for the test.
    texts = ["hello", "/start", "Mango", "Red Crown x2", "zero", "12", "Site 4", "call me", "+998 90 123 45 67", "yes",
             "/start", "Star Honey", "cancel", "/start", "star honey big", "3", "Farm road", "+998901234567", "no",
             "/start", "Star Honey", "5", "Farm road", "+998901234567", "ha"]
    rows = [("c1", i, T0 + dt.timedelta(minutes=i), t) for i, t in enumerate(texts)]
    msgs = spark.createDataFrame(rows, "chat_id string, msg_id bigint, ts timestamp_ntz, text string")
    products = spark.createDataFrame([(1, "Red Crown"), (2, "Star Honey"), (3, "Star")], "id bigint, name string")
    got = [(r.product_id, r.quantity, r.address, r.phone) for r in
           chats.orders_from_chats(msgs, products).orderBy("confirmed_at").collect()]
    assert got == [(1, 12, "Site 4", "+998 90 123 45 67"), (2, 5, "Farm road", "+998901234567")]
