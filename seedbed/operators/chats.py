"""Orders taken through the chat bot, extracted from its message log.

A conversation walks through fixed steps: `/start`, then a product (the
first catalog name that prefixes the message, ignoring case), a quantity of
at least 1, an address, a phone number, and a confirmation. A bad product,
quantity or phone repeats its step; `cancel` (or a refused confirmation)
drops the draft, and `/start` begins a new one at any point. The steps of a
chat depend on each other, so each chat's messages are folded in order in
`applyInPandas`; chats are independent and run in parallel.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedbed.functions.groups import apply_per_key
from seedbed.functions.joins import small

ORDER_SCHEMA = ("chat_id string, draft_no bigint, product_id bigint, product_name string, quantity bigint, "
                "address string, phone string, started_at timestamp_ntz, confirmed_at timestamp_ntz")
# Replies that confirm or refuse a draft (Uzbek and English).
CONFIRM = {"ha", "xa", "yes", "tasdiqlash", "confirm"}
REFUSE = {"yo'q", "yoq", "no", "bekor", "cancel"}
PHONE = re.compile(r"^\+?[0-9][0-9 ()-]{6,}$")


def _fold(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["ts", "msg_id"], kind="mergesort")
    out, step, draft, n = [], "idle", {}, 0
    for m in pdf.itertuples():
        text = "" if m.text is None or pd.isna(m.text) else str(m.text).strip()
        low = text.lower()
        if low == "/start":
            n += 1
            step, draft = "product", {"started_at": m.ts}
            continue
        if step == "idle":
            continue
        if low in REFUSE and step != "confirm":
            step, draft = "idle", {}
        elif step == "product":
            if pd.notna(m.product_id):
                draft["product_id"], draft["product_name"] = int(m.product_id), m.product_name
                step = "quantity"
        elif step == "quantity":
            if re.fullmatch(r"[0-9]+", text) and int(text) >= 1:
                draft["quantity"] = int(text)
                step = "address"
        elif step == "address":
            if text:
                draft["address"] = text
                step = "phone"
        elif step == "phone":
            if PHONE.match(text):
                draft["phone"] = text
                step = "confirm"
        elif step == "confirm":
            if low in CONFIRM:
                out.append((m.chat_id, n, draft["product_id"], draft["product_name"], draft["quantity"],
                            draft["address"], draft["phone"], draft["started_at"], m.ts))
                step, draft = "idle", {}
            elif low in REFUSE:
                step, draft = "idle", {}
    return pd.DataFrame(out, columns=[c.split()[0] for c in ORDER_SCHEMA.split(", ")])


def _plain(text: str):
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def named_products(messages: DataFrame, products: DataFrame) -> DataFrame:
    """The product (lowest id) whose name each distinct message begins with, for those that name one."""
    names = (products.withColumn("name_key", _plain("name")).where(F.col("name_key") != "")
             .groupBy("name_key").agg(F.min_by(F.struct(F.col("id").alias("product_id"), F.col("name").alias("product_name")), "id").alias("product")))
    lengths = names.agg(F.collect_set(F.length("name_key")).alias("lengths"))  # as many as the longest name has letters
    begins = (messages.select(_plain("text").alias("plain")).where("plain != ''").distinct().crossJoin(F.broadcast(lengths))
              .select("plain", F.explode(F.filter("lengths", lambda n: n <= F.length("plain"))).alias("n"))
              .select("plain", F.expr("substring(plain, 1, n)").alias("name_key")))
    return (begins.join(small(names), "name_key").groupBy("plain")
            .agg(F.min_by("product", "product.product_id").alias("product")).select("plain", "product.*"))


def orders_from_chats(messages: DataFrame, products: DataFrame) -> DataFrame:
    """Confirmed orders of every chat. `messages`: chat_id, msg_id, ts, text; `products`: id, name
    (the catalog offered by the bot; the lowest id whose name a message begins with is taken)."""
    rows = messages.select(F.col("chat_id").cast("string").alias("chat_id"), "msg_id", "ts", "text", _plain("text").alias("plain"))
    named = rows.join(small(named_products(messages, products)), "plain", "left").drop("plain")
    return apply_per_key(named, ["chat_id"], _fold, ORDER_SCHEMA)
