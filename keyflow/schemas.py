"""Record layouts of the shop's topics: key wire format and value fields.

Each value layout is a list of (field, type) pairs in the order the producers
write them; types are those understood by ``keyflow.functions.decode_record``.
"""

from __future__ import annotations

# Priced order: the user's order with its products and amount.
ORDER = [("orderId", "string"), ("userId", "string"), ("products", "array<string>"), ("amount", "double")]
# Discount of a profile: an absolute amount taken off each order.
DISCOUNT = [("profile", "string"), ("amount", "double")]
# Payment of an order with its status text.
PAYMENT = [("orderId", "string"), ("status", "string")]
# Order note and paid note of a user.
ORDER_NOTE = [("orderId", "string"), ("text", "string")]
PAID_NOTE = [("paidId", "string"), ("text", "string")]
# Member record (user id is the numeric part of the key) and person record.
MEMBER = [("userId", "string"), ("name", "string"), ("age", "int")]
PERSON = [("id", "string"), ("name", "string"), ("age", "int")]
# Activity event and the enriched event written from it.
EVENT = [("text", "string")]
USER_EVENT = [("userId", "string"), ("eventText", "string"), ("name", "string"), ("age", "int")]

# Topic archive -> (key format, value layout). "raw" keys are the text itself,
# "json" keys are JSON strings; a layout of "raw" is the value bytes as text and
# "json-string" a value that is one JSON string.
TOPICS = {
    "user_orders": ("raw", ORDER),
    "profile_changes": ("raw", "raw"),
    "discount_changes": ("raw", DISCOUNT),
    "payment_events": ("raw", PAYMENT),
    "text_lines": ("json", "json-string"),
    "order_notes": ("json", ORDER_NOTE),
    "paid_notes": ("json", PAID_NOTE),
    "member_changes": ("json", MEMBER),
    "person_changes": ("json", PERSON),
    "activity_events": ("json", EVENT),
    "factor_inputs": ("json", "json-string"),
}
