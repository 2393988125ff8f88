"""Test data with 15 hand-written orders, each covering one matching rule. All values are synthetic."""

from __future__ import annotations

from datetime import date

from tests.building import at

_NOON = "2024-01-30 12:00"
_LOADED = at("2024-01-30 13:00")

_ORDERS = [
    ("2024-01-30 00:00:00", "o01", "+7 (900) 000-00-01", "a.example_m promo", 10.5),
    ("2024-01-30 23:59:59", "o02", "9000000002", "a.example", 11.5),
    (_NOON, "o03", "9000000003", "a.example", None),
    (_NOON, "o04", "9000000004", "a.example", -2.5),
    (_NOON, "o05", "9000000005", "a.example", 5.0),
    (_NOON, "o06", "9000000006", "a.example", 6.0),
    (_NOON, "o07", "9000000001", "b.example", 7.0),
    (_NOON, "o08", "123", "b.example", 8.0),
    (_NOON, "o09", "9000000009", "b.example", 9.0),
    (_NOON, "o10", "n/a", "a.example", 10.0),
    (_NOON, "o11", None, "a.example", 11.0),
    (_NOON, "o12", "9000000001", "A.example", 12.0),
    ("2024-01-31 00:00:00", "o13", "9000000001", "a.example", 13.0),
    (_NOON, "o14", "9000000014", "a.example", 14.0),
    (_NOON, "o15", "9000000015", "a.example", 15.0),
]

_TOUCHES = {
    "request_touches": [
        ("2024-01-01", "9000000001", "a.example", "r1-old"),
        ("2024-01-02", "8-900-000-00-01", "a.example form", "r1-new"),
        ("2024-01-03", "9000000001", "a.example", "cidTest"),
        ("2024-01-20", "9000000002", "a.example", "0"),
        ("2024-01-21", "9000000002", "a.example", ""),
        ("2024-01-05", "1-2--3", "b.example", "r8-six"),
        ("2024-01-06", "1-2-3", "b.example", "r8-five"),
        ("2024-01-06", "unknown", "a.example", "r10"),
        ("2024-01-07", "9000000014", "a.example", "r14-a"),
        ("2024-01-07", "9000000014", "a.example", "r14-b"),
        (None, "9000000014", "a.example", "r14-z"),
        (None, "9000000015", "a.example", "r15"),
    ],
    "contact_touches": [
        ("2024-01-29", "9000000001", "a.example", "c1"),
        ("2024-01-05", "9000000002", "a.example", "c2"),
        ("2024-01-22", "9000000002", "a.example", None),
    ],
    "chat_touches": [
        ("2024-01-25", "9000000002", "a.example", "j2"),
        ("2024-01-05", "9000000003", "a.example", "j3"),
    ],
    "communication_touches": [
        ("2024-01-25", "9000000003", "a.example", "m3"),
        ("2024-01-25", "9000000004", "a.example", "m4-before"),
        ("2024-02-05", "9000000004", "a.example", "m4-after"),
    ],
}

_HITS = [
    ("1", "2024-01-30", 1, "w1", "Order", "9000000001"),
    ("1", "2023-12-17", 2, "w5", "Order", "tel: +7 9000000005"),
    ("1", "2024-01-10", 3, None, "Order", "9000000005"),
    ("1", "2023-12-16", 4, "w6-old", "Order", "9000000006"),
    ("1", "2024-01-29", 5, "w6-other", "Verified Order", "9000000006"),
    ("2", "2024-01-10", 6, "w9", "Order", "9000000009"),
    ("2", "2024-01-11", 7, "0", "Order", "9000000009"),
]

TABLES = {
    "offline_orders": [
        (at(ordered_at), *rest, _LOADED) for ordered_at, *rest in _ORDERS
    ],
    "web_events": [
        (view_id, date.fromisoformat(day), *rest, _LOADED)
        for view_id, day, *rest in _HITS
    ],
    **{
        table: [
            (touched_at and at(touched_at), *rest, _LOADED)
            for touched_at, *rest in rows
        ]
        for table, rows in _TOUCHES.items()
    },
}

# One row per eligible order on the run date: document, client ID, web match indicator, event value.
EXPECTED = [
    (
        "o01",
        "r1-new",
        "both",
        10,
    ),  # join keys are normalized; source priority outranks recency
    ("o02", "c2", "left_only", 12),  # placeholder IDs never override a valid touch
    ("o03", "j3", "left_only", 0),  # a null amount is sent as zero
    ("o04", "m4-after", "left_only", -2),  # a touch after the order can be selected
    (
        "o05",
        "w5",
        "both",
        5,
    ),  # day 44 is within the lookback window; a newer null ID is ignored
    ("o06", None, "left_only", None),  # day 45 and other event categories are excluded
    (
        "o07",
        None,
        "left_only",
        None,
    ),  # the same phone on another site is a different customer
    ("o08", "r8-six", "left_only", 8),  # phone length is validated before normalization
    ("o09", "0", "both", 9),  # placeholder IDs are not filtered out of web events
    (
        "o14",
        "r14-b",
        "left_only",
        14,
    ),  # ties are broken by the greatest ID; null dates rank last
    (
        "o15",
        "r15",
        "left_only",
        15,
    ),  # a touch with a null date is used if it is the only one
]
