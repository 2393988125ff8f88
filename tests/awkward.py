"""Generate small random tables with a high rate of edge cases.

All phone numbers, ids and malformed report bodies are synthetic. Values come from small pools,
so ties, duplicates and boundary values are frequent, and one hot key holds a third of the rows.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

from tests.building import SITES, at

_ONE_MICROSECOND = timedelta(microseconds=1)
_DAYS = [
    "2023-12-16",
    "2023-12-17",
    "2024-01-10",
    "2024-01-27",
    "2024-01-29",
    "2024-01-30",
]
_DELAYS = [timedelta(hours=h) for h in (-1, 0, 0, 1, 24, 72)] + [
    timedelta(hours=72) + _ONE_MICROSECOND
]
_REGULAR_SITES = [
    "a.example",
    "a.example_m",
    "b.example",
    "b.example promo_1",
    "c.example",
]
_EDGE_CASE_SITES = [
    "A.example",
    "www.B.example",
    " a.example",
    "a.example\tx",
    "İ.example",
    "",
    None,
]
_EDGE_CASE_PHONES = [
    None,
    "",
    "n/a",
    "no digits",
    "12345",
    "1-2345",
    "😀😀123",
    "٠١٢٣٤٥٦٧",
    "7" * 3000,
]
_EDGE_CASE_IDS = [None, "", "0", "cidTest", "cidtest", " 0", "￿", "😀", "é", "é"]
_DOCS = [None, None, "", "d00", "d01", "D01", "d02", *(f"d{n}" for n in range(10, 40))]
_AMOUNTS = [
    None,
    float("nan"),
    float("inf"),
    0.0,
    -0.0,
    0.5,
    1.5,
    2.5,
    -2.5,
    99.99,
    3e9,
    120.0,
]
_CATEGORIES = ["Order"] * 6 + ["order", "Order ", "Cart", None]
_CONVERSIONS = ["Verified Order", "Verified Order", "Verified Order Testing"]
_HEADERS = [
    (["ga:clientId", "ga:eventLabel", "ga:date"], ["ga:uniqueEvents"]),
    (["ga:date", "ga:clientId", "ga:eventLabel"], []),
    (
        ["clientId", "eventLabel", "date", "ga:date"],
        ["uniqueEvents", "ga:uniqueEvents"],
    ),
    (
        ["ga:eventLabel", "ga:deviceCategory", "ga:ga:x", "GA:date"],
        ["ga:totalEvents", None],
    ),
    ([], []),
]
_BAD_BODIES = [
    None,
    "",
    "null",
    "[]",
    "[{}]",
    "{} x",
    "<html>later</html>",
    '{"reports":[{"data"',
]


class _EdgeCaseGenerator(random.Random):
    def maybe(self, value, probability: float = 0.9):
        return value if self.random() < probability else None

    def day(self) -> date:
        return date.fromisoformat(self.choice(_DAYS))

    def instant(self) -> datetime:
        offsets = [
            timedelta(0),
            timedelta(0),
            timedelta(hours=12),
            timedelta(days=1) - _ONE_MICROSECOND,
        ]
        return at(self.choice(_DAYS)) + self.choice(offsets)

    def key(self) -> tuple[str | None, str | None]:
        if self.random() < 1 / 3:
            return "000-000-00-00", "a.example"
        number = f"9000000{self.randrange(130):03d}"
        phone = self.choice(["", "", "8-", "+99 ", "+998 "]) + number
        return (
            phone if self.random() < 0.85 else self.choice(_EDGE_CASE_PHONES),
            self.choice(_REGULAR_SITES if self.random() < 0.85 else _EDGE_CASE_SITES),
        )

    def visitor(self) -> str | None:
        regular_id = f"v{self.randrange(170)}" if self.random() < 0.85 else "desk"
        return regular_id if self.random() < 0.8 else self.choice(_EDGE_CASE_IDS)

    def order(self) -> tuple:
        ordered_at = self.instant()
        doc = self.choice(_DOCS)
        amount = self.choice(_AMOUNTS)
        delay = self.choice(_DELAYS)
        return self.maybe(ordered_at), doc, *self.key(), amount, ordered_at + delay

    def touch(self) -> tuple:
        touched_at = self.instant()
        return (
            self.maybe(touched_at, 0.8),
            *self.key(),
            self.visitor(),
            touched_at + self.choice(_DELAYS),
        )

    def hit(self) -> tuple:
        category = self.choice(_CATEGORIES)
        label = self.key()[0]
        if self.random() < 0.2:
            category = self.choice(_CONVERSIONS)
            label = self.choice(_DOCS)
        view = self.choice(["1", "1", "2", "3", "9", None])
        session = self.maybe(self.randrange(6))
        day = self.maybe(self.day())
        return view, day, session, self.visitor(), category, label, self.instant()

    def server_hit(self) -> tuple:
        served_at = at("2024-01-30") + self.randrange(-20, 20) * timedelta(minutes=15)
        site = self.choice([*_REGULAR_SITES, *_REGULAR_SITES, "A.example", None])
        visitor = self.visitor() if self.random() < 0.5 else f"v{self.randrange(12)}"
        jitter = self.choice([-1, 0, 0, 1]) * _ONE_MICROSECOND
        return (
            served_at + jitter,
            site,
            visitor,
            self.choice(_CATEGORIES),
            self.key()[0],
        )

    def attempt(self) -> tuple:
        sent_at = at("2024-01-31") + timedelta(seconds=150 * self.randrange(-40, 40))
        status = self.choice([200, 200, 200, 204, 500, None])
        event = self.day(), self.choice(["TRK-A", "TRK-B"]), self.choice(_CONVERSIONS)
        error = None if status else self.choice(["timeout", "reset\nby peer"])
        return (
            sent_at,
            *event,
            self.choice(_DOCS[:12]),
            self.choice([1, 1, 2]),
            status,
            error,
        )

    def review(self, review_id: int) -> tuple:
        return review_id, at("2024-02-20") + self.choice(
            [-_ONE_MICROSECOND, -_ONE_MICROSECOND, timedelta(0), timedelta(3)]
        )

    def visitor_review(self, review_id: int) -> tuple:
        verdict = self.choice(["customer", "customer", "staff", "robot", None])
        return *self.review(review_id), self.visitor(), verdict

    def match_review(self, review_id: int) -> tuple:
        order_key = self.key()[::-1]
        touch_key = self.key()[::-1]
        return (
            *self.review(review_id),
            *order_key,
            *touch_key,
            self.choice([True, True, False, None]),
        )

    def cell(self, column_name: str | None) -> str:
        if column_name and column_name.endswith("date"):
            return self.choice(
                [f"{self.day():%Y%m%d}"] * 6 + ["20240230", "2024-01-15", "", "1"]
            )
        if column_name and column_name.endswith("Label"):
            return self.key()[0] or "(not set)"
        if column_name and column_name.endswith("Id"):
            return self.visitor() or 'a "quoted"\nline'
        return self.choice(["1", "2", "3", "007", "1.5", "many", "9" * 20])

    def report(self) -> dict:
        dimensions, metrics = self.choice(_HEADERS)
        entries = [{"name": name} if name else {} for name in metrics]
        header = {
            "dimensions": dimensions,
            "metricHeader": {"metricHeaderEntries": entries},
        }
        rows = []
        for _ in range(self.choice([0, 3, 9])):
            dimension_values, metric_values = [*map(self.cell, dimensions)], [
                *map(self.cell, metrics)
            ]
            row_variants = [
                {"dimensions": dimension_values, "metrics": [{"values": metric_values}]}
            ] * 8 + [
                {
                    "dimensions": dimension_values,
                    "metrics": [{"values": [v]} for v in [*metric_values, "9"]],
                },
                {
                    "dimensions": dimension_values[1:],
                    "metrics": [{"values": metric_values}],
                },
                {
                    "dimensions": dimension_values,
                    "metrics": [{"values": metric_values}, {}],
                },
                {"dimensions": dimension_values},
                {},
            ]
            rows.append(self.choice(row_variants))
        report = {"columnHeader": header, "data": {"rows": rows}}
        return self.choice(
            [report] * 8 + [{"data": {"rows": rows}}, {"columnHeader": header}, {}]
        )

    def answers(self, request_id: int) -> list[tuple]:
        rows = []
        for attempt in self.sample([1, 2, 3, 10, 11], self.choice([1, 2, 3])):
            end_days_ago = self.choice([0, 5, 40, 45])
            pull_date = date(2024, 1, self.choice([29, 30, 30]))
            window = (
                self.choice(["1", "1", "2", "9"]),
                pull_date,
                end_days_ago + 4,
                end_days_ago,
            )
            valid_body = json.dumps(
                {"reports": [self.report() for _ in range(self.randrange(4))]}
            )
            body = (
                valid_body if self.random() < 0.8 else self.choice([*_BAD_BODIES, "{}"])
            )
            status = self.choice([200, 200, 503])
            rows.append((request_id, attempt, *window, self.instant(), status, body))
        return rows

    def with_copies(self, rows: list[tuple], reload: bool = False) -> list[tuple]:
        duplicates = self.choices(rows, k=len(rows) // 6)
        if reload:
            reloaded_rows = self.choices(rows, k=len(rows) // 6)
            duplicates += [
                (*row[:-1], row[-1] + timedelta(days=2)) for row in reloaded_rows
            ]
        return self.sample(rows + duplicates, len(rows) + len(duplicates))


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every raw table. Two of the three sites share a tracker."""
    generator = _EdgeCaseGenerator(seed)

    def generate_with_reloads(row_factory, count: int) -> list[tuple]:
        return generator.with_copies([row_factory() for _ in range(count)], reload=True)

    return {
        "sites": [*SITES, ("3", "c.example", "TRK-B")],
        "offline_orders": generate_with_reloads(generator.order, 500),
        "request_touches": generate_with_reloads(generator.touch, 90),
        "contact_touches": generate_with_reloads(generator.touch, 110),
        "chat_touches": generate_with_reloads(generator.touch, 130),
        "communication_touches": generate_with_reloads(generator.touch, 150),
        "web_events": generate_with_reloads(generator.hit, 900),
        "report_responses": generator.with_copies(
            [row for n in range(90) for row in generator.answers(n)]
        ),
        "delivery_log": generator.with_copies(
            [generator.attempt() for _ in range(400)]
        ),
        "server_hits": generator.with_copies(
            [generator.server_hit() for _ in range(1500)]
        ),
        "visitor_reviews": generator.with_copies(
            [generator.visitor_review(n) for n in range(200)]
        ),
        "match_reviews": generator.with_copies(
            [generator.match_review(n) for n in range(3000)]
        ),
    }
