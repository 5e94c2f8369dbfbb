"""Generate a small random database with data quality issues and skewed foreign keys.

Each foreign key column has a hot key that accounts for about a third of the rows.
All names, contacts and malformed values are synthetic.
"""

import random
from datetime import datetime, timedelta

from almoner.model.requests import FIELDS_BY_KIND, REQUESTS, TIME_FIELDS
from almoner.model.tables import ENTITIES, LINKS, MONEY, RELATIONSHIP_NAMES, TIME

TABLE_SIZES = {
    "campaigns": 24,
    "org_events": 50,
    "volunteers": 40,
    "members": 25,
    "donors": 40,
    "employees": 8,
}
TABLE_SIZES |= {"website_posts": 20, "offices": 6, "expenses": 60, "funds": 900}

REQUEST_KINDS = (
    [*FIELDS_BY_KIND] * 3
    + ["enroll_volunteer", "schedule_volunteer"] * 4
    + ["help", None]
)
NAMES = [
    "Ada Lind",
    "ada lind",
    " Ada Lind ",
    "Ada Lund",
    "Ida Lunde",
    "Bo Ek",
    "Bo Eke",
    "Zoë",
    "Zoe\u0308",
    "007",
]
NAMES += [
    "",
    " ",
    "Cy Moor",
    "Di Park",
    "Ed Quay",
    "Flo Rye",
    "ÅSA ÖST",
    "åsa öst",
    "🌱" * 200,
    "n" * 201,
]
FREE_TEXT_VALUES = [
    "",
    " ",
    'a "quote", a comma',
    "two\nlines\r\n",
    "back\\slash\\",
    "\\N",
    "100%0A",
    "#tag",
    "\t\0",
]
FREE_TEXT_VALUES += ["﻿🌱", '"']
TEXT_VALUES_BY_FIELD = {
    "name": NAMES,
    "contact_info": [
        "a@mail.test",
        " A@MAIL.TEST",
        "555-0100",
        "555-0101",
        "b@mail.test",
        "n/a",
        "",
        "c" * 51,
    ],
    "tier": ["PLATINUM", "GOLD", "SILVER", "BRONZE"] * 4
    + ["gold", "GOLD ", "", "Beginner", "Experienced", "t" * 51],
    "office_phone": [
        "555-010-1000",
        "abc-def-ghij",
        "🌱🌱🌱-\n12-3456",
        "5550101000",
        "",
        "555-010-1000 ",
    ],
    "expense_type": [
        "Travel",
        "travel",
        " Travel",
        "Rent",
        "Café",
        "",
        "Print",
        "e" * 76,
    ],
    "payment_method": ["card"] * 4
    + [" Card ", "CHÈQUE", "chèque", "card\t", "", "p" * 151],
    "location": ["North", "north", "North ", "", "South", "l" * 101],
}
AMOUNTS = [
    "0",
    "0.01",
    "-0.25",
    "5",
    "5",
    "5",
    "20",
    "20",
    "33.33",
    "-40",
    "999.99",
    "1000",
    "-1000",
    "2500.50",
]
EDGE_TIMES = [
    "2025-07-01",
    "2025-07-01 12:00",
    "2025-07-01 11:59:59.999999",
    "2025-07-01 09:00",
    "2025-07-01 16:00",
]
EDGE_TIMES += [
    "2025-06-30 23:59:59.999999",
    "2024-12-31 23:59:59",
    "2025-01-01",
    "2024-09-08 00:30",
    "2024-02-29",
]
RAW_AMOUNTS = [
    " 30.00 ",
    "+20",
    "75.",
    ".5",
    "-0.005",
    "2.5e2",
    "1E-99",
    "0e99",
    "9999999999999.994",
]
RAW_AMOUNTS += [
    "9999999999999.995",
    "1e14",
    "1e100",
    "",
    "ten",
    "1,250",
    "５０",
    "5\n",
    "\t5",
    "NaN",
    ".",
]
RAW_TIMES = [
    " 2025-06-01 ",
    "0001-01-01",
    "9999-12-31 23:59:59",
    "2024-09-08 00:30:00",
    "t",
    " t ",
    "T",
    "",
]
RAW_TIMES += [
    "0000-01-01",
    "2025-02-30",
    "2025",
    "2025-6-1",
    "2025-06-01T10:00:00",
    "2025-06-01 24:00:00",
]
RAW_COUNTERS = [
    "0",
    "2",
    "3",
    " +7 ",
    "-1",
    "007",
    "2147483647",
    "2147483648",
    "1.0",
    "",
]


def generate_messy_tables(seed: int, request_count: int = 700) -> dict[str, list[dict]]:
    return _MessyDataGenerator(seed).tables(request_count)


class _MessyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.ids = {table.key[0]: self._keys(table.name) for table in ENTITIES}

    def tables(self, request_count: int) -> dict[str, list[dict]]:
        tables = {
            table.name: [
                self._row(table) | {table.key[0]: key} for key in self.ids[table.key[0]]
            ]
            for table in ENTITIES
        }
        for duplicate, original in zip(
            tables["funds"][:30], tables["funds"][30:45] * 2
        ):
            duplicate |= original | {"deposit_id": duplicate["deposit_id"]}
        tables["links"] = self._with_copies([self._link() for _ in range(600)])
        requests = []
        for i in range(request_count):
            requests.append(self._request(3 * i + 1, requests))
        return tables | {"requests": self._with_copies(requests)}

    def _keys(self, table: str) -> list:
        if table == "offices":
            return TEXT_VALUES_BY_FIELD["location"]
        base = 2**33 if table in ("donors", "org_events") else -2
        return [
            base + offset
            for offset in self.random.sample(
                range(TABLE_SIZES[table] + 4), TABLE_SIZES[table]
            )
        ]

    def _id(self, key: str, reach: float = 0.7):
        """Sample a foreign key, mostly from the first `reach` fraction of IDs so that some records stay unlinked."""
        existing_ids = self.ids[key]
        draw = self.random.random()
        if draw < 0.33:
            return existing_ids[0]
        if draw < 0.9:
            return self.random.choice(existing_ids[: round(len(existing_ids) * reach)])
        return (
            "Nowhere"
            if key == "location"
            else self.random.randint(min(existing_ids), max(existing_ids) + 4)
        )

    def _time(self):
        if self.random.random() < 0.15:
            return self.random.choice(EDGE_TIMES)
        days = self.random.choice(
            [self.random.randint(-1100, 100), self.random.randint(-12, 5)]
        )
        return datetime(2025, 7, 1) + timedelta(
            days=days, hours=self.random.choice([0, 0, 9, 12, 13, 23])
        )

    def _value(self, field):
        if self.random.random() < 0.07:
            return None
        if field.name in self.ids:
            return self._id(field.name)
        if field.type == MONEY:
            return (
                "9999999999999.99"
                if self.random.random() < 0.005
                else self.random.choice(AMOUNTS)
            )
        if field.type == TIME:
            return self._time()
        if field.name == "num_participated_in":
            return self.random.choice([-1, 0, 1, 2, 2, 3, 9, 2**31 - 1])
        return self.random.choice(
            TEXT_VALUES_BY_FIELD.get(field.name, FREE_TEXT_VALUES)
        )

    def _row(self, table) -> dict:
        return {field.name: self._value(field) for field in table.fields}

    def _link(self) -> dict:
        link = self._row(LINKS) | {
            "kind": self.random.choice([*RELATIONSHIP_NAMES, "HOLDS", "funds"])
        }
        if link["kind"] == "incurs" and self.random.random() < 0.8:
            link |= dict.fromkeys(
                self.random.sample(["location", "campaign_id", "employee_id"], 2)
            )
        return link

    def _request(self, request_id: int, earlier: list[dict]) -> dict:
        def sample_raw_value(default: str, edge_cases: list[str]) -> str | None:
            return (
                self.random.choice([None, *edge_cases])
                if self.random.random() < 0.25
                else default
            )

        kind = self.random.choice(REQUEST_KINDS)
        parent_kind = "setup_event" if kind == "setup_schedule" else "create_campaign"
        parent_ids = [
            request["request_id"]
            for request in earlier
            if request["kind"] == parent_kind
        ][-2:]
        delay = timedelta(
            minutes=request_id // 30 * 20, seconds=self.random.choice([0, 0, 0.5])
        )
        volunteer_id = str(self._id("volunteer_id"))
        return (
            self._row(REQUESTS)
            | {
                key: self._id(key, reach=1)
                for key in self.ids
                if key.endswith("_id") and self.random.random() < 0.6
            }
            | {name: sample_raw_value("2025-06-15", RAW_TIMES) for name in TIME_FIELDS}
            | {
                f"new_{key}": self._new_id(key)
                for key in ("campaign_id", "volunteer_id")
            }
            | {
                "request_id": request_id,
                "submitted_at": datetime(2025, 6, 1) + delay,
                "kind": kind,
                "parent_request_id": self.random.choice(
                    parent_ids * 5 + [None, request_id + 3, request_id - 3]
                ),
                "amount": sample_raw_value(self.random.choice(AMOUNTS), RAW_AMOUNTS),
                "num_participated_in": sample_raw_value("2", RAW_COUNTERS),
                "lookup_key": self.random.choice(
                    [
                        volunteer_id,
                        "0" + volunteer_id,
                        volunteer_id + "\n",
                        "9" * 25,
                        self.random.choice(NAMES),
                        None,
                    ]
                    + [f"{self.random.choice('Qq')}{self.random.randint(0, 13)}"] * 4
                    + [" Q2", "Q01"]
                ),
            }
        )

    def _new_id(self, key: str) -> int | None:
        near_max_id = max(self.ids[key]) + self.random.randint(-8, 9)
        return self.random.choice([None, self._id(key, reach=1), *[near_max_id] * 5])

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.random.choices(rows, k=len(rows) // 10)
        return self.random.sample(with_duplicates, len(with_duplicates))
