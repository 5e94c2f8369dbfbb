"""Sequential, in-memory reference implementation used to verify the request log replay."""

import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from almoner.model.requests import FIELDS_BY_KIND, READ_KINDS, REQUESTS, TIME_FIELDS
from almoner.model.tables import (
    ENTITIES,
    ENTITY_BY_KEY,
    RELATIONSHIP_NAMES,
    TABLES,
    get_child_tables,
)
from tests.support import as_records


class RequestRejected(Exception):
    pass


def require(condition, reason: str) -> None:
    if not condition:
        raise RequestRejected(reason)


def parse(field_name: str, raw_value, submitted_at: datetime):
    if not isinstance(raw_value, str):
        return raw_value
    trimmed = raw_value.strip(" ")
    if field_name == "amount":
        require(
            re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)?", trimmed, re.ASCII),
            "bad_value",
        )
        require(abs(Decimal(trimmed)) < Decimal("9999999999999.995"), "bad_value")
        return Decimal(trimmed).quantize(Decimal("0.01"), ROUND_HALF_UP)
    if field_name == "num_participated_in":
        require(
            re.fullmatch(r"[+-]?\d+", trimmed, re.ASCII)
            and -(2**31) <= int(trimmed) < 2**31,
            "bad_value",
        )
        return int(trimmed)
    if field_name in TIME_FIELDS:
        if field_name == "expense_date" and trimmed == "t":
            trimmed = submitted_at.date().isoformat()
        require(
            re.fullmatch(
                r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?", trimmed, re.ASCII
            ),
            "bad_value",
        )
        try:
            return datetime.fromisoformat(trimmed)
        except ValueError as error:
            raise RequestRejected("bad_value") from error
    require(
        len(raw_value) <= (REQUESTS.field(field_name).max_length or len(raw_value)),
        "bad_value",
    )
    return raw_value


class SequentialReplay:
    def __init__(self, export: dict[str, list]):
        self.tables = {
            table.name: as_records(table.name, export.get(table.name, []))
            for table in ENTITIES
        }
        for name in RELATIONSHIP_NAMES:
            link_rows = [
                link for link in export.get("links", []) if link["kind"] == name
            ]
            self.tables[name] = as_records(name, link_rows + export.get(name, []))
        self.counts = {
            key: max((row[key] for row in self.tables[table.name]), default=0)
            for key, table in ENTITY_BY_KEY.items()
        }
        self.outcomes = {}
        for request in sorted(
            as_records("requests", export["requests"]),
            key=lambda row: row["request_id"],
        ):
            if request["request_id"] not in self.outcomes:
                self._apply(request)

    def _apply(self, request: dict) -> None:
        kind, self.issued = request["kind"], None
        try:
            require(kind in FIELDS_BY_KIND, "invalid_choice")
            require(kind not in READ_KINDS, "read_only")
            fields = {
                name: parse(name, request[name], request["submitted_at"])
                for name in FIELDS_BY_KIND[kind]
            }
            status = getattr(self, kind)(**fields) or "accepted"
        except RequestRejected as error:
            status = str(error)
        request_id = request["request_id"]
        self.outcomes[request_id] = {
            "request_id": request_id,
            "kind": kind,
            "status": status,
            "issued_id": self.issued,
        }

    def find(self, table: str, **filters) -> list[dict]:
        if None in filters.values():
            return []
        return [row for row in self.tables[table] if filters.items() <= row.items()]

    def stored(self, key: str, value) -> list[dict]:
        return self.find(ENTITY_BY_KEY[key].name, **{key: value})

    def insert(self, table: str, **values) -> dict:
        self.tables[table].append(
            {column: values.get(column) for column in TABLES[table].columns}
        )
        return self.tables[table][-1]

    def remove(self, table: str, key: str, value) -> None:
        self.tables[table] = [row for row in self.tables[table] if row[key] != value]

    def next_id(self, key: str) -> int:
        self.counts[key] += 1
        require(not self.stored(key, self.counts[key]), "id_taken")
        self.issued = self.counts[key] if self.issued is None else self.issued
        return self.counts[key]

    def parent(self, request_id, kind: str) -> int:
        outcome = self.outcomes.get(request_id)
        require(
            outcome and outcome["kind"] == kind and outcome["status"] == "accepted",
            "no_parent",
        )
        return outcome["issued_id"]

    def retier(self, volunteer: dict) -> None:
        volunteer["tier"] = (
            "Experienced"
            if (volunteer["num_participated_in"] or 0) >= 3
            else "Beginner"
        )

    def create_campaign(
        self, name, description, start_date, end_date, **expense_fields
    ):
        campaign_id = self.next_id("campaign_id")
        campaign_fields = {
            "name": name,
            "description": description,
            "start_date": start_date,
            "end_date": end_date,
        }
        self.insert(
            "campaigns",
            campaign_id=campaign_id,
            cost=expense_fields["amount"],
            **campaign_fields,
        )
        self.add_expense(campaign_id, **expense_fields)

    def add_expense(self, campaign_id, **fields):
        require(self.stored("campaign_id", campaign_id), "unknown_campaign")
        expense = self.insert(
            "expenses", expense_id=self.next_id("expense_id"), **fields
        )
        self.insert("incurs", expense_id=expense["expense_id"], campaign_id=campaign_id)

    def add_event(self, campaign_id, **fields):
        require(self.stored("campaign_id", campaign_id), "unknown_campaign")
        event = self.insert(
            "org_events",
            event_id=self.next_id("event_id"),
            fundraised_amount=Decimal(0),
            **fields,
        )
        self.insert("holds", campaign_id=campaign_id, event_id=event["event_id"])

    def add_donation(self, campaign_id, donor_id, **fields):
        require(
            campaign_id is None or self.stored("campaign_id", campaign_id),
            "unknown_campaign",
        )
        require(donor_id is None or self.stored("donor_id", donor_id), "unknown_donor")
        deposit_id = self.next_id("deposit_id")
        self.insert(
            "funds",
            deposit_id=deposit_id,
            campaign_id=campaign_id,
            donor_id=donor_id,
            **fields,
        )

    def register_volunteer(self, **fields):
        volunteer_id = self.next_id("volunteer_id")
        self.retier(
            self.insert(
                "volunteers", volunteer_id=volunteer_id, num_participated_in=0, **fields
            )
        )

    def save_volunteer(self, volunteer_id, **fields):
        require(volunteer_id is not None, "missing_id")
        status = "updated" if self.stored("volunteer_id", volunteer_id) else "inserted"
        self.remove("volunteers", "volunteer_id", volunteer_id)
        self.retier(self.insert("volunteers", volunteer_id=volunteer_id, **fields))
        return status

    def enroll_volunteer(self, **enrollment):
        require(
            matches := self.stored("volunteer_id", enrollment["volunteer_id"]),
            "unknown_volunteer",
        )
        require(
            self.stored("campaign_id", enrollment["campaign_id"]), "unknown_campaign"
        )
        require(not self.find("participates_in", **enrollment), "duplicate")
        self.insert("participates_in", **enrollment)
        if matches[0]["num_participated_in"] not in (None, 2**31 - 1):
            matches[0]["num_participated_in"] += 1
        self.retier(matches[0])

    def schedule_volunteer(self, volunteer_id, event_id):
        require(self.stored("event_id", event_id), "unknown_event")
        scheduled_ids = {
            link["volunteer_id"]
            for link in self.find("scheduled_for", event_id=event_id)
        }
        enrolled_ids = {
            link["volunteer_id"]
            for event_link in self.find("holds", event_id=event_id)
            for link in self.find(
                "participates_in", campaign_id=event_link["campaign_id"]
            )
        }
        require(
            any(
                self.stored("volunteer_id", available_id)
                for available_id in enrolled_ids - scheduled_ids
            ),
            "nobody_available",
        )
        require(self.stored("volunteer_id", volunteer_id), "unknown_volunteer")
        require(volunteer_id not in scheduled_ids, "duplicate")
        self.insert("scheduled_for", volunteer_id=volunteer_id, event_id=event_id)

    def setup_register(self, parent_request_id, **fields):
        self.parent(parent_request_id, "create_campaign")
        self.register_volunteer(**fields)

    def setup_enroll(self, parent_request_id, volunteer_id):
        self.enroll_volunteer(
            campaign_id=self.parent(parent_request_id, "create_campaign"),
            volunteer_id=volunteer_id,
        )

    def setup_event(self, parent_request_id, **fields):
        self.add_event(self.parent(parent_request_id, "create_campaign"), **fields)

    def setup_schedule(self, parent_request_id, volunteer_id):
        self.schedule_volunteer(
            volunteer_id, self.parent(parent_request_id, "setup_event")
        )

    def delete_campaign(self, campaign_id):
        require(self.stored("campaign_id", campaign_id), "not_found")
        for table in (TABLES["campaigns"], *get_child_tables("campaign_id")):
            self.remove(table.name, "campaign_id", campaign_id)
        return "deleted"

    def delete_unused(self, **fields):
        ((key, value),) = fields.items()
        require(self.stored(key, value), "not_found")
        require(
            not any(self.find(child.name, **fields) for child in get_child_tables(key)),
            "referenced",
        )
        self.remove(ENTITY_BY_KEY[key].name, key, value)
        return "deleted"

    delete_event = delete_volunteer = delete_donor = delete_member = delete_unused

    def renumber(self, key: str, old_id, new_id, blocked: bool = False) -> dict:
        require(matches := self.stored(key, old_id), "not_found")
        require(new_id is not None and not self.stored(key, new_id), "bad_new_id")
        require(not blocked, "blocked")
        for row in matches + [
            row
            for child in get_child_tables(key)
            for row in self.find(child.name, **{key: old_id})
        ]:
            row[key] = new_id
        return matches[0]

    def renumber_campaign(self, campaign_id, new_campaign_id):
        blocked = any(
            self.find(table, campaign_id=campaign_id) for table in ("funds", "incurs")
        )
        self.renumber("campaign_id", campaign_id, new_campaign_id, blocked)

    def renumber_volunteer(self, volunteer_id, new_volunteer_id):
        self.retier(self.renumber("volunteer_id", volunteer_id, new_volunteer_id))
