"""Request log schema: raw, unvalidated staff input, one row per entry."""

from almoner.model.tables import (
    CAMPAIGN_ID,
    CONTACT_INFO,
    DESCRIPTION,
    DONOR_ID,
    EVENT_ID,
    EXPENSE_TYPE,
    ID,
    LOCATION,
    MEMBER_ID,
    NAME,
    PAYMENT_METHOD,
    PURPOSE,
    TEXT,
    TIER,
    TIME,
    VOLUNTEER_ID,
    Field,
    Table,
)

# Numeric and timestamp fields that arrive as strings.
NUMBER_FIELDS = ("amount", "num_participated_in")
TIME_FIELDS = ("start_date", "end_date", "event_time", "expense_date", "deposit_date")

# A request may be delivered more than once; rows with the same request_id are exact duplicates.
REQUESTS = Table(
    "requests",
    (
        Field("request_id", ID),
        Field("submitted_at", TIME),
        Field("kind", TEXT),
        Field("parent_request_id", ID),
        CAMPAIGN_ID,
        EVENT_ID,
        VOLUNTEER_ID,
        DONOR_ID,
        MEMBER_ID,
        Field("new_campaign_id", ID),
        Field("new_volunteer_id", ID),
        NAME,
        CONTACT_INFO,
        LOCATION,
        DESCRIPTION,
        PURPOSE,
        EXPENSE_TYPE,
        PAYMENT_METHOD,
        TIER,
        *(Field(name, TEXT) for name in (*NUMBER_FIELDS, *TIME_FIELDS)),
        Field("lookup_key", TEXT),
    ),
)

# The fields used by each request type. Its other columns are ignored.
FIELDS_BY_KIND = {
    "create_campaign": (
        "name",
        "description",
        "amount",
        "start_date",
        "end_date",
        "expense_date",
        "purpose",
        "expense_type",
    ),
    "setup_register": ("parent_request_id", "name", "contact_info"),
    "setup_enroll": ("parent_request_id", "volunteer_id"),
    "setup_event": (
        "parent_request_id",
        "name",
        "location",
        "description",
        "event_time",
    ),
    "setup_schedule": ("parent_request_id", "volunteer_id"),
    "add_event": ("campaign_id", "name", "location", "description", "event_time"),
    "register_volunteer": ("name", "contact_info"),
    "save_volunteer": (
        "volunteer_id",
        "name",
        "contact_info",
        "num_participated_in",
        "tier",
    ),
    "enroll_volunteer": ("volunteer_id", "campaign_id"),
    "schedule_volunteer": ("volunteer_id", "event_id"),
    "add_expense": ("campaign_id", "amount", "expense_date", "purpose", "expense_type"),
    "add_donation": (
        "campaign_id",
        "donor_id",
        "amount",
        "deposit_date",
        "payment_method",
    ),
    "delete_campaign": ("campaign_id",),
    "delete_event": ("event_id",),
    "delete_volunteer": ("volunteer_id",),
    "delete_donor": ("donor_id",),
    "delete_member": ("member_id",),
    "renumber_campaign": ("campaign_id", "new_campaign_id"),
    "renumber_volunteer": ("volunteer_id", "new_volunteer_id"),
    "view_campaign": ("campaign_id",),
    "view_donor": ("donor_id",),
    "view_volunteer": ("lookup_key",),
    "run_report": ("lookup_key",),
}

# Read-only request types.
READ_KINDS = ("view_campaign", "view_donor", "view_volunteer", "run_report")
