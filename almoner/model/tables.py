"""Table definitions that drive all readers, audits, loads, deletes and key updates."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
COUNTER = IntegerType()
MONEY = DecimalType(15, 2)
TEXT = StringType()
TIME = TimestampNTZType()


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` limits string length, in code points."""

    name: str
    type: DataType
    max_length: int | None = None


@dataclass(frozen=True)
class Table:
    """A table definition and its constraints.

    A foreign key references the entity table whose primary key column has the same name. With
    ``follows_key_changes``, parent key updates propagate to this table (ON UPDATE CASCADE); otherwise,
    a key that this table references cannot be changed (ON UPDATE RESTRICT).
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    foreign_keys: tuple[str, ...] = ()
    follows_key_changes: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def is_numbered(self) -> bool:
        """Whether the primary key is a single surrogate ID that the library generates for new rows."""
        return len(self.key) == 1 and self.fields[0].type == ID

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


CAMPAIGN_ID = Field("campaign_id", ID)
EVENT_ID = Field("event_id", ID)
VOLUNTEER_ID = Field("volunteer_id", ID)
MEMBER_ID = Field("member_id", ID)
DONOR_ID = Field("donor_id", ID)
EMPLOYEE_ID = Field("employee_id", ID)
POST_ID = Field("post_id", ID)
EXPENSE_ID = Field("expense_id", ID)
LOCATION = Field("location", TEXT, 100)
NAME = Field("name", TEXT, 200)
CONTACT_INFO = Field("contact_info", TEXT, 50)
TIER = Field("tier", TEXT, 50)
DESCRIPTION = Field("description", TEXT)
PURPOSE = Field("purpose", TEXT)
EXPENSE_TYPE = Field("expense_type", TEXT, 75)
PAYMENT_METHOD = Field("payment_method", TEXT, 150)


def _entity_table(
    name: str, *fields: Field, foreign_keys: tuple[str, ...] = ()
) -> Table:
    """Define an entity table whose primary key is its first column."""
    return Table(name, fields, key=(fields[0].name,), foreign_keys=foreign_keys)


def _junction_table(name: str, left_key: Field, right_key: Field) -> Table:
    """Define a many-to-many junction table with both columns as its composite primary key."""
    columns = (left_key.name, right_key.name)
    return Table(
        name,
        (left_key, right_key),
        key=columns,
        foreign_keys=columns,
        follows_key_changes=True,
    )


ENTITIES = (
    _entity_table(
        "campaigns",
        CAMPAIGN_ID,
        Field("cost", MONEY),
        NAME,
        DESCRIPTION,
        Field("start_date", TIME),
        Field("end_date", TIME),
    ),
    _entity_table(
        "org_events",
        EVENT_ID,
        NAME,
        LOCATION,
        DESCRIPTION,
        Field("event_time", TIME),
        Field("fundraised_amount", MONEY),
    ),
    _entity_table(
        "volunteers",
        VOLUNTEER_ID,
        NAME,
        Field("num_participated_in", COUNTER),
        TIER,
        CONTACT_INFO,
    ),
    _entity_table("members", MEMBER_ID, NAME, CONTACT_INFO),
    _entity_table("donors", DONOR_ID, NAME, CONTACT_INFO, TIER),
    _entity_table("employees", EMPLOYEE_ID, NAME, Field("salary", MONEY)),
    _entity_table(
        "website_posts",
        POST_ID,
        Field("posted_time", TIME),
        Field("post_summary", TEXT),
    ),
    _entity_table(
        "offices", LOCATION, Field("rent", MONEY), Field("office_phone", TEXT, 14)
    ),
    _entity_table(
        "expenses",
        EXPENSE_ID,
        Field("amount", MONEY),
        Field("expense_date", TIME),
        PURPOSE,
        EXPENSE_TYPE,
    ),
    _entity_table(
        "funds",
        Field("deposit_id", ID),
        CAMPAIGN_ID,
        DONOR_ID,
        Field("amount", MONEY),
        Field("deposit_date", TIME),
        PAYMENT_METHOD,
        foreign_keys=("campaign_id", "donor_id"),
    ),
)

RELATIONSHIPS = (
    _junction_table("holds", CAMPAIGN_ID, EVENT_ID),
    _junction_table("participates_in", CAMPAIGN_ID, VOLUNTEER_ID),
    _junction_table("scheduled_for", VOLUNTEER_ID, EVENT_ID),
    _junction_table("supports", MEMBER_ID, EVENT_ID),
    _junction_table("manages", EMPLOYEE_ID, CAMPAIGN_ID),
    _junction_table("updates", CAMPAIGN_ID, POST_ID),
    _junction_table("posts", EMPLOYEE_ID, POST_ID),
    _junction_table("works_at", LOCATION, EMPLOYEE_ID),
    Table(
        "incurs",
        (EXPENSE_ID, LOCATION, CAMPAIGN_ID, EMPLOYEE_ID),
        foreign_keys=("expense_id", "location", "campaign_id", "employee_id"),
    ),
)

# Optional table of free-text notes on any record.
ANNOTATIONS = _entity_table(
    "annotations",
    Field("annotation_id", ID),
    Field("entity_type", TEXT, 50),
    Field("entity_id", ID),
    Field("annotation", TEXT),
)

# Export format for relationships: a union of all relationship tables, with `kind` identifying each row's table.
LINKS = Table(
    "links",
    (
        Field("kind", TEXT),
        CAMPAIGN_ID,
        EVENT_ID,
        VOLUNTEER_ID,
        MEMBER_ID,
        EMPLOYEE_ID,
        POST_ID,
        EXPENSE_ID,
        LOCATION,
    ),
)

TABLES = {table.name: table for table in (*ENTITIES, *RELATIONSHIPS, ANNOTATIONS)}
REQUIRED_NAMES = tuple(table.name for table in (*ENTITIES, *RELATIONSHIPS))
RELATIONSHIP_NAMES = tuple(table.name for table in RELATIONSHIPS)
ENTITY_BY_KEY = {table.key[0]: table for table in ENTITIES}

# Maps each foreign key ID column to the column used instead to reference a row in the same delivery.
ROW_REFERENCES = {
    field.name: field.name.replace("_id", "_row")
    for field in (
        CAMPAIGN_ID,
        EVENT_ID,
        VOLUNTEER_ID,
        MEMBER_ID,
        EMPLOYEE_ID,
        POST_ID,
        EXPENSE_ID,
        DONOR_ID,
    )
}

# A union of new rows for any table, before surrogate IDs are assigned. `kind` identifies each row's target table.
DELIVERY = Table(
    "delivery",
    (
        Field("row_id", ID),
        Field("kind", TEXT),
        *(Field(name, ID) for name in ROW_REFERENCES.values()),
        *dict.fromkeys(
            field
            for table in TABLES.values()
            for field in table.fields
            if field.name not in ("deposit_id", "annotation_id")
        ),
    ),
    key=("row_id",),
)


def get_child_tables(key: str) -> list[Table]:
    """Return the tables with a foreign key to the entity whose primary key column is ``key``."""
    return [table for table in TABLES.values() if key in table.foreign_keys]
