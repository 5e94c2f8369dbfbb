"""Field-level validation of staff input, reporting why a request value is invalid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.logic import choose_by
from almoner.functions.parsing import parse_field
from almoner.model.requests import NUMBER_FIELDS, REQUESTS, TIME_FIELDS
from almoner.model.tables import MONEY
from almoner.sources.warehouse import read_requests

CHECKED_FIELDS = (
    *NUMBER_FIELDS,
    *TIME_FIELDS,
    *(field.name for field in REQUESTS.fields if field.max_length),
)


def conform_types(requests: DataFrame) -> DataFrame:
    """Return the outcome (ok, malformed, overflow or too_long) and any parsed value for each non-null request field."""
    fields = requests.select("request_id", "submitted_at", *CHECKED_FIELDS).distinct()
    raw_values = fields.unpivot(
        ["request_id", "submitted_at"], CHECKED_FIELDS, "field", "typed"
    ).dropna(subset="typed")
    parsed = {name: parse_field(name, F.col("typed")) for name in CHECKED_FIELDS}
    error = choose_by("field", {name: field.problem for name, field in parsed.items()})
    return raw_values.select(
        "request_id",
        "field",
        F.coalesce(error, F.lit("ok")).alias("outcome"),
        choose_by(
            "field", {name: parsed[name].value.cast(MONEY) for name in NUMBER_FIELDS}
        ).alias("number_value"),
        choose_by("field", {name: parsed[name].value for name in TIME_FIELDS}).alias(
            "time_value"
        ),
    )


def run_conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw amounts, counters and dates, and flag values that are malformed, overflow or are too long."""
    return conform_types(read_requests(spark, data_dir))
