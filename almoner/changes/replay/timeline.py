"""Point-in-time resolution of ids and references to records during log replay.

Time is measured in request ids. Ids can be released and reused, so a ``record`` is a surrogate key made of its
original id and the request that created it. A stored row belongs to the first record to hold the id it references.
"""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.changes.change import is_successful
from almoner.changes.replay.chains import propagate_along_chains, find_chains
from almoner.database import Database
from almoner.functions.logic import is_true
from almoner.operators.frames import union_by_name
from almoner.operators.ordering import max_before
from almoner.operators.skew import flag_matches, lookup_join
from almoner.session import call_concurrently
from almoner.sources.scratch import (
    materialize,
    materialize_partitions,
    materialize_if_large,
)

BEFORE_LOG = -(2**63)
AFTER_LOG = 2**63 - 1

# Schema of a verdict: the result of one validation pass for a request.
#
# A successful id change moves `record` from `old_id` to `new_id`; an insert has no old id and a delete no
# new id. `emptied_id` and `filled_id` are ids that are free or in use after the request, regardless of their
# previous state: an upserted volunteer's id is in use whether it was inserted or updated. Such a request ends a
# dependency chain, so an id that is repeatedly released and reused does not need an extra pass each time.
VERDICT_SCHEMA = {
    "status": "string",
    "record": "string",
    "old_id": "long",
    "new_id": "long",
    "emptied_id": "long",
    "filled_id": "long",
}

# Takes requests with their records resolved, provisional verdicts and their timeline, and returns new verdicts.
Validator = Callable[[DataFrame, DataFrame, "Timeline"], DataFrame]


def make_record_id(original_id_col: str, request_id_col: str | None = None) -> Column:
    """Build a record's surrogate key from its original id and creating request (omitted if it predates the log)."""
    return F.concat(
        F.col(original_id_col).cast("string"),
        F.lit("@"),
        F.col(request_id_col).cast("string") if request_id_col else F.lit(""),
    )


def validate_until_converged(
    db: Database, requests: DataFrame, key: str, validator: Validator
) -> DataFrame:
    """Validate requests against the previous pass's verdicts, initially empty, until they reach a fixed point.

    Requests not flagged ``entangled`` neither affect nor depend on those that are, so their first verdict is
    final. Later passes read only the flagged requests.
    """
    provisional = requests.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in VERDICT_SCHEMA.items()}
    ).limit(0)
    interdependent = materialize(requests.where("entangled"))
    referenced_ids = get_referenced_ids(db, interdependent, key)

    def run_pass(provisional: DataFrame, *extra_requests: DataFrame) -> DataFrame:
        timeline = Timeline(key, provisional)
        return validator(
            union_by_name(
                [timeline.resolve(interdependent, referenced_ids), *extra_requests]
            ),
            provisional,
            timeline,
        )

    def run_first_pass() -> dict[str, DataFrame]:
        independent = _with_stored_record(db, requests.where(~F.col("entangled")), key)
        return materialize_partitions(
            run_pass(provisional, independent), "entangled", ["false", "true"]
        )

    first_pass, chains = call_concurrently(
        db.spark, run_first_pass, lambda: find_chains(interdependent, key)
    )
    verdicts = first_pass["true"]
    converged_until = None
    affects_others = is_successful() | F.coalesce("emptied_id", "filled_id").isNotNull()
    # Ignore the rejection reason, since it does not affect other requests.
    effect_columns = (
        F.when(is_successful(), F.struct(*VERDICT_SCHEMA)),
        "emptied_id",
        "filled_id",
    )
    while True:
        effect_counts = (
            union_by_name([provisional, verdicts.where(affects_others)])
            .groupBy("request_id", *effect_columns)
            .count()
        )
        changed = effect_counts.where(F.col("count") == 1).select("request_id")
        first_change = changed.agg(F.min("request_id")).first()[0]
        if first_change is None:
            return union_by_name([first_pass["false"], verdicts])
        if converged_until is not None and first_change <= converged_until:
            raise RuntimeError(
                f"the verdict on request {first_change} changed after all earlier ones were settled"
            )
        propagated = (
            verdicts
            if chains is None
            else propagate_along_chains(verdicts, changed, chains)
        )
        provisional, converged_until = propagated.where(affects_others), first_change
        verdicts = materialize(run_pass(provisional))


def get_referenced_ids(db: Database, requests: DataFrame, key: str) -> DataFrame:
    """Return each id in the requests' ``key`` and ``new_<key>`` columns, with the record that held it before the log."""
    referenced_ids = requests.unpivot(
        "request_id", [key, f"new_{key}"], "column", key
    ).dropna()
    initial_record = F.when(F.col(f"{key}_stored"), make_record_id(key)).alias(
        "initial"
    )
    return materialize(
        db.flag_stored(referenced_ids, key).select(
            "request_id", "column", key, initial_record
        )
    )


def _with_stored_record(
    db: Database, requests: DataFrame, key: str, source: DataFrame | None = None
) -> DataFrame:
    """Add the ``record`` that held each request's id before the log."""
    record = F.when(F.col(f"{key}_stored"), make_record_id(key))
    return (
        db.flag_stored(requests, key, source=source)
        .withColumn("record", record)
        .drop(f"{key}_stored")
    )


def flag_within_intervals(
    requests: DataFrame, intervals: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Flag requests that fall between ``since`` and ``until`` of any interval with the same key."""
    interval_starts = intervals.groupBy(key, F.col("since").alias("request_id")).agg(
        F.max("until").alias("_until")
    )
    combined = materialize_if_large(
        union_by_name([requests, interval_starts.dropna(subset=key)])
    )
    with_running_max = max_before(
        combined, [key], ["request_id"], source=combined, _reached=F.col("_until")
    )
    flagged = with_running_max.where(F.col("_until").isNull()).withColumn(
        output_col, is_true(F.col("_reached") > F.col("request_id"))
    )
    return flagged.drop("_until", "_reached")


class Timeline:
    """The id history of one entity, built from the verdicts for its create, renumber and delete requests.

    Lookup tables are materialized first so that Spark knows their size and can avoid shuffling the other side.
    """

    def __init__(self, key: str, verdicts: DataFrame):
        self.key = key
        self._moves = verdicts.where(is_successful()).dropna(
            how="all", subset=["old_id", "new_id"]
        )
        id_changes = self._moves.unpivot(
            ["request_id", "record"], ["old_id", "new_id"], "side", key
        ).dropna(subset=key)
        self._handovers = id_changes.select(
            key, "request_id", "record", (F.col("side") == "new_id").alias("arrives")
        )

        assignment = F.when(
            is_successful() & F.col("new_id").isNotNull(),
            F.struct("request_id", "record"),
        )
        id_states = verdicts.withColumn("arrival", assignment)
        id_states = id_states.unpivot(
            ["request_id", "arrival"], ["emptied_id", "filled_id"], "side", key
        ).dropna(subset=key)
        is_in_use = F.col("side") == "filled_id"
        self._marks = id_states.withColumns(
            {
                "state": F.struct("request_id", is_in_use.alias("held")),
                "arrival": F.when(is_in_use, F.col("arrival")),
            }
        )

    def resolve(self, requests: DataFrame, referenced_ids: DataFrame) -> DataFrame:
        """Add the records holding each request's id (``record``) and new id (``occupant``) just before it runs."""
        with_last_state = max_before(
            union_by_name([referenced_ids, self._marks]),
            [self.key],
            ["request_id", F.asc_nulls_last("column")],
            source=referenced_ids,
            last_state=F.col("state"),
            last_arrival=F.col("arrival"),
        ).dropna(subset="column")
        owner = F.when(
            F.coalesce("last_state.held", F.lit(True)),
            F.coalesce("last_arrival.record", "initial"),
        )
        owners = with_last_state.groupBy("request_id").agg(
            F.max(F.when(F.col("column") == self.key, owner)).alias("record"),
            F.max(F.when(F.col("column") != self.key, owner)).alias("occupant"),
        )
        return requests.join(owners, "request_id", "left")

    def with_record(self, db: Database, requests: DataFrame) -> DataFrame:
        """Add ``record`` as ``resolve`` does, but sort only the requests whose id changes owner during the log."""
        flagged = flag_matches(requests, self._first_handovers, self.key, "_moved")
        changed = materialize(flagged.where("_moved").drop("_moved"))
        unchanged = _with_stored_record(
            db, flagged.where(~F.col("_moved")).drop("_moved"), self.key, requests
        )
        return union_by_name(
            [
                unchanged,
                self.resolve(changed, get_referenced_ids(db, changed, self.key)).drop(
                    "occupant"
                ),
            ]
        )

    def with_end(self, df: DataFrame) -> DataFrame:
        """Add ``until``: the request after ``since`` that deletes the row's record, or ``AFTER_LOG`` if none does."""
        until = F.when(F.col("until") > F.col("since"), F.col("until")).otherwise(
            AFTER_LOG
        )
        return lookup_join(df, self._deletions, "record", "left").withColumn(
            "until", until
        )

    def with_adopter(self, stored_rows: DataFrame) -> DataFrame:
        """For orphaned rows, add the first ``record`` to be assigned their id and the assigning request, ``since``."""
        first_assignments = self._first_handovers.where("arrives")
        first_owners = first_assignments.select(
            self.key, "record", F.col("request_id").alias("since")
        )
        return lookup_join(stored_rows, first_owners, self.key, "left")

    def spans(self, stored_rows: DataFrame) -> DataFrame:
        """Return stored rows with their owning ``record`` and its validity interval, ``since`` to ``until``.

        An orphaned row uses its id as a placeholder record until the id is assigned to a real one.
        """
        joined = self.with_adopter(stored_rows).withColumn("adopted", F.col("since"))
        initial = joined.withColumns(
            {"record": make_record_id(self.key), "since": F.lit(BEFORE_LOG)}
        )
        reassigned = joined.dropna(subset="adopted").drop("adopted")
        return (
            self.with_end(union_by_name([initial, reassigned]))
            .withColumn("until", F.least("until", "adopted"))
            .drop("adopted")
        )

    def carry_stored(self, stored_rows: DataFrame) -> DataFrame:
        """Cascade changes to stored rows: apply each record's final id and drop the rows of deleted records."""
        return self._carry(
            lookup_join(stored_rows, self._fates_by_id, self.key, "left")
        )

    def carry_new(self, df: DataFrame, record_col: str = "record") -> DataFrame:
        """Cascade id changes and deletes to rows created by the log, joining on ``record_col``."""
        return self._carry(
            lookup_join(
                df,
                self._fates.withColumnRenamed("record", record_col),
                record_col,
                "left",
            )
        )

    @cached_property
    def _deletions(self) -> DataFrame:
        deletions = self._moves.where(F.col("new_id").isNull())
        return materialize_if_large(
            deletions.groupBy("record").agg(F.min("request_id").alias("until"))
        )

    @cached_property
    def _first_handovers(self) -> DataFrame:
        first_change = F.min(F.struct("request_id", "arrives", "record")).alias("first")
        return materialize_if_large(
            self._handovers.groupBy(self.key)
            .agg(first_change)
            .select(self.key, "first.*")
        )

    @cached_property
    def _fates(self) -> DataFrame:
        """The latest id change for each renumbered or deleted record."""
        last_change = F.max(F.struct("request_id", "new_id")).alias("_fate")
        return materialize_if_large(
            self._moves.dropna(subset="old_id").groupBy("record").agg(last_change)
        )

    @cached_property
    def _fates_by_id(self) -> DataFrame:
        return materialize(
            self._first_handovers.join(self._fates, "record").select(self.key, "_fate")
        )

    def _carry(self, df: DataFrame) -> DataFrame:
        final_id = F.col("_fate.new_id")
        retained = df.where(F.col("_fate").isNull() | final_id.isNotNull())
        return retained.withColumn(self.key, F.coalesce(final_id, self.key)).drop(
            "_fate"
        )
