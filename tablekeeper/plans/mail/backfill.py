"""Backfill missing delivery times from each mail's JSON variables."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    substr,
    transform,
    when,
)

from tablekeeper.functions.columns import let
from tablekeeper.functions.dates import timestamp_literal, try_parse_datetime
from tablekeeper.functions.text import format_error
from tablekeeper.functions.variables import has_name, parse_variables
from tablekeeper.operators.joins import broadcast_if_few, flag_matches
from tablekeeper.operators.mutations import split_rejects
from tablekeeper.operators.ranking import take_lowest
from tablekeeper.operators.skew import repartition_if_small
from tablekeeper.session import materialize
from tablekeeper.sources.schemas import SCHEMAS
from tablekeeper.sources.store import (
    Transaction,
    TableSlice,
    Part,
    Snapshot,
    TableStore,
)

# Minimum value supported by the mail system's datetime column.
EARLIEST_TIME = datetime(1753, 1, 1)


@dataclass(frozen=True)
class BackfillRule:
    """The name of the delivery date variable and the length of the label that prefixes its value."""

    variable: str = "#DV_DeliveryDate#"
    label_length: int = 15

    def __post_init__(self) -> None:
        if self.label_length < 0:
            raise ValueError("label_length cannot be negative")

    @property
    def name(self) -> str:
        """The identifier used to track attempts per rule."""
        return f"{self.variable.lower()}+{self.label_length}"

    def date_text(self, value: Column) -> Column:
        """Strip the label prefix from a value, returning null if the value is shorter than the label."""
        return when(
            length(value) >= self.label_length,
            substr(value, lit(self.label_length + 1)),
        )


def extract_delivery_time(pairs: Column, rule: BackfillRule = BackfillRule()) -> Column:
    """Parse a mail's name/value pairs into a struct with the last valid ``time`` and the first error (``fault``).

    An error has a ``reason`` and the ``position`` of its pair. ``null_name`` and ``bad_value`` stop parsing
    but keep any earlier date. ``out_of_range`` only skips its pair. Malformed JSON is reported as ``bad_json``.
    """

    def parse_pair(pair: Column, position: Column) -> Column:
        date_text = rule.date_text(pair["Value"])

        def check_range(timestamp: Column) -> Column:
            too_early = timestamp < timestamp_literal(EARLIEST_TIME)
            return when(
                too_early,
                _parse_result_struct(fault=_error_struct("out_of_range", position)),
            ).otherwise(_parse_result_struct(timestamp))

        return (
            when(
                pair["Name"].isNull(),
                _parse_result_struct(
                    fault=_error_struct("null_name", position), final=True
                ),
            )
            .when(~has_name(pair, rule.variable), None)
            .when(
                date_text.isNull(),
                _parse_result_struct(
                    fault=_error_struct("bad_value", position), final=True
                ),
            )
            .otherwise(let(try_parse_datetime(date_text), check_range))
        )

    def merge_results(acc: Column, result: Column) -> Column:
        merged = _parse_result_struct(
            coalesce(result["time"], acc["time"]),
            coalesce(acc["fault"], result["fault"]),
            result["final"],
        )
        return when(acc["final"] | result.isNull(), acc).otherwise(merged)

    bad_json_result = _parse_result_struct(
        fault=_error_struct("bad_json", expr("int(NULL)"))
    )
    return coalesce(
        aggregate(transform(pairs, parse_pair), _parse_result_struct(), merge_results),
        bad_json_result,
    )


def _error_struct(reason: str, position: Column) -> Column:
    return struct(lit(reason).alias("reason"), position.alias("position"))


def _parse_result_struct(
    timestamp: Column | None = None,
    fault: Column | None = None,
    final: Column | bool = False,
) -> Column:
    return struct(
        (expr("CAST(NULL AS timestamp_ntz)") if timestamp is None else timestamp).alias(
            "time"
        ),
        (
            expr("CAST(NULL AS struct<reason: string, position: int>)")
            if fault is None
            else fault
        ).alias("fault"),
        lit(final).alias("final"),
    )


def filter_unprocessed(mail: DataFrame) -> DataFrame:
    """Return the mails with a null delivery time."""
    return mail.filter(isnull("delivery_time"))


def backfill(
    mail: DataFrame, rule: BackfillRule = BackfillRule(), only: DataFrame | None = None
) -> DataFrame:
    """Return all mails, filling in a missing ``delivery_time`` where possible. Bad records never fail the job.

    Adds ``tried``, ``reject_reason`` and ``position``. ``only`` restricts the backfill to the given IDs; without it
    this is a projection, which needs no shuffle and also works on a streaming DataFrame.
    """
    flagged = (
        mail.withColumn("tried", lit(True))
        if only is None
        else flag_matches(mail, only, "id", "tried")
    )
    flagged = flagged.withColumn("tried", col("tried") & isnull("delivery_time"))
    parse_result = when(
        col("tried"), extract_delivery_time(parse_variables("data_variables"), rule)
    )
    return flagged.withColumn("found", parse_result).select(
        "id",
        "data_variables",
        coalesce("delivery_time", "found.time").alias("delivery_time"),
        "tried",
        col("found.fault.reason").alias("reject_reason"),
        "found.fault.position",
    )


def build_reject_log(backfilled: DataFrame) -> DataFrame:
    """Build the backfill error log, with the first error for each rejected mail."""
    _, rejected = split_rejects(backfilled)
    message = format_error("id", "reject_reason")
    return rejected.select(
        "id", col("reject_reason").alias("reason"), "position", message.alias("message")
    )


def run_backfill(
    store: TableStore, rule: BackfillRule = BackfillRule(), limit: int | None = None
) -> DataFrame:
    """Backfill the mails not attempted by an earlier run, optionally restricted to the ``limit`` lowest IDs.

    Commits ``mail``, ``mail_rejects`` and ``mail_attempts`` in one transaction. The attempt log stops later
    runs from retrying mails that can never be filled. Incremental runs and runs with a limit rewrite only the files
    that contain the selected mails. Returns the mails attempted by this run.
    """
    with store.change("mail backfill") as txn:
        txn.check("mail")
        txn.marks["backfill_runs"] = txn.marks.get("backfill_runs", 0) + 1
        pending_ids, affected = _select_ids_to_backfill(txn, rule, limit), TableSlice(
            "mail", txn.read("mail"), None
        )
        if pending_ids is not None:
            if not (pending_count := pending_ids.count()):
                return backfill(affected.rows, rule).limit(0)
            pending_ids = broadcast_if_few(pending_ids.select("id"), pending_count)
            affected = txn.excerpt("mail", pending_ids)
        backfilled = backfill(
            repartition_if_small(affected.rows, "id"), rule, pending_ids
        )
        staged_part = write_backfilled(
            txn, backfilled, rule, txn.marks["backfill_runs"]
        )
        existing_parts = [] if affected.files is None else txn.parts("mail")
        txn.replace(
            "mail",
            *existing_parts,
            replace(staged_part.only(SCHEMAS["mail"]), replaces=affected.files or []),
        )
    return store.scan(staged_part).filter("tried")


def write_backfilled(
    txn: Transaction,
    backfilled: DataFrame,
    rule: BackfillRule,
    run_no: int | None = None,
) -> Part:
    """Stage backfilled mails and append the outcomes to ``mail_attempts`` and ``mail_rejects``.

    The JSON is parsed and written once. Both logs are derived from a narrow projection of the staged files.
    """
    staged_part = txn.store.stage("mail", backfilled)
    attempted = txn.store.scan(staged_part).filter("tried")
    outcome = when(isnotnull("delivery_time"), "filled").when(
        isnotnull("reject_reason"), "rejected"
    )
    attempt_cols = {
        "rule": lit(rule.name),
        "run_no": lit(run_no).cast("int"),
        "outcome": outcome.otherwise("no_date"),
    }
    txn.append(
        "mail_attempts",
        attempted.withColumns(attempt_cols).select(
            "id", "delivery_time", *attempt_cols
        ),
    )
    txn.append(
        "mail_rejects",
        build_reject_log(attempted).withColumn("rule", attempt_cols["rule"]),
    )
    return staged_part


def read_backfill_results(
    store: TableStore, rule: BackfillRule = BackfillRule()
) -> DataFrame:
    """Return each stored mail's delivery time and its reject reason under this rule, if any."""
    mail, rejects = store.snapshot().read_all("mail", "mail_rejects")
    reasons = rejects.filter(col("rule") == rule.name).selectExpr(
        "id", "reason AS reject_reason"
    )
    return mail.select("id", "delivery_time").join(reasons, "id", "left")


def read_first_backfill_results(store: TableStore) -> DataFrame:
    """Return the same result as :func:`read_backfill_results` without a join.

    Only valid immediately after a store's first run, whose files contain every reject reason.
    """
    (mail_part,) = store.snapshot().parts("mail")
    return store.scan(
        mail_part.only("id bigint, delivery_time timestamp_ntz, reject_reason string")
    )


def find_unattempted_mail(
    snapshot: Snapshot, rule: BackfillRule = BackfillRule()
) -> DataFrame:
    """Return the unprocessed mails that have not been attempted with this rule."""
    mail = filter_unprocessed(snapshot.read("mail"))
    if not snapshot.has("mail_attempts"):
        return mail
    return mail.join(
        filter_unprocessed(snapshot.read("mail_attempts")).filter(
            col("rule") == rule.name
        ),
        "id",
        "left_anti",
    )


def _select_ids_to_backfill(
    snapshot: Snapshot, rule: BackfillRule, limit: int | None
) -> DataFrame | None:
    """Return the IDs to backfill, or None to backfill every unprocessed mail."""
    if limit is None and not snapshot.has("mail_attempts"):
        return None
    ids = find_unattempted_mail(snapshot, rule).select("id")
    if limit is None:
        return materialize(ids)
    lowest_ids, _ = take_lowest(ids, "id", limit, "place")
    return lowest_ids.rows
