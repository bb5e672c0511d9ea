"""Validate exported rows against data quality rules and quarantine the rows that fail."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.cells import as_number
from ledgerlake.operators.fields import Field, Member, read_fields, require_columns
from ledgerlake.sources.exports import ANALYTICS, TRANSACTIONS, USERS, Export, PerExport
from ledgerlake.sources.parquet import replace_table
from ledgerlake.sources.scratch import store


@dataclass(frozen=True)
class Rule:
    """A validation rule, violated when the SQL predicates ``applies`` and ``fails`` are both true (not null)."""

    name: str
    fails: str
    applies: str = "true"


@dataclass(frozen=True)
class RuleSet:
    """The validation rules for one export. Rules can reference any of its fields and ``extra_fields``."""

    export: Export
    rules: Sequence[Rule]
    extra_fields: Mapping[str, Field] | None = None


_CHANGE_RULES = (
    Rule("no_time", "timestamp is null"),
    Rule(
        "no_document", "not has_document", applies="operation is distinct from 'DELETE'"
    ),
    Rule("no_user", "user_id is null or user_id = ''", applies="has_document"),
)

STANDARD_RULES = PerExport(
    RuleSet(
        TRANSACTIONS,
        (
            *_CHANGE_RULES,
            Rule("no_amount", "amount_number is null", applies="has_document"),
            Rule("negative_amount", "amount_number < 0", applies="has_document"),
            Rule(
                "other_type",
                "(transaction_type in ('credit', 'debit')) is not true",
                applies="has_document",
            ),
        ),
        extra_fields={"amount_number": Member("data", ("amount",), as_number)},
    ),
    RuleSet(
        USERS,
        (
            *_CHANGE_RULES,
            Rule("stars_range", "stars < 1 or stars > 5", applies="has_document"),
            Rule(
                "activity_before_signup",
                "last_activity_at < signup_at",
                applies="has_document",
            ),
        ),
    ),
    RuleSet(
        ANALYTICS,
        (Rule("no_time", "event_time is null"), Rule("no_user", "user_id is null")),
    ),
)


def validate(raw_df: DataFrame, rule_set: RuleSet, quarantine_path: str) -> DataFrame:
    """Validate raw rows and return ``checked_rows`` and ``failed_rows`` for every ``rule``.

    Overwrites the table at ``quarantine_path`` with the failing rows, each written once, unchanged and
    with its ``failed_rules``. Raises ``ValueError`` if required columns are missing.
    """
    export, rules = rule_set.export, rule_set.rules
    require_columns(raw_df, export.required, export.name)
    fields = {**export.fields, **(rule_set.extra_fields or {})}
    typed_df = read_fields(
        raw_df.withColumn("_raw", F.struct("*")), fields, keep=["_raw"]
    )

    # A flag is null where its rule does not apply.
    failure_flags = {
        rule.name: F.expr(f"if({rule.applies}, ({rule.fails}) is true, null)")
        for rule in rules
    }
    checked_df = typed_df.select(
        "_raw", *(flag.alias(name) for name, flag in failure_flags.items())
    )
    fails_any = F.array_contains(F.array(*failure_flags), True)
    checked_df = store(
        checked_df.withColumn("_raw", F.when(fails_any, F.col("_raw"))), "outcomes"
    )

    failed_rules = F.array_compact(
        F.array(*(F.when(F.col(name), name) for name in failure_flags))
    )
    replace_table(
        checked_df.where(fails_any).select(
            "_raw.*", failed_rules.alias("failed_rules")
        ),
        quarantine_path,
    )

    rule_counts = [
        F.struct(
            F.lit(name).alias("rule"),
            F.count(name).alias("checked_rows"),
            F.count_if(name).alias("failed_rows"),
        )
        for name in failure_flags
    ]
    return checked_df.agg(F.array(*rule_counts).alias("tallies")).select(
        F.inline("tallies")
    )
