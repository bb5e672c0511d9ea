"""Raw row builders for hand-written test cases. All data is synthetic."""

import json
from datetime import datetime, timedelta
from itertools import count

from ledgerlake.sources.exports import ANALYTICS

_sequence_counter = count()


def at(time: str) -> datetime:
    """Parse an ISO 8601 date or timestamp."""
    return datetime.fromisoformat(time)


def to_document_timestamp(time: str) -> dict[str, int]:
    """Convert an ISO 8601 date or timestamp to the epoch-seconds object used in JSON documents."""
    return {"_seconds": (at(time) - datetime(1970, 1, 1)) // timedelta(seconds=1)}


def change(
    data, time="2022-01-01", document_id=None, operation="CREATE", exported="2022-01-02"
) -> tuple:
    """Build a row for either change log, generating a unique document ID by default."""
    payload = json.dumps(data) if isinstance(data, dict) else data
    return (
        document_id or f"d{next(_sequence_counter)}",
        time,
        operation,
        payload,
        exported,
    )


def entry(
    user="u", kind="credit", amount=None, time="2022-01-01", customer="c", **cells
) -> tuple:
    """Build a change log row for a ledger entry created and logged at ``time``."""
    document = {
        "user_id": user,
        "customer_id": customer,
        "transaction_type": kind,
        "amount": amount,
    }
    return change(
        document | {"entered_at": time and to_document_timestamp(time)}, time, **cells
    )


def account(
    user="u", time="2022-01-01", operation="CREATE", exported="2022-01-02", **fields
) -> tuple:
    """Build a change log row for one version of an account."""
    return change({"id": user, **fields}, time, user, operation, exported)


def event(user="u", time="2022-01-01", **cells) -> tuple:
    """Build an app event row with a monotonically increasing export sequence number."""
    cells = {
        "seq": next(_sequence_counter),
        "user_id": user,
        "event_time": time,
        "export_date": "2022-01-02",
        **cells,
    }
    return tuple(map(cells.get, ANALYTICS.declared))


def make_credit_and_debit(user: str, amount=None) -> list[tuple]:
    """Build the credit and debit entries required for a user profile."""
    return [entry(user, "credit", amount), entry(user, "debit")]
