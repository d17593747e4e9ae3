"""Column expressions of the campaign-finance jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Donor-type bucket columns and the entity_tp code each one sums.
ENTITY_BUCKETS = [
    ("ind_cont", "IND"),
    ("pac_cont", "PAC"),
    ("org_cont", "ORG"),
    ("can_cont", "CAN"),
    ("com_cont", "COM"),
    ("ccm_cont", "CCM"),
    ("pty_cont", "PTY"),
]
UNKNOWN_BUCKET = "unknown_cont"
BUCKET_COLUMNS = [name for name, _ in ENTITY_BUCKETS] + [UNKNOWN_BUCKET]
ENTITY_CODES = [code for _, code in ENTITY_BUCKETS]

# Office codes and their labels; blank or NULL is Unknown, anything else passes through.
OFFICE_LABELS = [("S", "Senate"), ("H", "House"), ("P", "President")]

# cand_office_st values that mean "no race state": fall back to the mailing state.
NO_RACE_STATE = ["US", ""]

DONOR_KEY_PARTS = ["name", "zip_code", "employer", "occupation"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def donor_key(*parts: str | Column) -> Column:
    """Crude donor identity: the parts run together with no separator.

    NULL when any part is NULL (``concat`` semantics), so such money still counts
    but its donor does not.  No trimming or case folding.
    """
    parts = parts or tuple(DONOR_KEY_PARTS)
    return F.concat(*[col(p) for p in parts])


def resolve_state(race_state: str | Column = "cand_office_st", fallback: str | Column = "cand_st") -> Column:
    """The race state, or the fallback when the race state is US, blank or NULL."""
    r = col(race_state)
    return F.when(r.isNull() | r.isin(*NO_RACE_STATE), col(fallback)).otherwise(r)


def office_label(code: str | Column = "cand_office") -> Column:
    """S, H, P become Senate, House, President; blank or NULL Unknown; other codes unchanged."""
    c = col(code)
    out = None
    for k, label in OFFICE_LABELS:
        out = F.when(c == k, label) if out is None else out.when(c == k, label)
    return out.when(c.isNull() | (c == ""), "Unknown").otherwise(c)


def is_unknown_code(code: str | Column) -> Column:
    c = col(code)
    return c.isNull() | (c == "")


def entity_bucket_columns(code: str | Column = "entity_tp", amount: str | Column = "transaction_amt",
                          amount_type: str = "decimal(14,2)") -> list[Column]:
    """One column per bucket holding the amount when the code matches, else 0.

    Codes compare exactly, so an unlisted non-blank code lands in no bucket and a
    NULL amount is NULL in its own bucket and 0 in the rest.
    """
    c, a = col(code), col(amount)
    zero = F.lit(0).cast(amount_type)
    out = [F.when(c == k, a).otherwise(zero).cast(amount_type).alias(name) for name, k in ENTITY_BUCKETS]
    out.append(F.when(is_unknown_code(c), a).otherwise(zero).cast(amount_type).alias(UNKNOWN_BUCKET))
    return out


def filer_type(candidate_key: str | Column, committee_key: str | Column) -> Column:
    """Candidate if the candidate match found a row, else Committee, else Unknown."""
    return (F.when(col(candidate_key).isNotNull(), "Candidate")
            .when(col(committee_key).isNotNull(), "Committee")
            .otherwise("Unknown"))


def normalize_text(c: str | Column) -> Column:
    """Trimmed, white-space runs made one space, upper-cased; NULL when empty."""
    t = F.upper(F.regexp_replace(F.trim(col(c)), r"\s+", " "))
    t = F.trim(t)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def zip5(c: str | Column = "zip_code") -> Column:
    """First five characters when they are five digits, else NULL (leading zeros kept)."""
    head = F.substring(col(c), 1, 5)
    return F.when(head.rlike(r"^[0-9]{5}$"), head)


# Size bands of a receipt amount: (label, lower bound exclusive, upper bound inclusive).
SIZE_BANDS = [
    ("small", 0, 200),
    ("medium", 200, 1000),
    ("large", 1000, 2800),
]


def size_band(amount: str | Column = "transaction_amt") -> Column:
    a = col(amount)
    out = F.when(a < 0, "refund").when(a == 0, "zero")
    for label, lo, hi in SIZE_BANDS:
        out = out.when((a > lo) & (a <= hi), label)
    return out.when(a > SIZE_BANDS[-1][2], "over_limit")
