"""Field checks of a raw payment record, as column expressions.

Every check takes raw text and yields an error message, or null when the
value is valid.  The matching ``parse_*`` function turns a valid value into
its typed form.  Regular expressions use ``\\z`` (end of input): Java's ``$``
would also accept a trailing newline.

The rules:

* ``transaction_id`` matches ``^tx[0-9]+$`` exactly.
* ``sender_id``/``receiver_id`` are integers >= 1; blanks around the digits
  and a fraction of zeros (``7.0``) are accepted.
* ``amount`` is a plain decimal > 0 with at most 16 digits before the point
  and 2 after it, trailing zeros not counted.
* ``currency`` and ``status`` are one of the supported codes, exact text.
* ``timestamp`` is an ISO-8601 date-time (``T`` or blank separator, optional
  fraction, optional ``Z`` or offset; no offset means UTC) or integer Unix
  seconds, and lies between 0001-01-02 and the end of 9999 (UTC).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported currency codes and payment statuses (exact text).
CURRENCIES = ["HKD", "PHP", "USD", "EUR", "GBP"]
STATUSES = ["pending", "completed", "failed"]

ID_PATTERN = r"^tx[0-9]+\z"
PARTY_PATTERN = r"^\s*\+?[0-9]+(\.0*)?\s*\z"
AMOUNT_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*\z"
ISO_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
               r"([Zz]|[+-][0-9]{2}:?[0-9]{2})?\z")
EPOCH_PATTERN = r"^[+-]?[0-9]+\z"
FIRST_SECOND, LAST_SECOND = -62_135_510_400, 253_402_300_799  # 0001-01-02 to 9999-12-31: what Python can collect

MAX_WHOLE_DIGITS = 16
MAX_DECIMALS = 2
MAX_ID_LENGTH = 50

MISSING = "Field required"


def _required(c: Column, check: Column) -> Column:
    return F.when(c.isNull(), F.lit(MISSING)).otherwise(check)


def check_id(c: Column) -> Column:
    return _required(c, F.when(~c.rlike(ID_PATTERN), F.lit("String should match pattern '^tx[0-9]+$'")))


def parse_party(c: Column) -> Column:
    digits = F.regexp_extract(c, r"^\s*\+?([0-9]+)", 1)
    return F.when(c.rlike(PARTY_PATTERN), digits.try_cast("bigint"))


def check_party(c: Column, parsed: Column | None = None) -> Column:
    v = parse_party(c) if parsed is None else parsed
    return _required(c, F.when(v.isNull(), F.lit("Input should be a valid integer"))
                     .when(v < 1, F.lit("Input should be greater than or equal to 1")))


def amount_whole_digits(c: Column) -> Column:
    """Digits before the point, leading zeros not counted."""
    return F.length(F.regexp_extract(c, r"^\s*[+-]?0*([0-9]*)", 1))


def amount_decimals(c: Column) -> Column:
    """Fraction digits after dropping trailing zeros."""
    return F.length(F.regexp_extract(c, r"\.([0-9]*?)0*\s*\z", 1))


def parse_amount(c: Column, whole: Column | None = None, decimals: Column | None = None) -> Column:
    whole = amount_whole_digits(c) if whole is None else whole
    decimals = amount_decimals(c) if decimals is None else decimals
    ok = c.rlike(AMOUNT_PATTERN) & (whole <= MAX_WHOLE_DIGITS) & (decimals <= MAX_DECIMALS)
    return F.when(ok, F.trim(c).try_cast("decimal(18,2)"))


def check_amount(c: Column, parsed: Column | None = None, whole: Column | None = None,
                 decimals: Column | None = None) -> Column:
    whole = amount_whole_digits(c) if whole is None else whole
    dec = amount_decimals(c) if decimals is None else decimals
    v = parse_amount(c, whole, dec) if parsed is None else parsed
    return _required(c, F.when(~c.rlike(AMOUNT_PATTERN), F.lit("Input should be a valid decimal"))
                     .when(whole + dec > MAX_WHOLE_DIGITS + MAX_DECIMALS,
                           F.lit("Decimal input should have no more than 18 digits in total"))
                     .when(dec > MAX_DECIMALS, F.lit("Decimal input should have no more than 2 decimal places"))
                     .when(whole > MAX_WHOLE_DIGITS,
                           F.lit("Decimal input should have no more than 16 digits before the decimal point"))
                     .when(v.isNull(), F.lit("Input should be a valid decimal"))
                     .when(v <= 0, F.lit("Input should be greater than 0")))


def check_currency(c: Column) -> Column:
    return _required(c, F.when(~c.isin(CURRENCIES),
                               F.concat(F.lit("unsupported currency "), c)))


def check_status(c: Column) -> Column:
    return _required(c, F.when(~c.isin(STATUSES),
                               F.concat(F.lit("unknown payment status "), c)))


def parse_timestamp(c: Column) -> Column:
    iso = F.when(c.rlike(ISO_PATTERN), F.upper(c).try_cast("timestamp"))
    seconds = F.when(c.rlike(EPOCH_PATTERN), c.try_cast("bigint"))
    epoch = F.timestamp_seconds(F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds))
    return F.coalesce(F.when(F.unix_seconds(iso).between(FIRST_SECOND, LAST_SECOND), iso), epoch)


def check_timestamp(c: Column, parsed: Column | None = None) -> Column:
    v = parse_timestamp(c) if parsed is None else parsed
    return _required(c, F.when(v.isNull(), F.lit("Input should be a valid datetime")))


def check_distinct_parties(sender: Column, receiver: Column) -> Column:
    return F.when(sender == receiver, F.lit("sender and receiver are the same user"))


# Field -> check, in the record's field order.
FIELD_CHECKS = {
    "transaction_id": check_id,
    "sender_id": check_party,
    "receiver_id": check_party,
    "amount": check_amount,
    "currency": check_currency,
    "timestamp": check_timestamp,
    "status": check_status,
}
