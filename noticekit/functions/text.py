"""Text clean-up rules for phone numbers, settings and feed fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anything that is not an ASCII digit.
_NON_DIGIT = r"[^0-9]"
# ASCII hyphen, parentheses, ASCII white space and Unicode space separators.
_SMS_SEPARATORS = r"[\-()\s\p{Zs}]"
# A field that starts with an ISO date followed by T or white space.
_LEADING_DATE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T\s].*$"


# One quoted string and nothing else; possessive, so long values need no backtracking.
_JSON_STRING = r'(?s)^\s*"[^"\\]*+(?:\\.[^"\\]*+)*+"\s*$'


def normalize_phone(value: Column) -> Column:
    """Digits-only phone: drop every non-ASCII-digit character, then drop the leading 1 of
    an 11-digit result. Other lengths pass unchanged; null stays null. Idempotent."""
    digits = F.regexp_replace(value, _NON_DIGIT, "")
    return F.when((F.length(digits) == 11) & digits.startswith("1"),
                  F.substring(digits, 2, 10)).otherwise(digits)


def json_text(value: Column) -> Column:
    """The decoded content when all of ``value`` is one JSON string, else the text as stored.

    Settings are stored as JSON text, usually a quoted string; numbers, booleans,
    unquoted or broken text are kept as they are.
    """
    decoded = F.get_json_object(value, "$")
    return F.when(value.rlike(_JSON_STRING) & decoded.isNotNull(), decoded).otherwise(value)


def sanitize_sms_number(value: Column) -> Column:
    """Number for an email-to-SMS gateway address: the JSON-decoded text with hyphens,
    parentheses and white space removed; plus signs, dots, letters and country codes stay."""
    return F.regexp_replace(json_text(value), _SMS_SEPARATORS, "")


def patron_language(locale: Column) -> Column:
    """Two-letter language code: the first two characters of the locale."""
    return F.substring(locale, 1, 2)


def sanitize_field(value: Column) -> Column:
    """Clean one feed field: null to empty, each CR/LF run to one space, a leading
    ``yyyy-MM-dd`` followed by T or white space cut to the date, and a backslash before
    every pipe."""
    text = F.coalesce(value.cast("string"), F.lit(""))
    text = F.regexp_replace(text, r"[\r\n]+", " ")
    text = F.regexp_replace(text, "(?s)" + _LEADING_DATE, "$1")
    return F.regexp_replace(text, r"\|", r"\\|")


def quote_field(clean: Column) -> Column:
    """Minimal quoting: a field holding a pipe or a double quote is wrapped in double
    quotes with inner quotes doubled; every other field is written as it is."""
    needs_quotes = clean.contains("|") | clean.contains('"')
    return F.when(needs_quotes,
                  F.concat(F.lit('"'), F.replace(clean, F.lit('"'), F.lit('""')), F.lit('"'))
                  ).otherwise(clean)


def feed_line(*fields: Column) -> Column:
    """One pipe-delimited feed line from the given fields, cleaned and quoted."""
    return F.concat_ws("|", *[quote_field(sanitize_field(f)) for f in fields])


def scope_key(ids: Column) -> Column:
    """Canonical scope key of a list of org unit ids: distinct non-null ids as decimal
    text, sorted as strings, joined by commas (ids 2, 10, 1, 2 give ``1,10,2``)."""
    as_text = F.transform(F.filter(ids, lambda x: x.isNotNull()), lambda x: x.cast("string"))
    return F.coalesce(F.array_join(F.array_sort(F.array_distinct(as_text)), ","), F.lit(""))


def split_address_list(text: Column) -> Column:
    """Comma-separated list to an array: parts trimmed, empties dropped, repeats dropped
    keeping the first."""
    parts = F.transform(F.split(text, ","), lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))
    return F.array_distinct(F.filter(parts, lambda p: p != F.lit("")))


def hms(seconds: Column) -> Column:
    """Whole seconds as ``HH:MM:SS``; hours are zero-padded to at least two digits."""
    s = seconds.cast("long")
    return F.format_string("%02d:%02d:%02d", F.floor(s / 3600), F.floor((s % 3600) / 60), s % 60)
