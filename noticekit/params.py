"""Defaults shared by the feeds. Each is also a keyword argument of the jobs."""

from datetime import datetime, timezone

# The instant the snapshot tables were exported; the default run time of every feed.
DEFAULT_AS_OF = datetime(2024, 1, 15, 12, 0, 0, tzinfo=timezone.utc)

# The ledger's value for a key that never committed a run.
NEVER_RUN = datetime(1900, 1, 1, 0, 0, 0, tzinfo=timezone.utc)

# Patron setting names (matched exactly).
SMS_NUMBER_SETTING = "opac.default_sms_notify"
HOLD_NOTIFY_SETTING = "opac.hold_notify"
DEFAULT_PHONE_SETTING = "opac.default_phone"

# Default library scope: the units whose short names the feeds are configured with.
DEFAULT_SCOPE_UNITS = (2, 100)

# Standing penalty types that block renewal: overdue count, checkout count,
# lost count and long-overdue count.
RENEWAL_BLOCKING_PENALTIES = (2, 3, 5, 35)

# Fine-threshold penalty type for "patron exceeds fines".
EXCEEDS_FINES_PENALTY = 1

# Days ahead (inclusive) that a due-soon courtesy notice covers, and days back an overdue
# notice covers.
COURTESY_DAYS = 3
OVERDUE_DAYS = 180

# Fine-stop reasons that exclude a loan from overdue notices.
OVERDUE_EXCLUDED_STOP_FINES = ("LOST", "CLAIMSRETURNED")

# Fine-stop reasons marking an item lost, long overdue, or claimed returned / never
# checked out.
LOST_OR_CLAIMED_STOP_FINES = ("LOST", "LONGOVERDUE", "CLAIMSRETURNED", "CLAIMSNEVERCHECKEDOUT")

# Literal text of the two unused courtesy columns.
FIELD_NOT_IN_USE = "Field not in use. See RENEWAL_REMAINING."

# Feed names in the run log, their file-name tokens and upload folders.
FEED_TOKENS = {"hold_notice": "hold", "courtesy_notice": "courtesy", "notice_prefs": "notice_prefs"}
FEED_DESTINATIONS = {"hold_notice": "/Holds", "courtesy_notice": "/Renew", "notice_prefs": "/text_patrons"}
DEFAULT_FILE_PREFIX = "consortium"

# Archived files kept per feed token; feeds not listed keep one.
ARCHIVE_KEEP = {"hold": 3}

# Hold-run alert policy defaults.
HOLD_ALERT_POLICY = "errors_only"
HOLD_ALERT_THRESHOLD = 10
HOLD_ALERT_SUMMARY_HOUR = 20

# Default report recipients.
DEFAULT_ERROR_RECIPIENTS = "ops@example.org, oncall@example.org"
DEFAULT_SUCCESS_RECIPIENTS = "ops@example.org,  circ@example.org ,ops@example.org"

# Scheduled run hours of the hourly hold extract (UTC, inclusive) and of the daily
# courtesy extract.
HOLD_RUN_HOURS = tuple(range(8, 21))
COURTESY_RUN_HOUR = 11
# Scheduled run hours of every feed.
RUN_HOURS = {"notice_prefs": (1,), "courtesy_notice": (COURTESY_RUN_HOUR,), "hold_notice": HOLD_RUN_HOURS}

# Subject prefixes of the two SMS message templates.
SMS_CHECK_SUBJECT_PREFIX = "EGTEST+"
CALL_NUMBER_SUBJECT_PREFIX = "CALLNO+"
