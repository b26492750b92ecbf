"""Parameters of the standard report jobs."""

# Reports over the exported log are computed as of the instant the export
# ends; a live dashboard passes the current time instead.
REPORT_AS_OF = "2025-12-01T00:00:00+00:00"
# The middle and the end of the month of logged requests.
MID_MONTH = "2025-12-16T00:00:00+00:00"
MONTH_END = "2026-01-01T00:00:00+00:00"
# The dashboard's default lookback in days.
REPORT_DAYS = 30
# The ranked page list of a top-k report.
TOP_K = 10
# Pages with fewer all-time views than this are removed by cleanup.
MIN_VISITS = 10
# The allow-list deployment used for ingest.
DEPLOYMENT = "live"
# The allow-list by which refused requests are judged again.
NEXT_DEPLOYMENT = "staging"
# The page and site selected by the scope filter job.
SCOPE_HOSTNAME = "notes.larchwood.example"
SCOPE_PATH = "/"
