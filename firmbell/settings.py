"""Business rule constants. Entry points use these as parameter defaults."""

from datetime import UTC, datetime

# Jobs never read the system clock, so reruns are deterministic. Scheduled runs pass their own timestamp.
AS_OF = datetime(2025, 10, 6, 12, tzinfo=UTC)
RUN_DATE = AS_OF.date()

# Id and name of the test rows that operators keep in the products and subscribers tables.
TEST_ROW_MARKER = "dummy"

# Email: maximum update emails per run, maximum total emails per day, and the notification SLA.
SEND_CAP = 160
DAILY_SEND_LIMIT = 200
NOTIFICATION_SLA_HOURS = 24

# New subscribers are asked to confirm within 48 hours; unconfirmed signups expire after 50.
CONFIRM_HOURS = 48
EXPIRY_HOURS = 50

# Rate limit: web requests allowed per client per window.
REQUEST_LIMIT = 15
REQUEST_WINDOW_SECONDS = 60

# Lookback from the snapshot date for dates that statistics count as recent.
RECENT_DAYS = 7

# Detail lines per report message.
REPORT_PAGE_LINES = 10

# Categories that discovery adds products for, in lower case.
SUPPORTED_SOCKETS = ("1700", "1851", "am4", "am5")

# Chart colour for each category, and the fallback for all other bars.
SOCKET_COLOURS = {
    "1700": "#004b9c",
    "1851": "#0273eb",
    "AM4": "#940000",
    "AM5": "#cc0202",
}
OTHER_COLOUR = "#999999"

# Link targets for emails and the catalogue.
SERVICE_URL = "https://alerts.example"
VENDOR_DOMAIN = "boards.example"
