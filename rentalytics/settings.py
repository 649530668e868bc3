"""Business constants of the marketplace.

These values fix the arithmetic and labels of the reports; they are plain settings
so that a deployment can override them in one place.
"""

from decimal import Decimal

# Platform fee added to every booking, in rupees.
PLATFORM_FEE = Decimal("234.82")

# Share of the trip price taken as the advance at booking time; the vendor keeps the rest.
ADVANCE_RATE = Decimal("0.3")
REMAINING_RATE = Decimal("0.7")

# Zone in which the scheduled sales report decides what "today" is, and its run time.
REPORT_ZONE = "Asia/Kolkata"
REPORT_HOUR = 10

# Labels of the two rows of the sales report.
YESTERDAY_LABEL = "Yesterday's Report"
MONTH_TO_DATE_LABEL = "This Month to Date"

# Delivery type codes of car_bookings and their display names.
DELIVERY_TYPES = {1: "Home Delivery", 2: "Self Pick up", 3: "Door Delivery"}
DELIVERY_NOT_SET = "Not set"

# Booking statuses always offered as filter choices, in the order the UI lists them.
FIXED_BOOKING_STATUSES = [
    "Ongoing",
    "Cancelled",
    "Complete successfully",
    "Cancelled by user",
    "Booking Confirmed",
]

# Role ids in user_roles.
CUSTOMER_ROLE = 1
VENDOR_ROLE = 2

# Default length of the rolling daily series and of the recent-ledger list.
DEFAULT_SERIES_DAYS = 14
DEFAULT_RECENT_ENTRIES = 50

# Text limits on free-text notes: ledger entries and payout records.
LEDGER_NOTES_LIMIT = 255
PAYOUT_NOTES_LIMIT = 200

# Trip and statement timestamps are shown as e.g. "05 Mar 2025, 09:30 AM".
DISPLAY_TIMESTAMP_FORMAT = "dd MMM yyyy, hh:mm a"
