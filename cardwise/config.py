"""Business parameters and fixed vocabularies shared by the operators.

Values here change results, so they are stated once, in natural order.
"""

from __future__ import annotations

import datetime as _dt

# Default status codes: which stat codes count as open and as closed.
DEFAULT_OPEN_CODES = ("O",)
DEFAULT_CLOSED_CODES = ("C",)

# Default interchange rate earned on debit-card spend.
DEFAULT_INTERCHANGE_RATE = 0.0182

# Reporting date used for account ages and undated closures.
DEFAULT_AS_OF = _dt.date(2026, 2, 1)

# Flag spellings that mean "yes" after trimming and upper-casing; everything else is "no".
TRUE_FLAG_VALUES = ("YES", "Y", "TRUE", "1")

# Product-code spellings that mean "no product" after trimming.
MISSING_PRODUCT_VALUES = ("", "nan", "NaN", "None")

# Key spellings that mean "no key" after trimming (lists and list quality).
BLANK_KEY_VALUES = ("", "nan", "None", "NaN")
# Raw list values that stand for a missing key even though they clean to letters.
NAN_KEY_VALUES = ("nan", "None", "NaN")

# Minimum length of a usable list key, and the match rate below which a warning is raised.
MIN_KEY_LENGTH = 6
LOW_MATCH_THRESHOLD = 0.5

# Balance tiers: right-closed upper edges and their labels (the last tier is open-ended).
BALANCE_TIER_EDGES = (0, 1000, 5000, 10000, 25000, 50000, 100000)
BALANCE_TIER_LABELS = (
    "$0 or Less",
    "$0-$1K",
    "$1K-$5K",
    "$5K-$10K",
    "$10K-$25K",
    "$25K-$50K",
    "$50K-$100K",
    "$100K+",
)

# Account-age ranges in days: right-closed upper edges and labels; 0 belongs to the first range.
AGE_RANGE_EDGES = (30, 90, 180, 365, 730, 1825, 3650)
AGE_RANGE_LABELS = (
    "0-1 month",
    "1-3 months",
    "3-6 months",
    "6-12 months",
    "1-2 years",
    "2-5 years",
    "5-10 years",
    "10+ years",
)

# Days-to-first-use buckets: inclusive upper edges and labels, then the open-ended bucket.
FIRST_USE_EDGES = (30, 60, 90, 180)
FIRST_USE_LABELS = ("0-30 days", "31-60 days", "61-90 days", "91-180 days", "180+ days")
NEVER_USED = "Never Used"

# Milestones: name and month offset from the opening month.
MILESTONES = (("M1", 0), ("M3", 2), ("M6", 5), ("M12", 11))

# Activation personas, in report order.
PERSONAS = ("Fast Activator", "Slow Burner", "One and Done", "Never Activator")

# Engagement-decay classes, in report order.
DECAY_CLASSES = ("Active", "Decayed", "Late Activator", "Never Active")

# Dormant accounts: inactive debit accounts holding at least this balance.
DORMANT_BALANCE = 10000

# Spend-concentration cut-offs in percent of accounts.
CONCENTRATION_PCTS = (10, 20, 50)

# KPI grading: metric, green minimum, yellow minimum.
KPI_THRESHOLDS = (
    ("activation", 60.0, 40.0),
    ("active", 50.0, 30.0),
    ("penetration", 70.0, 50.0),
)

# Delivery file-name keywords, checked on the lower-cased name in this order.
DUMP_KEYWORDS = ("odd",)
REF_KEYWORDS = ("referral", "ref", "ics_detailed")
DM_KEYWORDS = ("direct mail", "directmail", "new accounts")

# Referral channels: referral-code prefixes of branch-standard codes, and the digital prefix.
BRANCH_CODE_PREFIXES = ("150A", "120A", "080A", "100A", "030A", "020A")
DIGITAL_CODE_PREFIX = "PC"

# Referral burst: a repeat referral within this many days of the previous one.
BURST_MAX_GAP_DAYS = 14

# Influence-score weights: unique accounts, bursts, channels, inverse mean gap, active days.
INFLUENCE_WEIGHTS = (0.35, 0.25, 0.20, 0.10, 0.10)
# Staff multiplier weights: mean referrer score, distinct referrers.
MULTIPLIER_WEIGHTS = (0.6, 0.4)
# Min-max scaling guard added to the range.
MINMAX_EPSILON = 0.000001

# Leader-list sizes.
TOP_REFERRERS = 25
TOP_STAFF = 15
EMERGING_MIN_BURSTS = 2

# Report preview: rows kept per institution besides Total rows.
PREVIEW_ROWS = 12

# Share of never-activated accounts assumed to wake up in the persona revenue lift.
NEVER_WAKE_SHARE = 0.25

# Month abbreviations of the MonYY activity tags.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Date spellings accepted in dumps and referral logs.
DATE_PATTERNS = ("yyyy-MM-dd", "MM/dd/yyyy")
TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"
