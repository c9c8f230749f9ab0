"""Fixed detection patterns.

A request fires a tag when one of these patterns is a case-sensitive literal
substring of its whole URL, query string included.
"""

# Marketing-tag patterns as (vendor, pattern), in the order the audit lists them.
TAG_PATTERNS = [
    ("Google Analytics", "google-analytics.com/collect"),
    ("Google Analytics", "google-analytics.com/g/collect"),
    ("Google Analytics", "google-analytics.com/j/collect"),
    ("Google Analytics", "google-analytics.com/r/collect"),
    ("Google Analytics", "google-analytics.com/__utm.gif"),
    ("Google Tag Manager", "googletagmanager.com/gtm.js"),
    ("Google Optimize", "googleoptimize.com"),
    ("Google Marketing Platform", "doubleclick.net"),
    ("Google Marketing Platform", "ads.google.com"),
    ("Adobe Analytics", "/b/ss"),
    ("Adobe Analytics", "2o7.net"),
    ("Tealium", "tiqcdn.com"),
]

# Consent-platform library patterns, reported under the vendor "CMP".
CMP_PATTERNS = [
    ("CMP", "cookielaw"),
    ("CMP", "onetrust"),
]

# Phases captured before the visitor consents.
BEFORE_CONSENT_PHASES = ["pageview", "mouse", "pageload", "before"]

# Phases captured after consent; age-gate labels (``agegate_*``) and the
# stored no-gate label count as after-consent too.
AFTER_CONSENT_PHASES = ["consent", "onetrust", "after", "agegate"]
AFTER_CONSENT_PREFIX = "agegate_"
NO_GATE_LABEL = "agegage_not_found"

# Age-gate labels of the main scanner, keyed by the visible fields joined with '_'.
GATE_LABELS = {"year": "agegate_year_only", "year_month_day": "agegate_all_fields"}
GATE_BLOCKED = "agegate_blocked"
PHASE_UNDEFINED = "phase_undefined"

# Console prefix of the in-page cookie hook's messages.
COOKIE_SOURCE_PREFIX = "CookieSource:"

# Script URLs in a stack trace: scheme, then ASCII word characters and - . ~ / #.
SCRIPT_URL_PATTERN = r"https?://[A-Za-z0-9_\-.~/#]+"

# A navigation error code inside an error message.
NET_ERROR_PATTERN = r"net::ERR_[A-Z0-9_]+"

# Container ids of the tag manager.
CONTAINER_PREFIX = "GTM-"
SITE_NOT_LOADING = "The site is not loading"

# Consent-platform global object states, as reported by the page probe.
CMP_STATUS = {"defined": "OT found", "undefined": "OT not found"}
CMP_STATUS_ERROR = "Error detecting OneTrust"
