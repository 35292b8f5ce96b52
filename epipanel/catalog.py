"""Fixed vocabularies of the feeds: state codes and policy measure names."""

# The 50 US states and the District of Columbia, lower-case two-letter codes,
# in the order the weekly feeds are requested.
STATE_CODES = (
    "al", "ak", "az", "ar", "ca", "co", "ct", "dc", "de", "fl", "ga", "hi", "id", "il", "in",
    "ia", "ks", "ky", "la", "me", "md", "ma", "mi", "mn", "ms", "mo", "mt", "ne", "nv", "nh",
    "nj", "nm", "ny", "nc", "nd", "oh", "ok", "or", "pa", "ri", "sc", "sd", "tn", "tx", "ut",
    "vt", "va", "wa", "wv", "wi", "wy",
)

# Policy measure columns as stored, paired with the panel's output names,
# in file order: eight containment measures, one economic, six health
# measures, then the four composite indices.
POLICY_MEASURES = (
    ("c1_school_closing", "school_closing"),
    ("c2_workplace_closing", "workplace_closing"),
    ("c3_cancel_public_events", "cancel_public_events"),
    ("c4_restrictions_on_gatherings", "gathering_restrictions"),
    ("c5_close_public_transport", "close_public_transport"),
    ("c6_stay_at_home_requirements", "stay_at_home"),
    ("c7_restrictions_on_internal_movement", "internal_movement_restrictions"),
    ("c8_international_travel_controls", "international_travel_restrictions"),
    ("e4_international_support", "international_support"),
    ("h1_public_information_campaigns", "public_campaigns"),
    ("h2_testing_policy", "testing_policy"),
    ("h3_contact_tracing", "contact_tracing"),
    ("h5_investment_in_vaccines", "vaccines_investment"),
    ("h6_facial_coverings", "facial_coverings"),
    ("h7_vaccination_policy", "vaccination_policy"),
    ("stringency_index", "stringency"),
    ("government_response_index", "government_response"),
    ("containment_health_index", "containment_health"),
    ("economic_support_index", "economic_support"),
)

MEASURE_INPUTS = tuple(src for src, _ in POLICY_MEASURES)
MEASURE_OUTPUTS = tuple(dst for _, dst in POLICY_MEASURES)

# The four cumulative counts of a case report line.
CASE_COUNTS = ("active", "deaths", "confirmed", "recovered")

# Output columns of the country-day panel, in document order.
PANEL_COLUMNS = (
    ("id_", "active", "deaths", "confirmed", "recovered", "country_code", "timestamp", "location")
    + MEASURE_OUTPUTS
    + ("population",)
)

# Reporting period of the daily and weekly feeds.
PERIOD_START = "2020-06-01"
PERIOD_STOP = "2022-12-31"

# Default lookbacks of the scheduled refreshes.
DAILY_LOOKBACK_DAYS = 30
WEEKLY_LOOKBACK_WEEKS = 100
