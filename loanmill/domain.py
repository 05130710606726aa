"""Loan portfolio domain constants: statuses, grades, regions and band thresholds."""

# Credit grades, best first.
GRADES = ("A", "B", "C", "D", "E", "F", "G")

# Loan statuses exactly as they appear in the servicer's data.
ACTIVE_STATUSES = (
    "Current",
    "In Grace Period",
    "Late (16-30 days)",
    "Late (31-120 days)",
)
PAID_STATUSES = ("Fully Paid", "Does not meet the credit policy. Status:Fully Paid")
DEFAULT_STATUSES = (
    "Charged Off",
    "Default",
    "Does not meet the credit policy. Status:Charged Off",
)
CLOSED_STATUSES = PAID_STATUSES + DEFAULT_STATUSES
LOAN_STATUSES = ACTIVE_STATUSES + CLOSED_STATUSES

# US Census regions: the 50 states and DC.
STATES_BY_REGION = {
    "Northeast": "CT MA ME NH NJ NY PA RI VT".split(),
    "Midwest": "IA IL IN KS MI MN MO ND NE OH SD WI".split(),
    "South": "AL AR DC DE FL GA KY LA MD MS NC OK SC TN TX VA WV".split(),
    "West": "AK AZ CA CO HI ID MT NM NV OR UT WA WY".split(),
}
STATES = tuple(
    sorted(state for states in STATES_BY_REGION.values() for state in states)
)

# Cleaned loan purposes by category; any other purpose is 'Other'.
PURPOSES_BY_CATEGORY = {
    "Debt Related": ("Debt_consolidation", "Credit_card"),
    "Major Purchase": ("Home_improvement", "Major_purchase", "Car", "House"),
    "Business": ("Small_business",),
    "Personal": ("Medical", "Moving", "Vacation", "Wedding"),
}

# Employment lengths by bucket, shortest first. The singular '1 year' is not mapped to a bucket.
EMP_LENGTHS_BY_BUCKET = {
    "<1 year": ("0 years",),
    "1-3 years": ("1 years", "2 years", "3 years"),
    "4-6 years": ("4 years", "5 years", "6 years"),
    "7-9 years": ("7 years", "8 years", "9 years"),
    "10+ years": ("10+ years",),
}

# Minimum FICO score (inclusive) per risk segment; the last segment is the catch-all.
RISK_SEGMENTS = {
    "Prime": 720,
    "Near-Prime": 660,
    "Subprime": 600,
    "Deep-Subprime": None,
}

# Exclusive upper bound per band; the last band is the catch-all.
INCOME_BANDS = {
    "<25K": 25_000,
    "25K-50K": 50_000,
    "50K-75K": 75_000,
    "75K-100K": 100_000,
    "100K-150K": 150_000,
    "150K+": None,
}
RATE_BANDS = {"Low (<10%)": 10, "Medium (10-20%)": 20, "High (20%+)": None}
UTILISATION_BANDS = {"Low (<30%)": 30, "Moderate (30-70%)": 70, "High (70%+)": None}

# FICO score range and the band width used in reports.
FICO_MIN, FICO_MAX = 300, 850
FICO_BAND_WIDTH = 20
