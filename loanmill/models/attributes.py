"""Business lookup tables and SQL expressions for the attributes of the eight dimensions.

Each attribute depends only on the dimension member's own columns, plus the as-of date for ages.
"""

from __future__ import annotations

from datetime import date

from loanmill import domain
from loanmill.functions.dates import month_diff
from loanmill.functions.expressions import literal, is_in
from loanmill.functions.labels import (
    map_to_band,
    case_when,
    map_to_group,
    lookup,
    lookup_columns,
    position_in,
)

# Calendar months by season.
SEASONS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Fall": (9, 10, 11),
}

# Borrower classifications by verification status and by home ownership.
TRUST_LEVELS = {"Verified": "High Trust", "Source Verified": "Medium Trust"}
HOUSING_STABILITY = {"Stable Housing": ("Mortgage", "Own"), "Renting": ("Rent",)}

# States grouped by market size, regulation and cost of living, and the risk zone of each region.
MARKET_SIZES = {
    "Top 10 Population": "CA TX FL NY PA IL OH GA NC MI".split(),
    "Mid-High Population": "NJ VA WA AZ MA TN IN MO MD WI".split(),
}
REGULATION = {
    "High Regulation": "CA NY MA CT NJ IL".split(),
    "Moderate Regulation": "TX FL GA AZ NC TN".split(),
}
COST_OF_LIVING = {
    "High Cost": "CA NY MA HI DC CT NJ MD WA".split(),
    "Low Cost": "MS AR WV AL KY OK IN IA KS".split(),
}
RISK_ZONES = {
    "South": "Higher Risk Zone",
    "Midwest": "Moderate Risk Zone",
    "Northeast": "Lower Risk Zone",
    "West": "Mixed Risk Zone",
}

# Purposes by expected risk and by ticket size; intent and strategy bucket by purpose category.
PURPOSE_RISKS = {
    "High Risk": ("Small_business",),
    "Medium Risk": ("Debt_consolidation", "Credit_card"),
    "Low-Medium Risk": ("Home_improvement", "Major_purchase"),
    "Discretionary Risk": ("Wedding", "Vacation"),
}
TICKET_SIZES = {
    "Large Ticket": ("Debt_consolidation", "Small_business", "Home_improvement"),
    "Medium Ticket": ("Credit_card", "Car", "Major_purchase"),
}
CATEGORY_COLUMNS = ("borrower_intent", "portfolio_strategy_bucket")
CATEGORY_ROWS = {
    ("Debt Related",): ("Refinancing Existing Debt", "Core Portfolio"),
    ("Major Purchase",): ("Asset Acquisition", "Growth Portfolio"),
    ("Business",): ("Business Investment", "High-Yield Portfolio"),
    ("Personal",): ("Personal Consumption", "Diversification Portfolio"),
    ("Other",): ("Unclassified", "Diversification Portfolio"),
}

# Statuses by performance category and by delinquency stage; stages by severity and IFRS 9 stage.
PERFORMANCE_CATEGORIES = {
    "Performing - Active": ("Current",),
    "Performing - Closed": ("Fully Paid",),
    "Performing - Legacy": ("Does not meet the credit policy. Status:Fully Paid",),
    "Early Delinquency": ("In Grace Period",),
    "Delinquent - 30 DPD": ("Late (16-30 days)",),
    "Delinquent - 60+ DPD": ("Late (31-120 days)",),
    "Loss": domain.DEFAULT_STATUSES,
}
DELINQUENCY_STAGES = {
    0: ("Current", *domain.PAID_STATUSES),
    1: ("In Grace Period",),
    2: ("Late (16-30 days)",),
    3: ("Late (31-120 days)",),
    4: domain.DEFAULT_STATUSES,
}
LOSS_SEVERITIES = {
    "No Loss": (0,),
    "Potential Loss": (1, 2),
    "Probable Loss": (3,),
    "Confirmed Loss": (4,),
}
IFRS9_STAGES = {
    "Stage 1 - Performing": (0,),
    "Stage 2 - Watch List": (1, 2),
    "Stage 2 - Significant Increase": (3,),
    "Stage 3 - Credit Impaired": (4,),
}

# Tier, pricing and allocation by grade; risk-return profile by risk segment.
GRADE_COLUMNS = ("credit_tier", "pricing_strategy", "allocation_guidance")
GRADE_ROWS = {
    ("A", "B"): ("Investment Grade", "Competitive Pricing", "Core Holdings (60-70%)"),
    ("C", "D"): (
        "Near-Investment Grade",
        "Risk-Adjusted Pricing",
        "Balanced Allocation (20-30%)",
    ),
    ("E", "F", "G"): ("Speculative Grade", "Premium Pricing", "Opportunistic (<10%)"),
}
RISK_RETURN_PROFILES = {
    "Prime": "Low Risk - Low Return",
    "Near-Prime": "Moderate Risk - Moderate Return",
    "Subprime": "High Risk - High Return",
    "Deep-Subprime": "Very High Risk - Very High Return",
}

# Products are (rate band, term in months) pairs; a term of None matches any term.
LOW_RATE, MEDIUM_RATE, HIGH_RATE = domain.RATE_BANDS
SHORT_TERM, LONG_TERM = 36, 60
TERM_LABELS = {SHORT_TERM: "Short Term (36 months)", LONG_TERM: "Long Term (60 months)"}
RATE_ENVIRONMENTS = {
    LOW_RATE: "Low Rate Environment",
    MEDIUM_RATE: "Standard Rate",
    HIGH_RATE: "High Rate / Subprime",
}
PREPAYMENT_RISKS = {
    "Low Prepay Risk": (LOW_RATE, SHORT_TERM),
    "High Prepay Risk": (HIGH_RATE, LONG_TERM),
}
MARGIN_TIERS = {
    "Highest Margin": (HIGH_RATE, LONG_TERM),
    "High Margin": (HIGH_RATE, SHORT_TERM),
    "Standard Margin": (MEDIUM_RATE, None),
}

# Eras map to their last year, and economic phases to origination years. Seasoning and maturity
# labels map to an exclusive lower bound on months on book.
VINTAGE_ERAS = {
    "Pre-Crisis": 2006,
    "Financial Crisis Era": 2009,
    "Recovery Era": 2012,
    "Growth Era": 2015,
    "Mature Era": 2018,
    "Late Cycle": None,
}
ECONOMIC_PHASES = {
    "Recession Origination": (2008, 2009, 2020),
    "Early Recovery Origination": (2010, 2011, 2021),
}
SEASONING_BUCKETS = {
    "Fully Seasoned (5+ yrs)": 60,
    "Well Seasoned (3-5 yrs)": 36,
    "Partially Seasoned (1-3 yrs)": 12,
    "Fresh (<1 yr)": None,
}
MATURITY_STATUSES = {
    "All Loans Matured": LONG_TERM,
    "Short-Term Matured": SHORT_TERM,
    "Still Maturing": None,
}


def date_attributes(as_of: date) -> dict[str, str]:
    quarter_start = "trunc(date_key, 'QUARTER')"
    return {
        "calendar_year": "year(date_key)",
        "calendar_quarter": "quarter(date_key)",
        "calendar_month": "month(date_key)",
        "month_name": "monthname(date_key)",
        "day_of_month": "dayofmonth(date_key)",
        "day_of_week": "dayofweek(date_key) - 1",
        "day_name": "dayname(date_key)",
        "week_of_year": "weekofyear(date_key)",
        "year_quarter_label": _quarter_label("date_key"),
        "year_month_label": "left(CAST(date_key AS STRING), 7)",
        "quarter_start_date": quarter_start,
        "quarter_end_date": f"last_day(add_months({quarter_start}, 2))",
        "half_year": map_to_band("month(date_key)", "<=", {"H1": 6, "H2": None}),
        "season": map_to_group("month(date_key)", SEASONS),
        "months_since_issue": month_diff("date_key", literal(as_of)),
    }


def borrower_attributes() -> dict[str, str]:
    return {
        "income_tier_rank": position_in("income_band", domain.INCOME_BANDS),
        "employment_stability_score": position_in(
            "emp_length_bucket", domain.EMP_LENGTHS_BY_BUCKET, 0
        ),
        "borrower_trust_level": lookup(
            "verification_status", TRUST_LEVELS, "Low Trust"
        ),
        "housing_stability": map_to_group(
            "home_ownership", HOUSING_STABILITY, "Other/Unknown"
        ),
    }


def geography_attributes() -> dict[str, str]:
    return {
        "market_size_tier": map_to_group("state_code", MARKET_SIZES, "Smaller Market"),
        "regulatory_environment": map_to_group(
            "state_code", REGULATION, "Standard Regulation"
        ),
        "cost_of_living_tier": map_to_group(
            "state_code", COST_OF_LIVING, "Medium Cost"
        ),
        "geographic_risk_zone": lookup("us_region", RISK_ZONES),
    }


def purpose_attributes() -> dict[str, str]:
    return {
        "purpose_risk_expectation": map_to_group(
            "purpose_name", PURPOSE_RISKS, "Standard Risk"
        ),
        **lookup_columns("purpose_category", CATEGORY_COLUMNS, CATEGORY_ROWS),
        "typical_loan_size": map_to_group("purpose_name", TICKET_SIZES, "Small Ticket"),
    }


def status_attributes() -> dict[str, str]:
    stage = map_to_group("status_name", DELINQUENCY_STAGES)
    return {
        "performance_category": map_to_group("status_name", PERFORMANCE_CATEGORIES),
        "is_active": is_in("status_name", domain.ACTIVE_STATUSES),
        "is_defaulted": is_in("status_name", domain.DEFAULT_STATUSES),
        "delinquency_stage": stage,
        "loss_severity_bucket": map_to_group(stage, LOSS_SEVERITIES),
        "ifrs9_stage": map_to_group(stage, IFRS9_STAGES),
    }


def credit_profile_attributes() -> dict[str, str]:
    grade_exprs = lookup_columns("grade", GRADE_COLUMNS, GRADE_ROWS)
    return {
        "grade_rank": position_in("grade", domain.GRADES),
        "credit_tier": grade_exprs["credit_tier"],
        "risk_return_profile": lookup("risk_segment", RISK_RETURN_PROFILES),
        "pricing_strategy": grade_exprs["pricing_strategy"],
        "allocation_guidance": grade_exprs["allocation_guidance"],
    }


def loan_terms_attributes() -> dict[str, str]:
    default_term_label = "concat(CAST(term_months AS STRING), ' months')"
    return {
        "term_label": f"coalesce({lookup('term_months', TERM_LABELS)}, {default_term_label})",
        "rate_environment": lookup("int_rate_band", RATE_ENVIRONMENTS),
        "application_complexity": lookup(
            "application_type", {"Joint": "Joint Application"}, "Individual Application"
        ),
        "prepayment_expectation": _product_label(
            PREPAYMENT_RISKS, "Moderate Prepay Risk"
        ),
        "margin_tier": _product_label(MARGIN_TIERS, "Low Margin"),
        "duration_risk": lookup(
            "term_months", {LONG_TERM: "Higher Duration Risk"}, "Lower Duration Risk"
        ),
    }


def vintage_attributes(as_of: date) -> dict[str, str]:
    months_on_book = month_diff("vintage_date_key", literal(as_of))
    return {
        "vintage_quarter_label": "concat('Q', CAST(quarter(vintage_date_key) AS STRING))",
        "vintage_cohort_label": _quarter_label("vintage_date_key"),
        "vintage_era": map_to_band("vintage_year", "<=", VINTAGE_ERAS),
        "seasoning_bucket": map_to_band(months_on_book, ">", SEASONING_BUCKETS),
        "months_on_book": months_on_book,
        "economic_phase_at_origination": map_to_group(
            "vintage_year", ECONOMIC_PHASES, "Expansion Origination"
        ),
        "maturity_status": map_to_band(months_on_book, ">", MATURITY_STATUSES),
    }


def _quarter_label(date_expr: str) -> str:
    return f"concat(CAST(year({date_expr}) AS STRING), '-Q', CAST(quarter({date_expr}) AS STRING))"


def _product_label(products: dict[str, tuple[str, int | None]], default: str) -> str:
    conditions = {
        label: f"int_rate_band = {literal(band)}"
        + (f" AND term_months = {term}" if term else "")
        for label, (band, term) in products.items()
    }
    return case_when(conditions, default)
