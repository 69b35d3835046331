"""Category lists that the features count against.

These are values of the reported payment data and must match it exactly; each list is given
in its natural order.
"""

# The 50 US states, in alphabetical order of their postal codes; licence counts use these only.
STATES = [
    "AK", "AL", "AR", "AZ", "CA", "CO", "CT", "DE", "FL", "GA", "HI", "IA", "ID", "IL", "IN",
    "KS", "KY", "LA", "MA", "MD", "ME", "MI", "MN", "MO", "MS", "MT", "NC", "ND", "NE", "NH",
    "NJ", "NM", "NV", "NY", "OH", "OK", "OR", "PA", "RI", "SC", "SD", "TN", "TX", "UT", "VA",
    "VT", "WA", "WI", "WV", "WY",
]

# Payment forms kept as they are; every other form (null included) becomes the fallback below.
KEPT_FORMS = ["Cash or cash equivalent", "In-kind items and services"]
FALLBACK_FORM = "Any other ownership interest"

# Output column -> payment form level.
FORM_LEVELS = {
    "in_kind_items_and_services": "In-kind items and services",
    "cash_or_cash_equivalent": "Cash or cash equivalent",
    "any_other_ownership_interest": "Any other ownership interest",
}

# Output column -> nature of payment level (the 14 natures the features count).
NATURE_LEVELS = {
    "food_and_beverage": "Food and Beverage",
    "education": "Education",
    "consulting_fee": "Consulting Fee",
    "compensation_for_services": (
        "Compensation for services other than consulting, including serving as faculty or as a "
        "speaker at a venue other than a continuing education program"
    ),
    "gift": "Gift",
    "entertainment": "Entertainment",
    "travel_and_lodging": "Travel and Lodging",
    "compensation_for_noncertified": (
        "Compensation for serving as faculty or as a speaker for a non-accredited and "
        "noncertified continuing education program"
    ),
    "royalty_or_license": "Royalty or License",
    "honoraria": "Honoraria",
    "grant": "Grant",
    "current_or_prospective_ownership": "Current or prospective ownership or investment interest",
    "compensation_for_certified": (
        "Compensation for serving as faculty or as a speaker for an accredited or certified "
        "continuing education program"
    ),
    "charitable_contribution": "Charitable Contribution",
}

# Output column -> third-party recipient level.
RECIPIENT_LEVELS = {
    "entity": "Entity",
    "individual": "Individual",
    "no_third_party_payment": "No Third Party Payment",
}

# Output column -> related-product level ('None' is read as 'No' before counting).
RELATED_LEVELS = {
    "combination": "Combination",
    "covered": "Covered",
    "no": "No",
    "non_covered": "Non-Covered",
    "yes": "Yes",
}
RELATED_RECODE = {"None": "No"}

# Output column -> product type level, counted over the three product slots.
PRODUCT_LEVELS = {
    "biological": "Biological",
    "device": "Device",
    "device_or_medical_supply": "Device or Medical Supply",
    "drug": "Drug",
    "drug_or_biological": "Drug or Biological",
    "medical_supply": "Medical Supply",
}

# Product families: device family codes 1, drug family codes 2, anything else 0.
DEVICE_FAMILY = ["Device", "Device or Medical Supply", "Medical Supply"]
DRUG_FAMILY = ["Drug", "Drug or Biological", "Biological"]

# Yes/no text, compared after trimming and lower-casing.
TRUE_WORDS = ["yes", "y", "true", "t", "1"]
FALSE_WORDS = ["no", "n", "false", "f", "0"]

# Text that counts as missing once trimmed.
MISSING_TEXT = ["", "NA"]

# Columns of the raw physician file that are never loaded (personal name and address).
PHYSICIAN_SKIPPED = ["first_name", "middle_name", "last_name", "name_suffix", "zipcode", "country", "province"]

# Columns of the raw payment file that are never loaded.
PAYMENT_SKIPPED = ["state_of_travel", "country_of_travel"]

LICENSE_SLOTS = [f"license_state_{i}" for i in range(1, 6)]
PRODUCT_SLOTS = [f"product_type_{i}" for i in range(1, 4)]
SPECIALTY_LEVELS = [f"primary_specialty_{i}" for i in range(1, 4)]
