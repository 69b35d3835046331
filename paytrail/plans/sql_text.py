"""DuckDB SQL fragments that state the typing rules, for the SQL statements of the jobs.

Each job that can be stated in SQL carries that statement as a module constant beside its
code; the tests run it in DuckDB over the same tables and compare. The fragments here
spell the shared rules once: text trimming, yes/no and month/day/year parsing.
"""

from __future__ import annotations


def text(col: str) -> str:
    """Trimmed text; empty text and 'NA' are null."""
    return f"(CASE WHEN trim({col}) NOT IN ('', 'NA') THEN trim({col}) END)"


def yes_no(col: str) -> str:
    """The yes/no rule: true and false words, case ignored; anything else null."""
    word = f"lower(trim({col}))"
    return (f"(CASE WHEN {word} IN ('yes', 'y', 'true', 't', '1') THEN true "
            f"WHEN {word} IN ('no', 'n', 'false', 'f', '0') THEN false END)")


def mdy_date(col: str) -> str:
    """Month/day/year text to a date (two-digit years are 20YY); anything else null."""
    t = text(col)
    rx = r"'^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$'"
    year = f"regexp_extract({t}, {rx}, 3)"
    return (f"(CASE WHEN regexp_matches({t}, {rx}) THEN TRY_CAST("
            f"(CASE WHEN length({year}) = 2 THEN '20' || {year} ELSE {year} END) || '-' || "
            f"lpad(regexp_extract({t}, {rx}, 1), 2, '0') || '-' || "
            f"lpad(regexp_extract({t}, {rx}, 2), 2, '0') AS DATE) END)")


def typed_payments_select(source: str = "payments") -> str:
    """SELECT giving the typed payment columns of ``source``."""
    plain = ["form_of_payment_or_transfer_of_value", "nature_of_payment_or_transfer_of_value",
             "third_party_recipient", "related_product_indicator", "contextual_information",
             "city_of_travel", "product_type_1", "product_type_2", "product_type_3",
             "product_category_1", "product_category_2", "product_category_3"]
    cols = {c: text(c) for c in plain}
    parts = [
        "record_id", "physician_id", "company_id", "number_of_payments",
        f"{mdy_date('date')} AS date", "published_at", "total_amount_of_payment_usdollars",
        f"{cols['form_of_payment_or_transfer_of_value']} AS form_of_payment_or_transfer_of_value",
        f"{cols['nature_of_payment_or_transfer_of_value']} AS nature_of_payment_or_transfer_of_value",
        f"{yes_no('ownership_indicator')} AS ownership_indicator",
        f"{yes_no('charity')} AS charity",
        f"{yes_no('third_party_covered')} AS third_party_covered",
    ] + [f"{cols[c]} AS {c}" for c in plain[2:]]
    return "SELECT " + ", ".join(parts) + f" FROM {source}"


def clean_payments_select(source: str = "payments") -> str:
    """SELECT giving the cleaned payment columns: typed, then the three cleaning rules."""
    typed = typed_payments_select(source)
    return f"""SELECT record_id, physician_id, company_id, number_of_payments, date, published_at,
  total_amount_of_payment_usdollars,
  CASE WHEN form_of_payment_or_transfer_of_value IN ('Cash or cash equivalent', 'In-kind items and services')
       THEN form_of_payment_or_transfer_of_value ELSE 'Any other ownership interest' END
    AS form_of_payment_or_transfer_of_value,
  nature_of_payment_or_transfer_of_value, ownership_indicator, charity, third_party_covered,
  third_party_recipient,
  CASE WHEN related_product_indicator = 'None' THEN 'No' ELSE related_product_indicator END
    AS related_product_indicator,
  contextual_information, upper(city_of_travel) AS city_of_travel,
  product_type_1, product_type_2, product_type_3, product_category_1, product_category_2, product_category_3
FROM ({typed}) typed"""


def typed_physicians_select(source: str = "physicians") -> str:
    cols = ["set", "city", "state", "primary_specialty"] + [f"license_state_{i}" for i in range(1, 6)]
    return "SELECT id, " + ", ".join(f"{text(c)} AS {c}" for c in cols) + f" FROM {source}"
