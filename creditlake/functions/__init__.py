"""Column expressions shared by the jobs: standardization, names, text dates, codes."""

from creditlake.functions.codes import canonical_code, collateral_type_code, distinct_key, trimmed_upper
from creditlake.functions.dates import business_date_of_file, parse_text_date, utc_date, utc_hour_start
from creditlake.functions.standardize import standardize_strings

__all__ = [
    "business_date_of_file",
    "canonical_code",
    "collateral_type_code",
    "distinct_key",
    "parse_text_date",
    "standardize_strings",
    "trimmed_upper",
    "utc_date",
    "utc_hour_start",
]
