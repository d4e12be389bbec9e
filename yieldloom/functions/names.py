"""Normalization and filtering rules for asset names and symbols."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel strings that the staking site sends for missing values.
MISSING_VALUE_MARKERS = ("NaN", "nan", "NAN", "Inf", "INF", "-Inf", "-INF")

# Lowercase names of the site-wide totals that the staking site lists among its assets.
SITE_TOTALS = ("tvl", "addresses", "revenue", "bncprice")


def normalize_name(name: Column | str) -> Column:
    """Return a case- and accent-insensitive comparison key. Whitespace remains significant."""
    return F.collate(name, "UNICODE_CI_AI")


def missing_to_null(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~text.isin(*MISSING_VALUE_MARKERS), text)


def is_site_asset(name: Column | str) -> Column:
    """Check whether a name from the staking site refers to an asset rather than a site-wide total."""
    return ~F.lower(name).isin(*SITE_TOTALS)
