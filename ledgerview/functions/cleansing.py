"""Cleansing rules for customer, account and contact attributes.

Every rule is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid email after trimming and lower-casing: local part, '@', domain, a dot
# and a top-level domain of two or more ASCII letters, anchored at both ends.
# \z (not $) so a trailing line break never passes.
EMAIL_PATTERN = r"^[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}\z"

# Country calling code for mobile numbers and the national trunk prefix.
COUNTRY_CODE = "63"
NATIONAL_MOBILE_PREFIX = "09"


def title_words(c: Column) -> Column:
    """Trim spaces at both ends, then capitalise each space-separated word."""
    return F.initcap(F.trim(c))


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space, skipping NULLs ('' if both NULL)."""
    return F.concat_ws(" ", first, last)


def clean_email(raw: Column) -> Column:
    """Trimmed, lower-cased address, or NULL when it fails the pattern."""
    e = F.lower(F.trim(raw))
    return F.when(e.rlike(EMAIL_PATTERN), e)


def email_invalid(cleaned: Column) -> Column:
    """True exactly when the cleaned address is NULL (NULL input included)."""
    return cleaned.isNull()


def mobile_digits(raw: Column) -> Column:
    return F.regexp_replace(raw, r"[^0-9]", "")


def clean_mobile_e164(raw: Column) -> Column:
    """Mobile number in E.164 form (+63...), or NULL when it cannot be converted.

    11 digits starting with the trunk prefix 09 become +63 and the last 10
    digits; 12 digits starting with 639 gain a '+'.
    """
    d = mobile_digits(raw)
    n = F.length(d)
    return (
        F.when((n == 11) & d.startswith(NATIONAL_MOBILE_PREFIX),
               F.concat(F.lit("+" + COUNTRY_CODE), F.substring(d, 2, 10)))
        .when((n == 12) & d.startswith(COUNTRY_CODE + "9"), F.concat(F.lit("+"), d))
    )


def phone_missing(raw: Column) -> Column:
    """True when the raw number is NULL or only spaces (empty included)."""
    return raw.isNull() | (F.trim(raw) == "")


def clean_gender(raw: Column) -> Column:
    """Male, Female or Unknown from free text, ignoring case and spaces."""
    g = F.upper(F.trim(raw))
    return (
        F.when(g.isin("M", "MALE"), F.lit("Male"))
        .when(g.isin("F", "FEMALE"), F.lit("Female"))
        .otherwise(F.lit("Unknown"))
    )
