"""String expressions for contact names, delivery statuses and company match keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, when

# An order counts as delivered if its status contains one of these words (case-insensitive).
DELIVERED_PATTERN = "shipped|complete|delivered"
MIN_PHONE_DIGITS = 10


def _extract_word(text: str, position: int) -> Column:
    return expr(
        rf"try_element_at(regexp_extract_all({text}, r'(?U)\S+', 0), {position})"
    )


def first_word(text: str) -> Column:
    """Return the first word, splitting on Unicode whitespace, or null if there is none."""
    return _extract_word(text, 1)


def last_word(text: str) -> Column:
    """Return the last word, splitting on Unicode whitespace, or null if there is none."""
    return _extract_word(text, -1)


def split_contact_name(name: str) -> dict[str, Column]:
    """Split a name into `first_name` and `last_name`. Middle words are dropped; a single word is used for both."""
    return {"first_name": first_word(name), "last_name": last_word(name)}


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate the first and last name with a space, returning null if either is null."""
    return concat(first_name, lit(" "), last_name)


def is_delivered(status: str, pattern: str = DELIVERED_PATTERN) -> Column:
    """Return 1 if the status matches `pattern`, else 0. Substrings match, so `Not Shipped` also counts as delivered."""
    return when(expr(status).rlike(f"(?i){pattern}"), 1).otherwise(0)


def delivery_status(status: str, pattern: str = DELIVERED_PATTERN) -> dict[str, Column]:
    """Return the `is_delivered` flag and `delivery_status` label columns."""
    flag = is_delivered(status, pattern)
    label = when(flag == 1, "Delivered").otherwise("Not Delivered")
    return {"is_delivered": flag, "delivery_status": label}


def normalize_company_name(company: str) -> Column:
    """Lowercase and trim a company name and collapse repeated spaces. Blank names become null."""
    return expr(
        f"if(trim({company}) = '', NULL, regexp_replace(lower(trim({company})), '  +', ' '))"
    )


def normalize_phone(phone: str) -> Column:
    """Strip non-digits from a phone number, returning null if too few digits remain for a reliable match."""
    digits = f"regexp_replace({phone}, '[^0-9]+', '')"
    return expr(f"if(length({digits}) >= {MIN_PHONE_DIGITS}, {digits}, NULL)")
