"""Price text to decimal amounts.

Shops display prices as bare numbers (``937.95``), display text
(``KSh 1,299``, ``Ksh. 450``), ranges (``KSh 100 - KSh 120``) or text with
no digits (``free``).  The amount is the first number in the text: a run of
digits, optionally followed by comma-separated groups of three and a
decimal part.  Commas are dropped.  Shops differ in what they keep:
``cents`` truncates to two decimals, ``units`` keeps the integer part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shelfmart.functions._cols import as_col

AMOUNT = DecimalType(18, 2)

# first number: integer digits with optional ",ddd" groups, optional ".d+" part
FIRST_NUMBER = r"(\d+(?:,\d{3})*)(?:\.(\d+))?"

# How each shop's prices are read: two decimals kept or integer part only.
SHOP_PRICE_RULES = {"grid": "cents", "pharmacy": "cents", "api": "units", "store": "units"}


def parse_price(c: Column | str, rule: str = "cents") -> Column:
    """Parse price text to DECIMAL(18,2); null when the text holds no digit.

    ``rule`` is ``cents`` (truncate to two decimals), ``units`` (integer part)
    or ``strip``: remove everything but digits, dots and pipes first and then
    read the leading number, so ``KSh 100 - KSh 200`` reads as 100200.
    """
    text = as_col(c)
    if rule == "strip":
        stripped = F.regexp_extract(F.regexp_replace(text, r"[^0-9.|]", ""), r"^(\d*(?:\.\d+)?)", 1)
        return F.when(stripped.rlike(r"\d"), F.concat(F.lit("0"), stripped)).try_cast(AMOUNT)
    whole = F.regexp_replace(F.regexp_extract(text, FIRST_NUMBER, 1), ",", "")
    if rule == "units":
        amount = whole
    elif rule == "cents":
        frac = F.regexp_extract(text, FIRST_NUMBER, 2)
        amount = F.concat(whole, F.lit("."), F.rpad(frac, 2, "0"))
    else:
        raise ValueError(f"unknown price rule {rule!r}")
    return F.when(whole != "", amount).try_cast(AMOUNT)
