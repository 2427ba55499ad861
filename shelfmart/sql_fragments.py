"""DuckDB SQL pieces for the SQL statements of job results that tests compare jobs with.

They state, in plain SQL over the input tables, what a job returns.
"""

# created_at text -> timestamp; null when it does not match the format
TS = "try_strptime(trim({c}), '%Y-%m-%d %H:%M:%S')"

# first number of price text, commas dropped, truncated to two decimals
CENTS = (
    "CASE WHEN regexp_extract({c}, '(\\d+(?:,\\d{{3}})*)(?:\\.(\\d+))?', 1) <> '' THEN "
    "TRY_CAST(replace(regexp_extract({c}, '(\\d+(?:,\\d{{3}})*)(?:\\.(\\d+))?', 1), ',', '') || '.' || "
    "rpad(regexp_extract({c}, '(\\d+(?:,\\d{{3}})*)(?:\\.(\\d+))?', 2), 2, '0') AS DECIMAL(18,2)) END"
)

# first number of price text, commas dropped, integer part
UNITS = (
    "CASE WHEN regexp_extract({c}, '(\\d+(?:,\\d{{3}})*)(?:\\.(\\d+))?', 1) <> '' THEN "
    "TRY_CAST(replace(regexp_extract({c}, '(\\d+(?:,\\d{{3}})*)(?:\\.(\\d+))?', 1), ',', '') "
    "AS DECIMAL(18,2)) END"
)


def ts(c: str) -> str:
    """SQL parsing a feed timestamp text column."""
    return TS.format(c=c)


def cents(c: str) -> str:
    """SQL reading a price to two decimals."""
    return CENTS.format(c=c)


def units(c: str) -> str:
    """SQL reading a price's integer part."""
    return UNITS.format(c=c)
