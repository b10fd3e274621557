"""SQL fragments shared by the SQL statements of the queries (DuckDB dialect)."""

# Surrounding whitespace removed (the tables hold spaces, tabs and newlines).
def strip_sql(x: str) -> str:
    """SQL: surrounding whitespace removed."""
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


# A plain decimal number after stripping, else NULL.
def plain_number_sql(x: str) -> str:
    """SQL: a plain decimal number after stripping, else NULL."""
    s = strip_sql(x)
    return (
        f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN CAST({s} AS DOUBLE) END"
    )


# Title case restarting after every non-letter.
def title_case_sql(x: str) -> str:
    """SQL: title case restarting after every non-letter."""
    return (
        f"array_to_string(list_transform(regexp_extract_all({x}, '\\pL+|\\PL+'), "
        f"lambda w: upper(w[1]) || lower(w[2:])), '')"
    )


def round2_sql(x: str) -> str:
    """SQL: half-to-even rounding at 2 places."""
    return f"round_even(({x}) * 100, 0) / 100"


# live_quotes with price (commas removed, unparsed 0), price_ok and the market label.
PRICED_QUOTES = f"""
priced AS (
  SELECT q.*, coalesce(n, 0.0) AS price, n IS NOT NULL AS price_ok,
         market || ', ' || {title_case_sql(f"upper({strip_sql('state')})")} AS market_label
  FROM (SELECT *, {plain_number_sql("replace(modal_price, ',', '')")} AS n FROM live_quotes) q
)"""


# price_history cleaned: match keys, parsed day, month (NaT when unparsed), numeric price.
CLEAN_HISTORY = f"""
hist AS (
  SELECT lower({strip_sql('commodity')}) AS commodity_key, lower({strip_sql('state')}) AS state_key, market_name,
         d AS price_day, coalesce(strftime(d, '%Y-%m'), 'NaT') AS month,
         {plain_number_sql('modal_price')} AS modal_price
  FROM (SELECT *, CASE WHEN regexp_full_match(price_date, '[0-9]{{1,2}} [A-Za-z]{{3}} [0-9]{{4}}')
                       THEN CAST(try_strptime(price_date, '%d %b %Y') AS DATE) END AS d
        FROM price_history)
)"""


def blank_sql(x: str) -> str:
    """SQL: NULL or empty."""
    return f"({x} IS NULL OR {x} = '')"


def bad_sql(x: str) -> str:
    """SQL: neither blank nor a plain decimal number."""
    return f"(NOT {blank_sql(x)} AND {plain_number_sql(x)} IS NULL)"


# Shipments whose amounts are blank or parse, with defaults applied.
PARSED_SHIPMENTS = f"""
ps AS (
  SELECT s.*, NOT {blank_sql('price')} AS price_given, NOT {blank_sql('distance')} AS distance_given,
         coalesce({plain_number_sql('quantity')}, 0.0) AS q, coalesce({plain_number_sql('price')}, 0.0) AS p,
         coalesce({plain_number_sql('distance')}, 0.0) AS dist, coalesce({plain_number_sql('rate_per_km')}, 25.0) AS rate
  FROM shipments s
  WHERE NOT {bad_sql('quantity')} AND NOT {bad_sql('price')} AND NOT {bad_sql('distance')}
    AND NOT {bad_sql('rate_per_km')}
)"""

# Newest board, priced and labelled; first geocoder hit per place; first route per directed pair.
NEWEST_BOARD = f"""
{PRICED_QUOTES.strip()},
board AS (SELECT * FROM priced WHERE snapshot_id = (SELECT max(snapshot_id) FROM live_quotes)),
hits AS (SELECT place, arg_min(lat, hit_rank) AS lat, arg_min(lon, hit_rank) AS lon FROM places GROUP BY place),
fr AS (SELECT origin, destination, arg_min(distance_m, route_rank) AS distance_m FROM routes GROUP BY ALL)"""
