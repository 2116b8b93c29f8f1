"""Regular expressions and fixed lookup values shared by the cleaners.

Patterns are Java regular expressions, as Spark evaluates them on the
executors.  Digits are spelled ``[0-9]`` where only ASCII digits may match.
"""

# Currency symbols that mark a text column as money: dollar, euro, peso, yen, pound.
CURRENCY_SYMBOLS = ("$", "€", "₱", "¥", "£")
RX_CURRENCY = "[$€₱¥£]"

# First unsigned number in quantity text: digits, optionally a dot and more digits.
RX_QUANTITY = r"[0-9]+\.?[0-9]*"

# A word character directly followed by "bank", any case (Unicode word classes).
RX_BANK = r"(?iU)(?<=\w)(bank)"

# An impossible February day written inside a date-like text.
RX_BAD_FEB = r"-02-(?:30|31)"

# Percent units removed from discount text.
RX_PERCENT_UNIT = r"pct|percent|%"

# A number followed by a percent unit, as found in packed campaign text.
RX_PERCENT = r"[0-9]+\s*(?:%|pct|percent)"

# White space at either end of a text (Unicode white space plus the ASCII
# information separators that Python's str.strip also removes).
RX_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# A plain decimal number with optional sign, fraction and exponent.
RX_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Digits and at most one dot, as left after stripping money text.
RX_MONEY_DIGITS = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"

# Accepted date texts: ISO date with optional time, then month/day/year.
RX_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"
RX_MDY_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"

# Packed campaign text.
RX_LEADING_DIGITS = r"^[0-9]+"
RX_CAMPAIGN_ID = r"CAMPAIGN[0-9]+"

# Country names that arrive mis-decoded (UTF-8 read as Latin-1) or spelled
# differently, with their repaired form.  Keys match whole values exactly.
COUNTRY_FIXES = {
    "RÃ©union": "Réunion",
    "Ã\u0085land Islands": "Åland Islands",
    "Saint BarthÃ©lemy": "Saint Barthélemy",
    "CuraÃ§ao": "Curaçao",
    "CÃ´te d'Ivoire": "Côte d'Ivoire",
    "Viet Nam": "Vietnam",
}

# Misspelt product types and their correction.
PRODUCT_TYPE_FIXES = {"toolss": "tools"}

# Placeholder written into missing text cells.
MISSING_TEXT = "UNKNOWN"

# Cell texts that a CSV feed loader reads as missing.
CSV_NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Name of the leftover file-index column.
INDEX_COLUMN = "row_index"
