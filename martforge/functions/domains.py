"""Value domains declared by the warehouse's data checks."""

# The eight order lifecycle statuses, in lifecycle order.
ORDER_STATUSES = (
    "created", "approved", "invoiced", "processing",
    "shipped", "delivered", "canceled", "unavailable",
)

# The twenty-seven two-letter codes of Brazil's states and federal district.
STATE_CODES = (
    "AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG", "PA",
    "PB", "PR", "PE", "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE", "TO",
)

# The calendar the date dimension covers by default (both ends included).
CALENDAR_START = "2016-01-01"
CALENDAR_END = "2020-12-31"
