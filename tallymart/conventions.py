"""Constants that downstream consumers of the published tables depend on."""

# An account code is this prefix followed by the last digits of the zero-padded customer id.
ACCOUNT_PREFIX = "AW"
ACCOUNT_DIGITS = 8

# The first surrogate key in the product dimension.
FIRST_PRODUCT_KEY = 210

# Sentinel dates for versions with no start date or no end date.
MISSING_START = "1900-01-01"
OPEN_END = "9999-12-31"

# Labels shown in the dimensions and reports.
RESELLER_BUSINESS_TYPE = "Reseller"
RESELLER_CHANNEL = "Reseller (B2B / Distribuidores)"
INTERNET_CHANNEL = "Internet (B2C / Venta Directa)"
NO_COLOR = "Sin Color / N/A"
NO_CARD = "Sin tarjeta / Otro método"
