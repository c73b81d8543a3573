"""String constants shared by the agents, the ERP and the dashboard."""

# Request types, also used as route names. Any other type is routed to UNKNOWN_ROUTE.
INFO = "info"
QUOTE = "quotazione"
ORDER = "ordine"
HUMAN = "umano"
KINDS = (INFO, QUOTE, ORDER, HUMAN)
UNKNOWN_ROUTE = "unknown"

# Pipeline stages that call an agent.
EXTRACTION_STAGE = "extraction"
VALIDATION_STAGE = "validation"
CORRECTION_STAGE = "correction"

# Validation statuses. Orders are VALID, WARNING or INVALID; lines and findings use ERROR instead of INVALID.
VALID = "VALID"
WARNING = "WARNING"
INVALID = "INVALID"
ERROR = "ERROR"

# Correction loop results, as stored in the Silver layer.
CORRECTED = "CORRECTED"
MANUAL = "MANUAL"

# Operator decisions that close a case.
APPROVED = "APPROVED"
REJECTED = "REJECTED"

# Gold star schema tables.
DIM_CUSTOMERS = "dim_customers"
DIM_PRODUCTS = "dim_products"
DIM_DATES = "dim_dates"
FACT = "fact_order_lines"

# Origins of a fact line.
DOCUMENT_ORIGIN = "Pipeline Agentica"
HISTORY_ORIGIN = "Storico"

# Placeholders for products not in the catalog, missing values in user-facing text, and report buckets.
NOT_FOUND = "NON_TROVATO"
NOT_AVAILABLE = "N/D"
UNKNOWN = "UNKNOWN"
ALL = "ALL"
