"""ledgerloom: Spark jobs that turn raw retail-bank extracts into loan-default training data.

The library reads eight raw extracts (accounts, clients, dispositions, cards, standing
orders, loans, the transaction ledger and districts), cleans them with built-in Spark
column expressions, joins every loan to the ledger activity that preceded it, and builds
behavioural, demographic and debt-service features, reports, streaming jobs and a
default-risk model on top.

Subpackages:
    functions  column expressions (text, dates, numbers, code tables, brackets)
    sources    raw-table readers, delimited-extract reader and the table store
    operators  reusable relational building blocks (cutoff and as-of joins, skew
               handling, conditional aggregates, profiling, dedupe and upsert)
    plans      cleaning, feature, report, training-set and model pipelines
    streaming  Structured Streaming jobs over the ledger
    jobs       one entry point per query, taking (spark, tables_dir)
"""

REFERENCE = "reference"
CORRECTED = "corrected"
MODES = (REFERENCE, CORRECTED)


def check_mode(mode: str) -> str:
    """Validate a cleaning/feature mode name and return it."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    return mode
