"""Code tables of the bank extracts.

The source system writes codes in Czech; these tables give the English value each code
decodes to. Keys are the upper-case codes as they appear in the files.
"""

# Statement frequency of an account in reference mode: the weekly code decodes as
# monthly.
ACCOUNT_FREQUENCY_REFERENCE = {
    "POPLATEK MESICNE": "monthly",
    "POPLATEK TYDNE": "monthly",
}
# Statement frequency with the weekly code decoded as weekly.
ACCOUNT_FREQUENCY_CORRECTED = {
    "POPLATEK MESICNE": "monthly",
    "POPLATEK TYDNE": "weekly",
}
# Value for any other frequency code, empty and missing included.
ACCOUNT_FREQUENCY_OTHER = "aftertrx"

# Purpose codes of standing orders; replaced as substrings, case-sensitively, in this order.
ORDER_SYMBOL_REPLACEMENTS = [
    ("SIPO", "household"),
    ("UVER", "loan"),
    ("POJISTNE", "insurance"),
    ("LEASING", "leasing"),
]

# Ledger transaction type: credit, cash withdrawal; anything else is a withdrawal.
TRANS_TYPE = {
    "PRIJEM": "deposit",
    "VYBER": "cashwithdrawal",
}
TRANS_TYPE_OTHER = "withdrawal"

# Ledger operation; anything else decodes to NULL.
TRANS_OPERATION = {
    "VKLAD": "cashdeposit",
    "PREVOD Z UCTU": "transferin",
    "VYBER": "cashwithdrawal",
    "VYBER KARTOU": "ccwithdrawal",
    "PREVOD NA UCET": "transferout",
}

# Ledger symbol (purpose) of a transaction; anything else decodes to NULL.
TRANS_SYMBOL = {
    "DUCHOD": "pension",
    "UVER": "loanpmt",
    "SIPO": "household",
    "UROK": "interest",
    "SANKC. UROK": "sanctionint",
    "POJISTNE": "insurance",
    "SLUZBY": "pmtforstt",
}

# Raw type codes a valid ledger row may carry.
VALID_TRANS_TYPES = ("PRIJEM", "VYDAJ", "VYBER")

# Loan status codes that count as repaid or performing (label 0); all others are defaults.
GOOD_LOAN_STATUSES = ("A", "C")

# Applicant age brackets: (bracket, lowest age, highest age), bounds inclusive, None open.
AGE_BRACKETS = [
    (1, None, 17),
    (2, 18, 24),
    (3, 25, 34),
    (4, 35, 44),
    (5, 45, 54),
    (6, 55, 64),
    (7, 65, None),
]
