"""Entry points: one function per query, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the raw extracts as Parquet (``raw_account.parquet``,
``raw_trans.parquet``, ...). Every function reads the whole tables it needs and returns a
lazy DataFrame; jobs that publish tables write them with ``sources.store.TableStore`` under
the session's ``spark.checkpoint.dir`` (or the ``location`` given).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import CORRECTED, REFERENCE
from ledgerloom.plans import cleaning as cl
from ledgerloom.plans import features as feat
from ledgerloom.plans import histories as hist
from ledgerloom.plans import ingest as ing
from ledgerloom.plans import payments as pay
from ledgerloom.plans import reports as rep
from ledgerloom.plans import risk
from ledgerloom.plans.cleaning import CleanTables
from ledgerloom.plans.training import build_training_set
from ledgerloom.operators.skew import keep_matching_keys
from ledgerloom.sources.delimited import DelimitedTables
from ledgerloom.sources.raw import RawTables
from ledgerloom.sources.store import TableStore, shared_folder
from ledgerloom.streaming import ledger as streams


def _store(spark: SparkSession, tables_dir: str, location: str | None, namespace: str = "bank") -> TableStore:
    """The table store for results derived from ``tables_dir``: a subfolder of the shared
    folder per input folder, so jobs over different inputs never replace each other's
    tables, while reruns over the same input replace their own."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return TableStore(spark, namespace, f"{shared_folder(spark, location)}/{tag}")


def _clean(spark: SparkSession, tables_dir: str, mode: str = REFERENCE) -> CleanTables:
    return CleanTables(RawTables(spark, tables_dir), mode)


def _loan_ledger(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The clean ledger restricted to accounts with a loan (filtered before cleaning, so
    only those rows are cleaned), and the clean loans."""
    raw = RawTables(spark, tables_dir)
    loan = cl.clean_loan(raw["loan"])
    return cl.clean_trans(keep_matching_keys(raw["trans"], loan, "account_id")), loan


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.transactions_before_loan(*_loan_ledger(spark, tables_dir))


# Cleaning -------------------------------------------------------------------------------

def clean_account(spark, tables_dir):
    """Accounts with parsed opening dates; the weekly code decodes as monthly."""
    return cl.clean_account(RawTables(spark, tables_dir)["account"], REFERENCE)


def clean_account_corrected(spark, tables_dir):
    """Accounts with the weekly statement frequency decoded as weekly."""
    return cl.clean_account(RawTables(spark, tables_dir)["account"], CORRECTED)


def clean_client(spark, tables_dir):
    """Clients with gender and birth date split from the birth number."""
    return cl.clean_client(RawTables(spark, tables_dir)["client"])


def clean_disp(spark, tables_dir):
    """Dispositions with the type unquoted."""
    return cl.clean_disp(RawTables(spark, tables_dir)["disp"])


def clean_card(spark, tables_dir):
    """Cards with the type unquoted and the issue date parsed."""
    return cl.clean_card(RawTables(spark, tables_dir)["card"])


def clean_payment_order(spark, tables_dir):
    """Standing orders; a blank purpose stays an empty string."""
    return cl.clean_order(RawTables(spark, tables_dir)["order"], REFERENCE)


def clean_payment_order_corrected(spark, tables_dir):
    """Standing orders; a blank purpose becomes NULL."""
    return cl.clean_order(RawTables(spark, tables_dir)["order"], CORRECTED)


def clean_loan(spark, tables_dir):
    """Loans with parsed dates, typed amounts and unquoted status."""
    return cl.clean_loan(RawTables(spark, tables_dir)["loan"])


def clean_trans(spark, tables_dir):
    """The decoded ledger, every raw row kept."""
    return cl.clean_trans(RawTables(spark, tables_dir)["trans"])


def clean_district(spark, tables_dir):
    """Districts; unknown measures load as 0."""
    return cl.clean_district(RawTables(spark, tables_dir)["district"], REFERENCE)


def clean_district_corrected(spark, tables_dir):
    """Districts; unknown measures stay NULL."""
    return cl.clean_district(RawTables(spark, tables_dir)["district"], CORRECTED)


# Features -------------------------------------------------------------------------------

def transactions_before_loan(spark, tables_dir):
    """Every ledger row strictly before each loan on its account, with loan terms."""
    return _history(spark, tables_dir)


def loan_behavior_features(spark, tables_dir):
    """Per-loan pre-loan ledger features, reference definitions."""
    return feat.loan_behavior_features(_history(spark, tables_dir), REFERENCE)


def loan_behavior_features_corrected(spark, tables_dir):
    """Per-loan pre-loan ledger features, penalty-interest count corrected."""
    return feat.loan_behavior_features(_history(spark, tables_dir), CORRECTED)


def loan_cash_profile(spark, tables_dir):
    """Per-loan balance and cash measures of the pre-loan ledger."""
    return feat.loan_cash_profile(_history(spark, tables_dir))


def loan_monthly_ratios(spark, tables_dir):
    """Per-loan ratios averaged over the months before the loan."""
    return feat.loan_monthly_ratios(_history(spark, tables_dir))


def impute_null_ratios(spark, tables_dir):
    """Monthly ratios with undefined values replaced by the column mean."""
    return feat.impute_null_ratios(feat.loan_monthly_ratios(_history(spark, tables_dir)))


def balance_trend_before_loan(spark, tables_dir):
    """Per loan: slope of month-end balances over the twelve months up to the loan."""
    return feat.balance_trend_before_loan(_history(spark, tables_dir))


def monthly_negative_balance(spark, tables_dir):
    """Negative-balance row counts per loan and month before the loan."""
    return feat.monthly_negative_balance(_history(spark, tables_dir))


def cards_before_loan(spark, tables_dir):
    """Cards issued strictly before each loan to any holder of its account."""
    t = _clean(spark, tables_dir)
    return feat.cards_before_loan(t["client"], t["disp"], t["card"], t["loan"])


def loan_card_flag(spark, tables_dir):
    """Per loan, whether a holder had a card before the loan."""
    t = _clean(spark, tables_dir)
    cards = feat.cards_before_loan(t["client"], t["disp"], t["card"], t["loan"])
    return feat.loan_card_flag(t["loan"], cards)


def account_features(spark, tables_dir):
    """Per loan: holder count (reference definition) and days since account opening."""
    t = _clean(spark, tables_dir)
    cards = feat.cards_before_loan(t["client"], t["disp"], t["card"], t["loan"])
    return feat.account_features(t["loan"], t["account"], t["disp"], t["client"], cards, REFERENCE)


def account_features_corrected(spark, tables_dir):
    """Per loan: distinct known holders and days since account opening."""
    t = _clean(spark, tables_dir)
    return feat.account_features(t["loan"], t["account"], t["disp"], t["client"], mode=CORRECTED)


def district_demographics(spark, tables_dir):
    """Per district, the demographic measures used as features."""
    return feat.district_demographics(_clean(spark, tables_dir)["district"])


def applicant_features(spark, tables_dir):
    """Per loan, each owner profile with the home district's demographics."""
    t = _clean(spark, tables_dir)
    demos = feat.district_demographics(t["district"])
    return feat.applicant_features(t["client"], t["disp"], t["loan"], demos)


def applicant_age_brackets(spark, tables_dir):
    """Each applicant row with its age bracket."""
    return feat.applicant_age_brackets(applicant_features(spark, tables_dir))


def client_demographics(spark, tables_dir):
    """Per client, gender, birth date and home-district demographics."""
    t = _clean(spark, tables_dir)
    return feat.client_demographics(t["client"], feat.district_demographics(t["district"]))


def district_debt_service(spark, tables_dir):
    """Per account district, mean instalment over average salary and related measures."""
    t = _clean(spark, tables_dir)
    demos = feat.district_demographics(t["district"])
    return feat.district_debt_service(t["loan"], t["account"], t["client"], t["district"], demos)


def district_burden_point_in_time(spark, tables_dir):
    """Per loan, the district debt-service ratio of loans granted earlier."""
    t = _clean(spark, tables_dir)
    return feat.district_burden_point_in_time(t["loan"], t["account"], t["district"])


def loan_overview(spark, tables_dir):
    """Each loan with its holders and earlier cards."""
    t = _clean(spark, tables_dir)
    cards = feat.cards_before_loan(t["client"], t["disp"], t["card"], t["loan"])
    return feat.loan_overview(t["loan"], t["account"], t["disp"], t["client"], cards)


def loan_default_label(spark, tables_dir):
    """Per loan, the cleaned status and the binary default label."""
    from pyspark.sql import functions as F

    loan = _clean(spark, tables_dir)["loan"]
    return loan.select("loan_id", "status", feat.default_label(F.col("status")).alias("label"))


# Training table -------------------------------------------------------------------------

def build_loan_training_set(spark, tables_dir, location=None):
    """Build and store the training table and its intermediates (reference grain)."""
    store = _store(spark, tables_dir, location)
    return build_training_set(RawTables(spark, tables_dir), store, REFERENCE)


def build_loan_training_set_corrected(spark, tables_dir, location=None, namespace="bank"):
    """Build and store the corrected training table (one row per loan and owner profile)."""
    store = _store(spark, tables_dir, location, namespace)
    return build_training_set(RawTables(spark, tables_dir), store, CORRECTED)


# Reports --------------------------------------------------------------------------------



def dedupe_trans(spark, tables_dir):
    """The clean ledger with each trans_id once."""
    return rep.dedupe_trans(_clean(spark, tables_dir)["trans"])


def default_rate_by_district(spark, tables_dir):
    """Per account district: loans, defaults and default rate."""
    t = _clean(spark, tables_dir)
    return rep.default_rate_by_district(t["loan"], t["account"])


def default_rate_by_age_bracket(spark, tables_dir):
    """Per applicant age bracket: loans, defaults and default rate."""
    return rep.default_rate_by_age_bracket(
        applicant_age_brackets(spark, tables_dir), _clean(spark, tables_dir)["loan"]
    )


def loan_portfolio_summary(spark, tables_dir):
    """Loan book by grant year and status."""
    return rep.loan_portfolio_summary(_clean(spark, tables_dir)["loan"])


def standing_order_profile(spark, tables_dir):
    """Per account: standing orders by purpose."""
    return rep.standing_order_profile(_clean(spark, tables_dir)["order"])


def counterparty_bank_flows(spark, tables_dir):
    """Per counterparty bank and direction: transfers, value and accounts."""
    return rep.counterparty_bank_flows(_clean(spark, tables_dir)["trans"])


def profile_columns(spark, tables_dir):
    """Distinct values of the decoded ledger code columns with counts and byte lengths."""
    return rep.profile_columns(_clean(spark, tables_dir)["trans"])


def profile_columns_approx(spark, tables_dir):
    """Per raw ledger column: rows, NULLs and approximate distinct values."""
    return rep.profile_columns_approx(RawTables(spark, tables_dir)["trans"])


def balance_quantiles_by_label(spark, tables_dir):
    """Approximate pre-loan balance percentiles for defaulted and repaid loans."""
    return rep.balance_quantiles_by_label(_history(spark, tables_dir))


def distinct_counterparties_approx(spark, tables_dir):
    """Per account: approximate distinct counterparty accounts."""
    return rep.distinct_counterparties_approx(_clean(spark, tables_dir)["trans"])


def active_accounts_by_month_approx(spark, tables_dir):
    """Per month: ledger rows and approximate distinct active accounts."""
    return rep.active_accounts_by_month_approx(_clean(spark, tables_dir)["trans"])


def preview_payment_orders(spark, tables_dir):
    """Five cleaned standing orders."""
    return rep.preview(_clean(spark, tables_dir)["order"], 5)


def loan_history_lookup(spark, tables_dir, loan_id=5003):
    """The pre-loan ledger of one loan."""
    raw = RawTables(spark, tables_dir)
    loan = cl.clean_loan(raw["loan"].where(F.col("loan_id") == loan_id))
    trans = cl.clean_trans(keep_matching_keys(raw["trans"], loan, "account_id"))
    return rep.loan_history_lookup(trans, loan, loan_id)


def transfers_out_before_loan(spark, tables_dir):
    """Pre-loan outgoing transfers."""
    return rep.transfers_out_before_loan(_history(spark, tables_dir))


def trans_missing_operation(spark, tables_dir):
    """Ledger rows with a missing or undecodable operation."""
    return rep.trans_missing_operation(_clean(spark, tables_dir)["trans"])


def distinct_trans_symbols(spark, tables_dir):
    """Distinct decoded transaction symbols."""
    return rep.distinct_trans_symbols(_clean(spark, tables_dir)["trans"])


def order_symbol_lengths(spark, tables_dir):
    """Standing-order purposes with byte lengths and counts."""
    return rep.order_symbol_lengths(_clean(spark, tables_dir)["order"])


def top_negative_balance_months(spark, tables_dir):
    """The twenty loan-months with the most negative-balance rows before the loan."""
    return rep.top_negative_balance_months(feat.monthly_negative_balance(_history(spark, tables_dir)))


def client_account_links(spark, tables_dir):
    """Per client: accounts owned, used and in all."""
    return rep.client_account_links(_clean(spark, tables_dir)["disp"])


def latest_balance_before_loan(spark, tables_dir):
    """Per loan: the last ledger balance before the loan date."""
    return rep.latest_balance_before_loan(*_loan_ledger(spark, tables_dir))


def account_monthly_summary(spark, tables_dir):
    """Per account and month: transactions, credits, debits and balance range."""
    return rep.account_monthly_summary(_clean(spark, tables_dir)["trans"])


def balance_continuity_check(spark, tables_dir):
    """Ledger rows whose balance breaks the running balance."""
    return rep.balance_continuity_check(_clean(spark, tables_dir)["trans"])


def validate_references(spark, tables_dir):
    """Per relation: rows, NULL keys and orphans."""
    return rep.validate_references(_clean(spark, tables_dir))


def loan_vintage_default_rate(spark, tables_dir):
    """Per grant quarter and term: loans, defaults, default rate and principal."""
    return rep.loan_vintage_default_rate(_clean(spark, tables_dir)["loan"])


def loan_debt_to_income(spark, tables_dir):
    """Per loan: average monthly credits and debits before the loan, instalment share."""
    trans, loan = _loan_ledger(spark, tables_dir)
    return rep.loan_debt_to_income(feat.transactions_before_loan(rep.dedupe_trans(trans), loan))


def overdraft_episodes(spark, tables_dir):
    """Each unbroken spell of an account in a negative balance."""
    return hist.overdraft_episodes(_clean(spark, tables_dir)["trans"])


def monthly_balance_panel(spark, tables_dir):
    """Per account and month, quiet months included: closing and mean daily balance."""
    return hist.monthly_balance_panel(_clean(spark, tables_dir)["trans"])


def loan_arrears_by_month(spark, tables_dir):
    """Per loan and instalment: what was due, what was paid and the arrears so far."""
    return hist.loan_arrears_by_month(RawTables(spark, tables_dir)["trans"], _clean(spark, tables_dir)["loan"])


def loan_survival_curves(spark, tables_dir):
    """Per instalment, the share of loans so far without arrears, and without an overdraft."""
    trans, loan = _loan_ledger(spark, tables_dir)
    return risk.loan_survival_curves(loan_arrears_by_month(spark, tables_dir), rep.dedupe_trans(trans), loan)


def loan_book_cube(spark, tables_dir):
    """The loan book by district, year, term and age bracket, with all subtotals."""
    t = _clean(spark, tables_dir)
    return risk.loan_book_cube(t["loan"], t["account"], applicant_age_brackets(spark, tables_dir))


def default_patterns(spark, tables_dir, location=None):
    """Combinations of account behaviour that many borrowers share, and their default lift."""
    return risk.default_patterns(_history(spark, tables_dir), _store(spark, tables_dir, location, "patterns"))


def recurring_payments(spark, tables_dir):
    """Incomes and payments that recur: how often, how steadily, and when next."""
    return pay.recurring_payments(_clean(spark, tables_dir)["trans"])


def unusual_transactions(spark, tables_dir, location=None):
    """Transactions over ten times what their account usually moved the year before."""
    return pay.unusual_transactions(_clean(spark, tables_dir)["trans"], _store(spark, tables_dir, location, "unusual"))


def money_flow_ranking(spark, tables_dir, location=None):
    """Accounts and counterparty banks by how much of the transferred money gathers at them."""
    from ledgerloom.plans.flows import money_flow_ranking as ranking

    return ranking(_clean(spark, tables_dir)["trans"], _store(spark, tables_dir, location, "flows"))


def customer_profiles(spark, tables_dir):
    """Per client: accounts, balance, standing orders, loans and cards."""
    from ledgerloom.plans.customers import customer_profiles as profiles

    return profiles(_clean(spark, tables_dir))


# Publishing and validation ---------------------------------------------------------------

def load_bank_tables(spark, tables_dir, location=None):
    """Clean the eight extracts and publish them under the namespace ``bank``."""
    return ing.load_bank_tables(RawTables(spark, tables_dir), _store(spark, tables_dir, location))


def load_delimited_extracts(spark, extracts_dir, location=None):
    """Clean and publish the eight delimited extracts of a folder (``account.asc``, ``trans.asc``
    and so on) under the namespace ``bank``, and report what each column holds."""
    return ing.publish_and_profile(DelimitedTables(spark, extracts_dir), _store(spark, extracts_dir, location))


def validate_raw_trans(spark, tables_dir, location=None):
    """Store valid ledger rows cleaned and quarantine failing rows with reasons."""
    raw = RawTables(spark, tables_dir)
    return ing.validate_raw_trans(raw["trans"], raw["account"], _store(spark, tables_dir, location))


# Streams ----------------------------------------------------------------------------------



def _stream_paths(spark, job, tables_dir, location):
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return streams.StreamPaths(spark, f"{job}/{tag}", location)


def _ledger_stream(spark, tables_dir):
    return streams.raw_trans_stream(spark, tables_dir, "raw_trans*.parquet")


def stream_ingest_trans(spark, tables_dir, location=None):
    """Stream the raw ledger into a clean table holding each trans_id once."""
    paths = _stream_paths(spark, "ingest_trans", tables_dir, location)
    return streams.ingest_trans(spark, _ledger_stream(spark, tables_dir), paths)


def stream_account_monthly_totals(spark, tables_dir, location=None):
    """Stream the raw ledger into per-account monthly totals."""
    paths = _stream_paths(spark, "account_monthly_totals", tables_dir, location)
    return streams.account_monthly_totals(spark, _ledger_stream(spark, tables_dir), paths)


def stream_first_negative_balance(spark, tables_dir, location=None):
    """Stream the raw ledger and track each account's first negative balance."""
    paths = _stream_paths(spark, "first_negative_balance", tables_dir, location)
    return streams.first_negative_balance(spark, _ledger_stream(spark, tables_dir), paths)


def stream_latest_balance(spark, tables_dir, location=None):
    """Stream the raw ledger and keep each account's latest balance current."""
    paths = _stream_paths(spark, "latest_balance", tables_dir, location)
    return streams.latest_balance(spark, _ledger_stream(spark, tables_dir), paths)


def stream_loan_behavior_features(spark, tables_dir, location=None):
    """Stream the raw ledger and keep corrected per-loan features current."""
    paths = _stream_paths(spark, "loan_behavior_features", tables_dir, location)
    loan = _clean(spark, tables_dir)["loan"]
    return streams.loan_behavior_features(spark, _ledger_stream(spark, tables_dir), loan, paths)


def stream_loan_arrears(spark, tables_dir, location=None):
    """Stream the raw loans and the raw ledger and keep each loan's arrears current."""
    from ledgerloom.streaming.arrears import loan_arrears

    paths = _stream_paths(spark, "loan_arrears", tables_dir, location)
    return loan_arrears(spark, streams.raw_stream(spark, "loan", tables_dir, "raw_loan*.parquet"), _ledger_stream(spark, tables_dir), paths)


# Model ------------------------------------------------------------------------------------

def training_feature_screening(spark, tables_dir, location=None):
    """How well each feature of the corrected training table alone tells defaulted loans."""
    from ledgerloom.plans.model import feature_screening

    training = build_loan_training_set_corrected(spark, tables_dir, location, namespace="feature_screening")
    return feature_screening(training, _store(spark, tables_dir, location, "feature_screening"))


def loan_scorecard(spark, tables_dir, location=None):
    """Bands of each training feature with steadily rising or falling default risk."""
    training = build_loan_training_set_corrected(spark, tables_dir, location, namespace="scorecard")
    return risk.loan_scorecard(training, _store(spark, tables_dir, location, "scorecard"))


def loan_model_matrix(spark, tables_dir, location=None):
    """The training table with monthly ratios as scaled numbers, in a train and a test part."""
    training = build_loan_training_set_corrected(spark, tables_dir, location, namespace="model_matrix")
    return risk.loan_model_matrix(training, loan_monthly_ratios(spark, tables_dir), _store(spark, tables_dir, location, "model_matrix"))


def preapproval_scores(spark, tables_dir, location=None):
    """Per account, with or without a loan: the probability that a loan to it would default."""
    from ledgerloom.plans import model

    clean = _clean(spark, tables_dir)
    return model.preapproval_scores(clean["trans"], clean["loan"], _store(spark, tables_dir, location, "preapproval"))


def default_risk_model(spark, tables_dir, location=None):
    """Out-of-sample default probabilities from a model on the corrected training table."""
    from ledgerloom.plans.model import default_scores

    training = build_loan_training_set_corrected(spark, tables_dir, location, namespace="risk_model")
    return default_scores(training)
