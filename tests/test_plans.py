"""Physical plans: no Python evaluation or Cartesian product anywhere, no shuffle in the
cleaning projections, and filters and column pruning reaching the Parquet scan."""

import contextlib
import io
import os

import pytest

from ledgerloom import jobs

BATCH_QUERIES = [
    "clean_trans", "transactions_before_loan", "loan_behavior_features", "loan_monthly_ratios",
    "latest_balance_before_loan", "account_monthly_summary", "balance_continuity_check",
    "district_burden_point_in_time", "counterparty_bank_flows", "profile_columns_approx",
    "validate_references", "cards_before_loan", "account_features", "applicant_features",
    "district_debt_service", "loan_overview", "client_account_links", "standing_order_profile",
    "impute_null_ratios", "top_negative_balance_months", "loan_vintage_default_rate",
    "loan_debt_to_income", "balance_trend_before_loan",
]


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_or_cartesian(spark, folder, name):
    text = plan_text(getattr(jobs, name)(spark, folder))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


@pytest.mark.parametrize(
    "name",
    ["clean_account", "clean_client", "clean_disp", "clean_card", "clean_payment_order",
     "clean_loan", "clean_trans", "clean_district"],
)
def test_cleaning_does_not_shuffle(spark, folder, name):
    text = plan_text(getattr(jobs, name)(spark, folder))
    assert "Exchange" not in text
    assert "* Project" in text


def test_pruning_and_pushdown(spark, folder):
    text = plan_text(jobs.district_demographics(spark, folder))
    assert "ReadSchema: struct<district_id:bigint,a10:string,a11:string,a12:string,a13:string,a14:string>" in text
    text = plan_text(jobs.transfers_out_before_loan(spark, folder))
    assert "PushedFilters: [IsNotNull(account_id)]" in text
