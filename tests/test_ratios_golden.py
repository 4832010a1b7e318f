"""Ratio formulas against worked values for two companies.

The inputs are statement values in millions for company A (fiscal 2022 and
2023) and company B (fiscal 2023, plus 2025 for the debt ratios). 'absent'
accounts have no fact at all; NULL accounts exist in another year only.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.ratios import SYMBOLS, all_ratios

A, B = 1, 2
NULL = None

INPUTS = {
    #        A 2022      A 2023     B 2023
    "REV": (1917540, 2254580, 516.9),
    "COGS": (1087170, 1294030, NULL),
    "GP": (830370, 960550, 516.9),
    "OI": (484440, 542370, 461.3),
    "EBITDA": (514880, 576250, "absent"),
    "NI": (383270, 421470, 312.5),
    "DA": (46040, 50220, NULL),
    "INT": (-7840, -7790, "absent"),
    "TAX": (132380, 146040, 180.9),
    "EBT": (514590, 566590, 493.4),
    "OOE": (345930, 418180, 55.6),
    "OREV": ("absent", "absent", 100.6),
    "SH": (3659.1, 3659.1, 2),
    "TA": (1415140, 1436510, 1149297.4),
    "TL": (516680, 524450, 8094),
    "TE": (898460, 912060, 1141203.4),
    "CA": (1083100, 1102700, 167823.6),
    "CL": (423510, 435580, 8013.6),
    "INV": (200, 280, "absent"),
    "CASH": (124880, 71230, 631.2),
    "AR": (460580, 555700, 410.9),
    "PPE": (196150, 190240, 395.5),
    "RE": (856070, 866740, 104824.4),
    "MI": (7070, 7820, "absent"),
    "CS": (3660, 3660, 20.2),
    "LTD": ("absent", "absent", NULL),
    "CFO": (399490, 419650, 20549),
    "CAPEX": (-24830, -25320, NULL),
    "DIV": (-133170, -413470, "absent"),
}

B_2025 = {"LTD": 9832.3, "TE": 1234965.2, "CFO": -100833.9, "NI": 16125.9}

EXPECTED = {
    #                                 A 2022        A 2023       B 2023
    "debt_to_assets": (0.365109, 0.365086, 0.007043),
    "depreciation_to_net_profit": (0.120124, 0.119154, NULL),
    "receivables_turnover": (4.163316, 4.057189, 1.257970),
    "current_ratio": (2.557437, 2.531567, 20.942348),
    "sustainable_growth_rate": (0.574806, 0.915444, "no row"),
    "interest_coverage": (-61.790816, -69.623877, "no row"),
    "capex_to_operating_cash_flow": (-0.062154, -0.060336, NULL),
    "operating_cash_flow_ratio": (0.943284, 0.963428, 2.564266),
    "net_working_capital": (659590.0, 667120.0, 159810.0),
    "asset_turnover": (1.355018, 1.569484, 0.000450),
    "cash_earnings_per_share": (117.326665, 128.908748, NULL),
    "quick_ratio": (2.556964, 2.530924, "no row"),
    "cash_return_on_assets": (0.282297, 0.292132, 0.017880),
    "dividend_per_share": (-36.394195, -112.997732, "no row"),
    "equity_ratio": (0.634891, 0.634914, 0.992957),
    "dividend_coverage_ratio": (-2.999850, -1.014947, "no row"),
    "depreciation_to_sales": (0.024010, 0.022275, NULL),
    "net_income_to_operating_cf_ratio": (0.959398, 1.004337, 0.015208),
    "effective_interest_burden": (-0.015235, -0.013749, "no row"),
    "working_capital_to_total_assets": (0.466095, 0.464403, 0.139050),
    "financial_leverage": (1.575073, 1.575017, 1.007093),
    "free_cash_flow": (424320.0, 444970.0, NULL),
    "effective_tax_rate": (0.257253, 0.257753, 0.366640),
    "inventory_turnover": (5435.85, 4621.535714, "no row"),
    "fixed_asset_turnover": (9.775886, 11.851241, 1.306953),
    "net_profit_margin": (0.199876, 0.186939, 0.604566),
    "retention_ratio": (1.347457, 1.981019, "no row"),
    "return_on_equity": (0.426585, 0.462108, 0.000274),
    "minority_interest_to_net_profit": (0.018447, 0.018554, "no row"),
    "ebitda_margin": (0.268511, 0.255591, "no row"),
    "cash_return_on_equity": (0.444639, 0.460112, 0.018006),
    "ebit_margin": (0.252636, 0.240564, 0.892436),
    "cash_flow_margin": (0.208335, 0.186132, 39.754305),
    "earnings_per_share": (104.744336, 115.184062, 156.25),
    "cash_ratio": (0.294869, 0.163529, 0.078766),
    "other_expense_ratio": (0.180403, 0.185480, 0.107564),
    "book_value_per_share": (245.541253, 249.258014, 570601.7),
    "gross_profit_margin": (0.433039, 0.426044, 1.0),
    "return_on_assets": (0.270835, 0.293399, 0.000272),
    "dividend_payout_ratio": (-0.347457, -0.981019, "no row"),
    "reserves_to_equity": (233.898907, 236.814208, 5189.326733),
    "other_income_to_sales": ("no row", "no row", 0.194622),
    "debt_to_equity": ("no row", "no row", NULL),
    "cash_flow_to_debt": ("no row", "no row", NULL),
    "return_on_investment": ("no row", "no row", NULL),
    "price_to_earnings_ratio": (35.884995, 27.832844, NULL),
    "price_to_book_value": (15.308018, 12.861773, NULL),
    "dividend_yield": (-0.968253, -3.524680, "no row"),
}

B_2025_EXPECTED = {"debt_to_equity": 0.007962, "cash_flow_to_debt": -10.255373, "return_on_investment": 0.012955}


def _facts(spark):
    where = {sym: (st, acct) for st, acct, sym in SYMBOLS}
    rows, seq = [], 0
    ts = dt.datetime(2025, 1, 1)

    def add(company, year, sym, value):
        nonlocal seq
        seq += 1
        st, acct = where[sym]
        rows.append((company, st, dt.date(year, 3, 31), acct, Decimal(str(value)), ts, seq))

    for sym, (a22, a23, b23) in INPUTS.items():
        for company, year, v in ((A, 2022, a22), (A, 2023, a23), (B, 2023, b23)):
            if v == "absent":
                continue
            if v is None:
                add(company, 2019, sym, 1)  # the account exists, but not in this year
            else:
                add(company, year, sym, v)
    for sym, v in B_2025.items():
        add(B, 2025, sym, v)
    schema = "company_id long, statement string, report_date date, parameter string, value decimal(28,6), updated_at timestamp, seq long"
    return spark.createDataFrame(rows, schema)


def _prices(spark):
    rows = [(A, dt.date(2022, 3, 31), 3758.75), (A, dt.date(2023, 3, 31), 3205.90), (A, dt.date(2022, 3, 30), 1.0)]
    return spark.createDataFrame(rows, "company_id long, trade_date date, value double")


@pytest.fixture(scope="module")
def ratios(spark):
    got = all_ratios(_facts(spark), _prices(spark)).collect()
    return {(r.company_id, r.fiscal_year, r.ratio): r for r in got}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_golden(ratios, name):
    for (company, year), want in zip(((A, 2022), (A, 2023), (B, 2023)), EXPECTED[name]):
        key = (company, year, name)
        if want == "no row":
            assert key not in ratios, key
        elif want is None:
            assert key in ratios and ratios[key].value is None, key
        else:
            assert key in ratios and ratios[key].value is not None, key
            assert abs(float(ratios[key].value) - want) <= 1.5e-6, (key, ratios[key].value, want)


def test_debt_case(ratios):
    for name, want in B_2025_EXPECTED.items():
        assert abs(float(ratios[(B, 2025, name)].value) - want) <= 1.5e-6


def test_percent_flags(ratios):
    assert ratios[(A, 2022, "dividend_yield")].percent_or_not is True
    assert ratios[(A, 2022, "price_to_book_value")].percent_or_not is False
    assert ratios[(A, 2022, "net_profit_margin")].percent_or_not is True


def test_ratio_names_present_equals_full_ratio_names(spark, small):
    from ledgerline.operators import ratios as ops
    from ledgerline.operators import search
    from ledgerline.plans import companies as company_plans
    from ledgerline.plans.market import prices
    from ledgerline.plans.statements import facts

    current = facts(spark, small)
    full = ops.all_ratios(current, prices(spark, small)).select("ratio").distinct()
    assert sorted(r.ratio for r in ops.ratio_names_present(current).collect()) == sorted(r.ratio for r in full.collect())
    some = ["current_ratio", "dividend_yield", "no_such_ratio"]
    expected = sorted(r.ratio for r in full.filter(F.col("ratio").isin(some)).collect())
    assert sorted(r.ratio for r in ops.ratio_names_present(current, some).collect()) == expected
    assert ops.ratio_names_present(current, []).count() == 0
    # The search job matches the search over every ratio name the full ratio table holds.
    brute = search.search_parameters(current, full.select(F.col("ratio").alias("name")), "income", 50)
    got = company_plans.search_parameters(spark, small)
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in brute.collect()]
