"""Tests for histograms, quantiles, correlations, regressions and raking, checked against NumPy and pandas."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from almoner.operators import distributions, moments
from almoner.operators.frequencies import build_frequency_table
from almoner.queries.analysis import payout_regression, raked_population_weights
from tests import made_up
from tests.comparing import run_reference_query, collect_sorted
from tests.made_up import frame


def nearly(rows, rel):
    return [
        tuple(
            pytest.approx(value, rel=rel) if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    ]


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(3)
    return {
        None: rng.integers(-(2**31), 2**31, 101).tolist(),
        "constant": [7, 7, 7],
        "crowded": [*[70_000] * 300, *rng.integers(0, 300_000, 600).tolist()],
        "single": [4],
    }


@pytest.fixture(scope="module")
def samples(spark, groups):
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    return build_frequency_table(
        frame(spark, [*rows, ("void", None)], "g string, x int"), "g", "x"
    )


@pytest.mark.parametrize("few_values", [False, True])
def test_quantiles_match_numpy(samples, groups, few_values):
    probabilities = {"least": 0.0, "q1": 0.25, "p90": 0.9, "most": 1.0}
    actual = collect_sorted(
        distributions.exact_quantiles(samples, "x", ["g"], probabilities, few_values)
    )
    assert actual.pop() == ("void", None, None, None, None)
    for (name, *quantiles), values in zip(actual, groups.values(), strict=True):
        assert quantiles == pytest.approx(
            np.quantile(values, list(probabilities.values())), rel=1e-12
        ), name


def test_histograms_match_numpy(samples, groups):
    actual = collect_sorted(distributions.histogram(samples, "x", 8, ["g"]))
    expected = []
    for name, values in groups.items():
        counts, edges = np.histogram(values, 8)
        expected += [
            (name, i, edges[i], edges[i + 1], counts[i], len(values), np.mean(values))
            for i in range(8)
        ]
    assert actual == [pytest.approx(row) for row in expected]


def test_box_plot_whiskers_end_within_fences_but_never_inside_box(spark):
    series = {
        "far": [1, 2, 3, 4, 100],
        "on_fence": [1, 2, 3, 4, 7],
        "stretched": [0, 0, 0, 100],
    }
    df = frame(
        spark,
        [(name, x) for name, values in series.items() for x in values],
        "g string, x int",
    )
    assert collect_sorted(
        distributions.box_stats(build_frequency_table(df, "g", "x"), "x", ["g"])
    ) == [
        ("far", 5, 2, 3, 4, 1, 4, 1),
        ("on_fence", 5, 2, 3, 4, 1, 7, 0),
        ("stretched", 4, 0, 0, 25, 0, 25, 1),
    ]


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(4)
    base = rng.integers(0, 100, 200)
    pdf = pd.DataFrame(
        {
            "a": base + 2 * 10**9,
            "b": rng.integers(0, 50, 200) - base,
            "flat": 1500,
            "void": None,
        },
        dtype="Int64",
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    df = frame(
        spark,
        pdf.astype(object).where(pdf.notna(), None).to_dict("records"),
        "a int, b int, flat int, void int",
    )

    actual = collect_sorted(moments.correlation_matrix(df.repartition(7), list(pdf)))

    assert len(actual) == 6
    for left_col, right_col, pair_count, correlation in actual:
        pair_pdf = pdf[[left_col, right_col]].dropna().astype(float)
        assert pair_count == len(pair_pdf)
        assert correlation == (
            pytest.approx(pair_pdf.corr().iloc[0, 1])
            if (left_col, right_col) == ("b", "a")
            else None
        )


def test_least_squares_returns_null_when_solution_is_not_unique(spark):
    points = [(1.0, 5.0), (2.0, 3.0), (4.0, 4.0), (7.0, 9.0), (8.0, 1.0)]
    rows = [("exact", u, v, 10 + 2 * u - 3 * v) for u, v in points] + [
        ("exact", None, 1.0, 1.0)
    ]
    rows += [("flat predictor", u, 0.1, v) for u, v in points]
    rows += [("flat target", u, v, 0.1) for u, v in points]
    rows += [("in line", u, 0.3 * u + 0.7, v) for u, v in points]
    rows += [("too few", u, v, u * v) for u, v in points[:2]]
    df = frame(spark, rows, "g string, u double, v double, y double").repartition(3)
    assert collect_sorted(moments.fit_least_squares(df, ["g"], "y", ["u", "v"])) == [
        pytest.approx(("exact", 5, 10, 2, -3, 1)),
        ("flat predictor", 5, None, None, None, None),
        pytest.approx(("flat target", 5, 0.1, 0, 0, None)),
        ("in line", 5, None, None, None, None),
        ("too few", 2, None, None, None, None),
    ]


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_payout_regression_matches_numpy(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    register_pdf = run_reference_query(data_dir, "folded_register").to_pandas()
    expected = []
    for division, group_pdf in register_pdf[register_pdf.is_active].groupby("division"):
        days = [(day - date(2024, 7, 1)).days for day in group_pdf.application_date]
        unlinked = group_pdf.aadhaar_bank_linked_npci == "no"
        design_matrix = np.column_stack(
            [
                np.ones(len(group_pdf)),
                days,
                unlinked,
                group_pdf.age_at_application,
                group_pdf.annual_family_income_rs / 1e5,
            ]
        )
        coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, group_pdf.amount)
        expected.append(
            (
                division,
                len(group_pdf),
                *coefficients,
                1 - rss / group_pdf.amount.var(ddof=0) / len(group_pdf),
            )
        )
    assert collect_sorted(payout_regression(spark, data_dir)) == nearly(
        expected, rel=1e-8
    )


def reference_raking_weights(data_dir):
    districts_pdf = (
        run_reference_query(data_dir, "load_districts")
        .to_pandas()
        .assign(district=lambda d: d.district.str.lower())
    )
    districts_pdf = districts_pdf.merge(
        run_reference_query(data_dir, "district_populations").to_pandas()
    )
    pdf = (
        run_reference_query(data_dir, "folded_register")
        .to_pandas()
        .merge(districts_pdf, on="district")
    )
    pdf = pdf[
        pdf.area_type.isin(["urban", "rural"]) & (pdf.approx_urban_pct <= 100)
    ].assign(weight=1.0)
    targets_pdf = pdf.drop_duplicates("district")
    urban_total = (targets_pdf.population * targets_pdf.approx_urban_pct / 100).sum()
    margins = [
        (pdf.area_type == "urban", urban_total),
        (pdf.area_type == "rural", targets_pdf.population.sum() - urban_total),
    ]
    margins += [
        (pdf.district == name, population)
        for name, population in zip(
            targets_pdf.district, targets_pdf.population, strict=True
        )
    ]
    for mask, target in margins * 25:
        if total := pdf.weight[mask].sum():
            pdf.loc[mask, "weight"] *= target / total
    return sorted(
        pdf[["record_id", "district", "area_type", "weight"]].itertuples(
            index=False, name=None
        )
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_cell_level_raking_matches_record_level_raking(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = nearly(reference_raking_weights(data_dir), rel=1e-10)
    assert collect_sorted(raked_population_weights(spark, data_dir)) == expected


def test_raking_does_not_rescale_zero_weights(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path,
        raw_districts=[
            made_up.district(name, approx_urban_pct="0")
            for name in ("Northam", "Southam")
        ],
        beneficiary_register=[
            made_up.record(1, area_type="Urban"),
            made_up.record(2, district="Southam"),
        ],
    )
    assert collect_sorted(
        raked_population_weights(spark, data_dir), "record_id", "weight"
    ) == [(1, 0.0), (2, 5000.0)]
