"""Test jobs with no reference SQL: estimates against exact results, models against brute force or holdout data."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from pathlib import Path
from statistics import fmean, median

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from deedmart.analytics.estimates import approx_price_quantiles, approx_properties_sold
from deedmart.feeds import INTERIORS, PROPERTIES, SALES
from deedmart.learning.forecast import sales_volume_forecast
from deedmart.learning.indexes import mix_adjusted_price_factors, repeat_sales_index
from deedmart.learning.price import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    PriceModel,
    price_model,
)
from deedmart.learning.sale_types import sales_type_model
from deedmart.learning.segments import dwelling_segments
from deedmart.quality.profiles import frequent_values
from deedmart.session import create_local_df, run_concurrently
from tests.comparing import assert_same_rows, collect_sorted_rows, select
from tests.extracts import make_sale, write_extract

FACTOR_ROWS_SQL = (
    "SELECT sale_year::VARCHAR, property_zip_code, property_class_type_dsc, sale_amt::DOUBLE "
    "FROM located_sales WHERE has_property AND sale_amt > 0"
)


@pytest.fixture(params=["medium", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def group_by_key(pairs) -> dict[object, list]:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def write_modified_extract(source_dir: str, output_dir: Path, get_overrides) -> str:
    """Copy an extract's full pull, updating each raw sale with the values returned by ``get_overrides``."""
    feeds = (SALES, PROPERTIES, INTERIORS)
    tables = {
        feed.table: pq.read_table(f"{source_dir}/{feed.table}.parquet").to_pylist()
        for feed in feeds
    }
    return write_extract(
        output_dir,
        **tables
        | {SALES.table: [row | get_overrides(row) for row in tables[SALES.table]]},
    )


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sales = select("SELECT sale_year, sale_amt FROM sales WHERE sale_amt > 0", data_dir)
    amounts_by_year = {
        **group_by_key(sales),
        None: sorted(amount for _, amount in sales),
    }
    estimates = group_by_key(
        (year, rest)
        for year, *rest in collect_sorted_rows(approx_price_quantiles(spark, data_dir))
    )
    assert estimates.keys() == amounts_by_year.keys()
    for year, values in amounts_by_year.items():
        percentiles, counts, quantiles = zip(*estimates[year], strict=True)
        assert (
            percentiles == (5, 25, 50, 75, 95, 99)
            and set(counts) == {len(values)}
            and list(quantiles) == sorted(quantiles)
        )
        for percentile, amount in zip(percentiles, quantiles, strict=True):
            lower_rank = bisect_left(values, amount)
            upper_rank = bisect_right(values, amount)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (percentile / 100 + 0.005) * len(values) + 1
                and upper_rank >= (percentile / 100 - 0.005) * len(values) - 1
            )


def test_approx_distinct_property_counts_are_within_five_percent(spark, data_dir):
    keys_by_period = group_by_key(
        (period, key)
        for year, key in select(
            "SELECT sale_year, property_key FROM sales WHERE property_key IS NOT NULL",
            data_dir,
        )
        for period in (("year", year), ("decade", year // 10 * 10), ("all", 0))
    )
    estimates = collect_sorted_rows(approx_properties_sold(spark, data_dir))
    assert [row[:3] for row in estimates] == sorted(
        (*period, len(keys)) for period, keys in keys_by_period.items()
    )
    for grain, period_start, _, estimate in estimates:
        assert estimate == pytest.approx(
            len(set(keys_by_period[grain, period_start])), rel=0.05, abs=2
        )


def test_frequent_values_includes_heavy_hitters_and_excludes_rare_values(
    spark, data_dir
):
    columns = (
        "property_key",
        "real_estate_property_code",
        "sales_type_code",
        "sale_amt",
    )
    rows = select(f"SELECT {', '.join(columns)} FROM sales_history", data_dir)
    counts = Counter(
        (c, str(v))
        for row in rows
        for c, v in zip(columns, row, strict=True)
        if v is not None
    )
    estimated_counts = {
        (column, value): count
        for column, value, count in frequent_values(spark, data_dir).collect()
    }
    assert {
        value for value, count in counts.items() if count >= 0.01 * len(rows)
    } <= estimated_counts.keys()
    for value, estimate in estimated_counts.items():
        assert counts[value] >= 0.005 * len(rows) >= abs(estimate - counts[value])


def test_repeat_sales_index_matches_least_squares_fit(spark, data_dir):
    pairs = select(
        "SELECT lag(sale_year) OVER history AS bought, sale_year, ln(sale_amt / lag(sale_amt) OVER history) "
        "FROM sales WHERE sale_amt > 0 AND property_key IS NOT NULL "
        "WINDOW history AS (PARTITION BY property_key ORDER BY sale_day, feed_pos) QUALIFY bought != sale_year",
        data_dir,
    )
    counts = Counter(year for pair in pairs for year in pair[:2])
    years = sorted(counts)
    design_matrix = [
        [(year == sale_year) - (year == purchase_year) for year in years[1:]]
        for purchase_year, sale_year, _ in pairs
    ]
    log_levels = [
        0,
        *np.linalg.lstsq(
            np.array(design_matrix), [log_return for *_, log_return in pairs]
        )[0],
    ]
    expected = [
        (year, 100 * math.exp(log_level), counts[year])
        for year, log_level in zip(years, log_levels, strict=True)
    ]
    assert_same_rows(collect_sorted_rows(repeat_sales_index(spark, data_dir)), expected)


def test_repeat_sales_index_excludes_years_disconnected_from_base_year(spark, tmp_path):
    history = [
        (1, 2000, 100),
        (1, 2004, 400),
        (2, 2002, 50),
        (2, 2004, 100),
        (3, 2001, 7),
        (3, 2003, 9),
        (4, 1990, 1),
    ]
    sales = [
        make_sale(
            feed_pos,
            feed_pos,
            property_key=key,
            sale_date=f"{year}-06-01",
            sale_amt=Decimal(amount),
        )
        for feed_pos, (key, year, amount) in enumerate([*history, (4, 1990, 2)])
    ]
    index_df = repeat_sales_index(spark, write_extract(tmp_path, sales_history=sales))
    assert_same_rows(
        collect_sorted_rows(index_df),
        [(2000, 100.0, 1), (2002, 200.0, 1), (2004, 400.0, 2)],
    )


def reference_backfit(sales: list[tuple], num_iterations: int) -> list[tuple]:
    effects = [defaultdict(float) for _ in range(3)]
    for factor in [0, 1, 2] * num_iterations:
        residuals_by_level = group_by_key(
            (
                row[factor],
                math.log(row[3])
                - sum(effects[other][row[other]] for other in {0, 1, 2} - {factor}),
            )
            for row in sales
        )
        effects[factor] = {
            level: fmean(residuals) for level, residuals in residuals_by_level.items()
        }
    return [
        (name, level, count, math.exp(effects[factor][level]))
        for factor, name in enumerate(["year", "zip", "class"])
        for level, count in Counter(row[factor] for row in sales).items()
    ]


def test_price_factors_match_row_level_backfitting(spark, data_dir):
    expected = reference_backfit(select(FACTOR_ROWS_SQL, data_dir), 10)
    assert_same_rows(
        collect_sorted_rows(mix_adjusted_price_factors(spark, data_dir)), expected
    )


def test_price_model_learns_rare_category_and_small_area_differences(spark):
    def compute_price(zip_code: str, area: int) -> float:
        return (2 if zip_code == "rare" else 1) * 100.0 * area

    cases = [
        (key, "rare" if key < 12 else "common", 1_100 + key % 1_800)
        for key in range(3_600)
    ]
    rows = [(*case, compute_price(*case[1:])) for case in cases]
    schema = "sales_history_key int, property_zip_code string, finished_area int, sale_amt double"
    sales_df = create_local_df(spark, rows, schema)
    sales_df = sales_df.withColumns(
        {
            name: lit(1)
            for name in (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES)
            if name not in sales_df.columns
        }
    )
    for row in PriceModel.fit(sales_df).predict(sales_df).collect():
        assert row.predicted_amt == pytest.approx(row.sale_amt, rel=0.03)


def test_price_model_halves_yearly_median_baseline_error_without_leakage(
    spark, small_dir, tmp_path
):
    sales = select(
        "SELECT sales_history_key, sale_year, sale_amt::DOUBLE FROM sales WHERE sale_amt > 0",
        small_dir,
    )
    training_amounts = group_by_key(
        (year, amount) for key, year, amount in sales if key is not None and key % 5
    )
    holdout = [row for row in sales if row[0] is not None and row[0] % 5 == 0]
    predictions = {
        key: estimate for key, _, estimate in price_model(spark, small_dir).collect()
    }

    assert sorted(predictions) == [key for key, *_ in holdout]
    error = median(
        abs(math.log(predictions[key] / amount)) for key, _, amount in holdout
    )
    assert error <= 0.5 * median(
        abs(math.log(median(training_amounts[year]) / amount))
        for _, year, amount in holdout
    )

    def inflate_holdout_price(row: dict) -> dict:
        return (
            {"sale_amt": row["sale_amt"] * 3}
            if row[SALES.key] in predictions and row["sale_amt"]
            else {}
        )

    rerun_rows = price_model(
        spark, write_modified_extract(small_dir, tmp_path, inflate_holdout_price)
    ).collect()
    assert {key: estimate for key, _, estimate in rerun_rows} == pytest.approx(
        predictions
    )


def test_sales_type_model_beats_majority_class_baseline_without_leakage(
    spark, small_dir, tmp_path
):
    labels_query = "SELECT s.sales_history_key, r.sales_type_code FROM sales s JOIN sales_history r USING (feed_pos)"
    codes = {
        key: code for key, code in select(labels_query, small_dir) if key is not None
    }
    training_counts = Counter(
        code for key, code in codes.items() if code is not None and key % 5
    )
    scored_rows = collect_sorted_rows(sales_type_model(spark, small_dir))

    assert [row[:2] for row in scored_rows] == [
        (key, code) for key, code in codes.items() if code is None or key % 5 == 0
    ]
    assert {prediction for *_, prediction in scored_rows} <= training_counts.keys()
    holdout = [
        (code, prediction) for _, code, prediction in scored_rows if code is not None
    ]
    majority_class = training_counts.most_common(1)[0][0]
    assert sum(code != prediction for code, prediction in holdout) <= 0.8 * sum(
        code != majority_class for code, _ in holdout
    )

    def mask_holdout_label(row: dict) -> dict:
        return (
            {"sales_type_code": "?", "sales_type_dsc": "?"}
            if (row[SALES.key] or 0) % 5 == 0
            else {}
        )

    rerun_rows = collect_sorted_rows(
        sales_type_model(
            spark, write_modified_extract(small_dir, tmp_path, mask_holdout_label)
        )
    )
    assert [row[2] for row in rerun_rows] == [row[2] for row in scored_rows]


def test_segments_form_compact_non_empty_clusters(spark, small_dir):
    expected_features = select(
        "SELECT real_estate_property_code, sum(greatest(finished_area_square_feet_qty, 0)) AS area, "
        "sum(greatest(bedroom_cnt, 0)), sum(list_sum([greatest(n, 0) FOR n IN [*COLUMNS('bathroom')]])) "
        "FROM interiors GROUP BY ALL HAVING area > 0",
        small_dir,
    )
    dwellings = collect_sorted_rows(dwelling_segments(spark, small_dir))
    assert [row[:4] for row in dwellings] == expected_features

    log_features = np.log1p([row[1:4] for row in dwellings])
    segments = np.array([row[4] for row in dwellings])
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments) == set(range(6))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(6)]
    )
    assert ((points - centroids[segments]) ** 2).sum() <= 0.35 * (points**2).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.95


@pytest.mark.parametrize("extract", ["small_dir", "medium_dir"])
def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, request, extract, tmp_path
):
    data_dir = request.getfixturevalue(extract)
    months_query = "SELECT property_zip_code, date_trunc('month', sale_day)::DATE FROM located_sales WHERE has_property"
    counts = Counter(select(months_query, data_dir))
    forecast = collect_sorted_rows(sales_volume_forecast(spark, data_dir))

    zip_codes = sorted({zip_code for zip_code, month in counts if month.year < 2024})
    forecast_keys = [
        (zip_code, date(2024, month, 1))
        for zip_code in zip_codes
        for month in range(1, 13)
    ]
    assert [row[:3] for row in forecast] == [
        (*key, counts[key]) for key in forecast_keys
    ]
    squared_error = sum(
        (actual - prediction) ** 2 for *_, actual, prediction in forecast
    )
    assert squared_error < sum(
        (counts[z, month] - counts[z, month.replace(year=2023)]) ** 2
        for z, month in forecast_keys
    )

    def shift_holdout_date(row: dict) -> dict:
        return (
            {"sale_date": "2030-01-01"}
            if (row["sale_date"] or "").startswith("2024-03")
            else {}
        )

    rerun_rows = collect_sorted_rows(
        sales_volume_forecast(
            spark, write_modified_extract(data_dir, tmp_path, shift_holdout_date)
        )
    )
    assert [row[3] for row in rerun_rows] == pytest.approx([row[3] for row in forecast])


def test_models_return_valid_predictions_on_edge_cases(spark, awkward_dir):
    jobs = (price_model, sales_type_model, dwelling_segments, sales_volume_forecast)
    prices, types, segments, forecast = run_concurrently(
        spark,
        [lambda job=job: collect_sorted_rows(job(spark, awkward_dir)) for job in jobs],
    )
    assert prices and all(0 < estimate < math.inf for *_, estimate in prices)
    assert types and all(prediction is not None for *_, prediction in types)
    assert segments and all(0 <= segment <= 5 for *_, segment in segments)
    assert forecast and all(0 <= prediction < math.inf for *_, prediction in forecast)


@pytest.mark.parametrize("keys", [[5], [5, 6]])
def test_price_model_handles_zero_or_one_training_row(spark, tmp_path, keys):
    data_dir = write_extract(
        tmp_path, sales_history=[make_sale(key, key) for key in keys]
    )
    ((key, _, estimate),) = price_model(spark, data_dir).collect()
    assert key == 5 and 0 < estimate < math.inf


@pytest.mark.parametrize("areas", [[500], [500, 500, 900]])
def test_handles_fewer_dwellings_than_segments(spark, tmp_path, areas):
    columns = (
        "feed_pos",
        "improvement_interior_key",
        "real_estate_property_code",
        "finished_area_square_feet_qty",
    )
    interiors = [
        dict(zip(columns, (key, key, str(key), area), strict=True))
        for key, area in enumerate(areas)
    ]
    segmented_rows = collect_sorted_rows(
        dwelling_segments(spark, write_extract(tmp_path, dwelling_interiors=interiors))
    )
    assert [row[-1] for row in segmented_rows] == [0, 0, 1][: len(areas)]


def test_empty_input_returns_no_estimates(spark, empty_dir):
    jobs = (
        *(
            approx_price_quantiles,
            approx_properties_sold,
            frequent_values,
            repeat_sales_index,
        ),
        *(
            mix_adjusted_price_factors,
            price_model,
            sales_type_model,
            dwelling_segments,
            sales_volume_forecast,
        ),
    )
    assert run_concurrently(
        spark, [lambda job=job: job(spark, empty_dir).collect() for job in jobs]
    ) == [[]] * len(jobs)
