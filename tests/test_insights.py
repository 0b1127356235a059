"""Test estimates against exact results and models against held-out data.

Rows built in these tests are synthetic.
"""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, when

from tests.support.building import OTHER_STORE, STORE, STORES, make_model, rows
from tests.support.comparing import bag, index_by_key, run_sql
from tillbook import open_model
from tillbook.defaults import FORECAST_HISTORY, RISK_SCORED_FROM, TODAY
from tillbook.insights import anomalies, assortment, baskets, estimates, matching
from tillbook.insights.cancellations import cancellation_risk
from tillbook.insights.forecast import forecast_revenue
from tillbook.insights.segments import segment_customers
from tillbook.plain_sql import shared_views
from tillbook.schema import PRODUCTS, SALES


@pytest.fixture(scope="module")
def model(spark, mixed_folder):
    return open_model(spark, mixed_folder)


def query_exact_values(statement: str, folder: str) -> dict:
    """Run a SQL statement and return its last column, keyed by a tuple of the other columns."""
    return {
        row[:-1]: row[-1]
        for row in zip(
            *run_sql(f"{shared_views()} {statement}", folder).to_pydict().values()
        )
    }


def assert_quantiles(row, values: list, percentiles: tuple[int, ...]) -> None:
    values, count = sorted(values), len(values)
    assert row.sale_count == count
    for percentile in percentiles:
        low = math.floor((percentile - 0.5) * count / 100)
        high = math.ceil((percentile + 0.5) * count / 100)
        assert row[f"p{percentile}"] in values[max(low - 1, 0) : high]


def test_distinct_customer_estimates_are_within_tolerance(model, mixed_folder):
    expected = query_exact_values(
        """SELECT tenant_id, month, list(party_id)
        FROM (SELECT *, unnest([strftime(sale_date, '%Y-%m'), 'all']) AS month FROM sales)
        WHERE in_kpis AND sale_date IS NOT NULL AND party_id IS NOT NULL GROUP BY ALL""",
        mixed_folder,
    )

    actual = estimates.distinct_customers(model).collect()

    assert len(actual) == len(expected)
    for row in actual:
        customer_ids = expected[row.tenant_id, row.month]
        assert row.sale_count == len(customer_ids)
        assert row.customers == pytest.approx(len(set(customer_ids)), rel=0.02)


def test_sketches_stay_within_error_bounds_for_large_store(spark):
    sales_df = spark.range(200_000).selectExpr(
        f"'{STORE}' AS tenant_id",
        "string(id) AS total",
        "string(id % 90000) AS party_id",
        "timestamp_ntz'2026-01-01' + make_ym_interval(0, int(id % 7)) AS sale_ts",
    )
    large_model = make_model(spark).with_tables({SALES: sales_df})

    customers = index_by_key(
        estimates.distinct_customers(large_model), "month", "customers"
    )

    assert customers["all"] == pytest.approx(90_000, rel=0.03)
    assert_quantiles(
        estimates.ticket_quantiles(large_model).first(), range(200_000), (50, 90, 99)
    )


def test_quantiles_are_within_rank_tolerance(model, mixed_folder):
    totals = query_exact_values(
        """SELECT tenant_id, list(total::DOUBLE)
        FROM sales WHERE in_kpis AND total NOTNULL GROUP BY 1""",
        mixed_folder,
    )
    lags = query_exact_values(
        r"""SELECT created_at::DATE,
            list(date_diff('second', sale_ts::DATE + left(sale_time, 8)::TIME, created_at))
        FROM sale_headers
        WHERE sale_ts NOTNULL AND sale_time SIMILAR TO '([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?'
        GROUP BY 1""",
        mixed_folder,
    )

    for row in estimates.ticket_quantiles(model).collect():
        assert_quantiles(row, totals.pop((row.tenant_id,)), (50, 90, 99))
    for row in estimates.sync_lag(model).collect():
        lag_seconds = lags.pop((row.arrival_date,))
        assert row.late_count == sum(lag > 86_400 for lag in lag_seconds)
        assert_quantiles(row, lag_seconds, (50, 95, 99))
    assert not totals and not lags


@pytest.mark.parametrize(
    "long_basket", [2, 100], ids=["some set aside", "none set aside"]
)
def test_frequent_itemsets_match_brute_force_counts(spark, monkeypatch, long_basket):
    monkeypatch.setattr(baskets, "LONG_BASKET", long_basket)
    rng = random.Random(11)
    contents = [
        rng.choices("abcdefgh", range(8, 0, -1), k=rng.randint(1, 8))
        for _ in range(120)
    ]
    contents.append([*"abcdefgh", *map(str, range(20))])
    lines = [
        (str(sale), product)
        for sale, basket in enumerate(contents)
        for product in [*basket, None]
    ]
    model = make_model(
        spark,
        sale_headers=[{"id": str(sale)} for sale in range(len(contents) + 5)],
        sale_items=rows(
            "id sale_id product_id", *((str(n), *line) for n, line in enumerate(lines))
        ),
    )

    actual = {
        tuple(row.product_ids): row.basket_count
        for row in baskets.frequent_sets(model).collect()
    }

    subsets = (
        combinations(sorted(set(basket)), size)
        for basket in contents
        for size in (2, 3, 4)
    )
    counts = Counter(subset for group in subsets for subset in group)
    assert actual == {subset: count for subset, count in counts.items() if count >= 5}
    assert max(map(len, actual)) == 4


def test_forecast_beats_seasonal_naive_baseline_without_leakage(model, mixed_folder):
    revenue = query_exact_values(
        "SELECT tenant_id, sale_date, sum(total)::DOUBLE FROM sales WHERE in_kpis GROUP BY ALL",
        mixed_folder,
    )
    history_only = model.with_tables(
        {SALES: model[SALES].where(FORECAST_HISTORY.holds("sale_ts"))}
    )

    def predict_naive(row) -> float:
        weeks_ahead = math.ceil((row.sale_date - FORECAST_HISTORY.end).days / 7)
        return (
            revenue.get((row.tenant_id, row.sale_date - timedelta(weeks=weeks_ahead)))
            or 0
        )

    forecasts = forecast_revenue(model, FORECAST_HISTORY).collect()

    assert set(Counter(row.tenant_id for row in forecasts).values()) == {14}
    assert all(
        row.actual == (revenue.get(row[:2]) or 0) and row.forecast >= 0
        for row in forecasts
    )
    naive_error = sum(abs(predict_naive(row) - row.actual) for row in forecasts)
    assert sum(abs(row.forecast - row.actual) for row in forecasts) < 0.85 * naive_error
    history_forecast_df = forecast_revenue(history_only, FORECAST_HISTORY).drop(
        "actual"
    )
    assert bag(history_forecast_df) == Counter(row[:3] for row in forecasts)


def with_updated_product(model, product, **values):
    is_target = (col("tenant_id") == product.tenant_id) & (
        col("id") == product.product_id
    )
    updates = {
        name: when(is_target, value).otherwise(col(name))
        for name, value in values.items()
    }
    return model.with_tables({PRODUCTS: model[PRODUCTS].withColumns(updates)})


def test_cost_estimates_beat_flat_margin_baseline_without_leakage(model):
    products = assortment.estimate_costs(model).collect()

    labeled = [row for row in products if row.known_cost]
    price, cost, estimate = np.array([row[2:] for row in labeled], float).T
    baseline = price * np.median(cost / price)
    assert all(0 < row.estimated_cost < math.inf for row in products)
    assert np.median(abs(estimate / cost - 1)) < 0.5 * np.median(
        abs(baseline / cost - 1)
    )

    target = labeled[0]
    rerun_df = assortment.estimate_costs(
        with_updated_product(model, target, cost="99999")
    )
    assert (*target[:2], target.estimated_cost) in bag(
        rerun_df.drop("price", "known_cost")
    )


def test_missing_costs_do_not_inflate_corrected_margin(spark):
    costs = ["", "0", *["6"] * 20]
    model = make_model(
        spark,
        products=rows(
            "id cost", *((str(key), cost) for key, cost in enumerate(costs)), price="10"
        ),
        sale_headers=[{"id": "A", "sale_ts": datetime(2026, 1, 1), "total": "30"}],
        sale_items=rows("id product_id", *zip("abc", "012"), sale_id="A", quantity="1"),
    )

    margins_df = assortment.corrected_margins(
        model, assortment.estimate_costs(model), FORECAST_HISTORY
    )

    metrics = index_by_key(margins_df, *margins_df.columns)
    assert metrics[STORE] == pytest.approx((30, 6, 80, 18, 40), rel=1e-3)
    assert metrics[OTHER_STORE] == (0,) * 5


def test_groups_are_predicted_without_label_leakage(model):
    products = assortment.suggest_groups(model).collect()

    labeled = [row for row in products if row.known_group]
    assert {row.predicted_group for row in products} <= {
        row.known_group for row in labeled
    }
    assert np.mean([row.predicted_group == row.known_group for row in labeled]) > 0.85

    target = next(row for row in labeled if row.predicted_group != row.known_group)
    rerun_df = assortment.suggest_groups(
        with_updated_product(model, target, group_id="none")
    )
    assert (*target[:2], None, target.predicted_group) in bag(rerun_df)


def test_sole_labeled_product_gets_no_prediction(spark):
    model = make_model(
        spark,
        products=rows(
            "id name group_id", ("1", "Tea", "g"), ("2", "?!", None), ("3", "", "g")
        ),
        product_groups=rows("id name", ("g", "Drinks")),
    )

    predictions = index_by_key(
        assortment.suggest_groups(model), "product_id", "predicted_group"
    )

    assert predictions == {"1": None, "2": "Drinks"}


def test_risk_ranks_held_out_cancellations_high_without_leakage(spark, sample_data):
    model = open_model(spark, str(sample_data / "sf0.1"))
    masked_label = when(col("sale_ts").cast("date") < RISK_SCORED_FROM, col("deleted"))
    masked_model = model.with_tables(
        {SALES: model[SALES].withColumn("deleted", masked_label).repartition(5)}
    )

    scored_df = cancellation_risk(model, RISK_SCORED_FROM)

    sales = scored_df.toArrow().to_pandas()
    positives = sales.cancelled.sum()
    negatives = (~sales.cancelled).sum()
    roc_auc = (
        sales.risk.rank()[sales.cancelled].mean() - (positives + 1) / 2
    ) / negatives
    assert roc_auc > 0.72 and sales.risk.between(0, 1).all()
    assert bag(
        cancellation_risk(masked_model, RISK_SCORED_FROM).drop("cancelled")
    ) == bag(scored_df.drop("cancelled"))


def test_models_handle_cold_start_store(spark):
    sales = rows(
        "id party_id total",
        ("1", "a", None),
        ("2", "b", None),
        sale_ts=datetime(2026, 2, 28),
    )
    model = make_model(spark, sale_headers=sales, products=rows("id price", ("1", "2")))

    assert {
        row.risk for row in cancellation_risk(model, RISK_SCORED_FROM).collect()
    } == {0.5}
    assert {row.segment for row in segment_customers(model, TODAY).collect()} == {0}
    assert segment_customers(model, date(2020, 1, 1)).isEmpty()
    assert {
        row.forecast for row in forecast_revenue(model, FORECAST_HISTORY).collect()
    } == {0}
    assert assortment.estimate_costs(model).first().estimated_cost > 0


def test_segments_are_compact_and_independent_of_row_order(model):
    shuffled_model = model.with_tables({SALES: model[SALES].repartition(5)})

    segments_df = segment_customers(model, TODAY)

    matrix = np.array([row[2:] for row in segments_df.collect()], float)
    log_features = np.log1p(matrix[:, :3].clip(min=0))
    labels = matrix[:, 3].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() > 0.97
    assert ((points - centroids[labels]) ** 2).sum() < 0.35 * (points**2).sum()
    assert centroids[:, 2].argmax() == 0
    assert bag(segment_customers(shuffled_model, TODAY)) == bag(segments_df)


def test_flags_exactly_the_injected_anomalies(spark):
    rng = random.Random(13)
    start = datetime(2026, 1, 5)
    no_sales_day = 30
    spike_day = 38
    cancellation_day = 46
    credit_day = 52
    late_spike_day = 79
    outlier_day = 3700
    sales = [("stray", start + timedelta(outlier_day), "9", "N")]
    payments = []
    for day in (day for day in range(84) if day % 7 != 6 and day != no_sales_day):
        for index in range(
            160 if day in (spike_day, late_spike_day) else rng.randint(38, 42)
        ):
            key = f"{day}-{index}"
            is_cancelled = index < (15 if day == cancellation_day else day % 3)
            method = (
                "credit"
                if index < (25 if day == credit_day else 2)
                else ["cash", "card"][index % 2]
            )
            sales.append(
                (
                    key,
                    start + timedelta(day),
                    str(rng.randint(5, 60)),
                    "NS"[is_cancelled],
                )
            )
            payments.append((key, key, method))
    model = make_model(
        spark,
        sale_headers=rows("id sale_ts total deleted", *sales),
        sale_payments=rows("id sale_id method_id", *payments),
    )

    flagged_df = anomalies.unusual_days(model)

    assert {
        ((row.sale_date - start.date()).days, row.signal, row.detail)
        for row in flagged_df.collect()
    } == {
        (no_sales_day, "revenue", "silent"),
        (spike_day, "revenue", "high"),
        (late_spike_day, "revenue", "high"),
        (outlier_day, "stray_date", "late"),
        (cancellation_day, "cancellations", "high"),
        (credit_day, "payment_mix", "CREDIT"),
    }


def test_anomaly_scores_are_robust_to_edge_case_rows(model):
    scores = anomalies.unusual_days(
        model, FORECAST_HISTORY, threshold=-math.inf
    ).collect()

    assert all(math.isfinite(row.score) for row in scores)
    assert (
        0 < np.mean([row.score >= anomalies.ANOMALY_THRESHOLD for row in scores]) < 0.01
    )


def test_products_match_within_owner_unless_different_or_ambiguous(spark):
    other_owner_store = {"store_id": 9, "tenant_id": "tenant_9", "active": True}
    cases = [
        (STORE, "Refrigerante Limão 1,5L", "REFRIGERANTE LIMAO 1,5 L", 2),
        (
            OTHER_STORE,
            "REFRIGERANTE  LIMAO".ljust(60) + "1.5 l",
            "REFRIGERANTE LIMAO 1,5 L",
            2,
        ),
        (OTHER_STORE, "REFR. LIMÃO 1,5L", "REFRIGERANTE LIMAO 1,5 L", 2),
        (OTHER_STORE, "REFR. LIMÃO 2L", "REFR. LIMAO 2 L", 1),
        (OTHER_STORE, "REFR. LIMA 1,5L", "REFR. LIMA 1,5 L", 1),
        (STORE, "DESODORANTE", "DESODORANTE", 2),
        (
            OTHER_STORE,
            "Desodorante " + "OFERTA DA SEMANA! " * 3 + "OFE",
            "DESODORANTE",
            2,
        ),
        (STORE, "DESODORIZADOR", "DESODORIZADOR", 1),
        (OTHER_STORE, "DESOD.", "DESOD.", 1),
        ("tenant_9", "REFR. LIMÃO 1,5L", "REFR. LIMAO 1,5 L", 1),
    ]
    product_rows = [(str(index), *case[:2]) for index, case in enumerate(cases)]
    model = make_model(
        spark,
        stores=[*STORES, other_owner_store],
        user_stores=rows("user_id store_id", (1, 1), (1, 2), (2, 9)),
        products=rows("id tenant_id name", *product_rows, ("nameless", STORE, " - ")),
        sale_headers=rows(
            "tenant_id", (STORE,), (OTHER_STORE,), id="A", sale_ts=datetime(2026, 1, 1)
        ),
        sale_items=rows(
            "id product_id tenant_id",
            *((key, key, store) for key, store, _ in product_rows),
            sale_id="A",
            total="2",
        ),
    )

    matches_df = matching.match_products(model)

    expected = {str(index): case[2:] for index, case in enumerate(cases)}
    nameless = {"nameless": (None, 1)}
    assert (
        index_by_key(matches_df, "product_id", "common_name", "store_count")
        == expected | nameless
    )
    top_product_df = matching.owner_ranking(
        model, matches_df, FORECAST_HISTORY, limit=1
    )
    assert index_by_key(top_product_df, "label", "total", "selling_stores") == {
        "REFRIGERANTE LIMAO 1,5 L": (6, 2)
    }


def test_matches_spelling_variants_but_not_other_sizes_flavours_or_products(spark):
    slogan = "OFERTA DA SEMANA! " * 2
    clusters = [
        [
            "Refrigerante Limão 2L",
            "REFRIG LIMAO 2L",
            "Refrigerante de limão 2 Lt",
            "LIMAO REF 2l",
        ],
        ["Refrigerante Limão 1L"],
        ["Refrigerante Lima 2L"],
        ["Refrigerante Laranja 2L", "R. LARANJA 2 litros"],
        ["Queijo Muçarela", "Mussarela queijo", "QUEIJO MUZZARELLA"],
        [f"Arroz {slogan}1kg", "Arroz 1000 gr"],
        [f"Arroz {slogan}5kg"],
        ["Sal 1kg"],
        ["Salsicha 1kg"],
        ["Maçã"],
        ["Massa"],
        ["Pescada 1kg", "PESKADA 1 KG"],
        ["PESADA 1 KG"],
        ["Carne picada"],
        ["Carne pisada"],
        ["Açúcar", "ACUCAR", "Assucar"],
        ["Roça"],
        ["Rosa"],
    ]
    # With lookups, a shared group supports an abbreviation match; different groups count against it.
    grouped = [
        ("DETERG", "1"),
        ("Detergente", "1"),
        ("Cha verde", "2"),
        ("Charuto verde", "3"),
    ]
    products = [(name, None) for names in clusters for name in names] + grouped
    model = make_model(
        spark,
        products=rows(
            "id name group_id", *((name, name, group) for name, group in products)
        ),
        product_groups=rows(
            "id name", ("1", "Limpeza"), ("2", "Bebidas"), ("3", "Tabaco")
        ),
    )

    actual_df = (
        matching.match_products(model).groupBy("common_name").agg(collect_list("name"))
    )

    expected = [*clusters, ["DETERG", "Detergente"], ["Cha verde"], ["Charuto verde"]]
    assert sorted(sorted(names) for _, names in actual_df.collect()) == sorted(
        map(sorted, expected)
    )


def test_owner_ranking_totals_include_all_items(spark):
    lines = [
        ("1", "tea", "1"),
        ("2", "nameless", "2"),
        ("3", "unknown", "4"),
        ("4", None, "8"),
    ]
    model = make_model(
        spark,
        products=rows("id name", ("tea", "Tea"), ("nameless", None)),
        sale_headers=[{"id": "A", "sale_ts": datetime(2026, 1, 1)}],
        sale_items=rows("id product_id total", *lines, sale_id="A"),
    )

    ranking_df = matching.owner_ranking(
        model, matching.match_products(model), FORECAST_HISTORY, None
    )

    assert index_by_key(ranking_df, "label", "total") == {"TEA": 1, "N/D": 14}
