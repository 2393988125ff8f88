"""Tests that models outperform simple baselines on held-out data without temporal leakage."""

from __future__ import annotations

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit, when

from tests.awkward import generate_edge_case_tables
from tests.building import at, make_df, write_tables
from tests.comparing import (
    as_pandas,
    assert_matches_sql,
    assert_same_rows,
    run_reference_sql,
)
from tilltrace import Inputs, Tables
from tilltrace.functions.days import day_start
from tilltrace.models import (
    amounts,
    forecast,
    linkage,
    propensity,
    suspicious,
    visitor_choice,
)
from tilltrace.models.logistic import fit_logistic
from tilltrace.queries import REVIEW_CUTOFF, TRAINING_CUTOFF, estimates
from tilltrace.queries.catalog import prepend_required_ctes

MATCH_CASES_SQL = """
    SELECT site, phone, order_day, candidates, min(client_id) AS true_cid
    FROM (SELECT DISTINCT site, phone, order_day FROM eligible_orders)
    JOIN (SELECT site, phone, count(DISTINCT cid) AS candidates FROM valid_touches GROUP BY ALL)
        USING (site, phone)
    JOIN (SELECT DISTINCT site, phone, client_id, event_date AS order_day FROM form_hits)
        USING (site, phone, order_day)
    SEMI JOIN (SELECT site, phone, cid AS client_id FROM valid_touches)
        USING (site, phone, client_id)
    WHERE candidates > 1 AND order_day >= DATE '2024-01-15'
    GROUP BY ALL HAVING count(*) = 1"""

LEADS_SQL = """
    SELECT DISTINCT site, phone, EXISTS (
        FROM eligible_orders o WHERE (o.site, o.phone) = (t.site, t.phone)
        AND order_day BETWEEN DATE '2024-01-15' AND DATE '2024-01-28') AS ordered
    FROM valid_touches t SEMI JOIN sites USING (site)
    ANTI JOIN (FROM eligible_orders WHERE order_day BETWEEN DATE '2024-01-01' AND DATE '2024-01-14')
        USING (site, phone)
    WHERE t.date::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-01-14'"""

REVIEWED_IDS_SQL = """
    SELECT cid, records, verdict, coalesce(held_out, false) AS held_out
    FROM (SELECT cid, count(*) AS records
          FROM (SELECT cid FROM raw_touches UNION ALL SELECT client_id FROM web_events
                UNION ALL SELECT client_id FROM server_hits)
          WHERE cid NOT IN ('', '0', 'cidTest') GROUP BY cid)
    LEFT JOIN (SELECT cid, last(verdict ORDER BY reviewed_at, review_id) AS verdict,
                      timezone('UTC', min(reviewed_at)) >= DATE '2024-02-20' AS held_out
               FROM visitor_reviews WHERE verdict IS NOT NULL GROUP BY cid) USING (cid)"""

RELATED_KEYS_SQL = """
    SELECT * REPLACE (coalesce(held_out, false) AS held_out) FROM (
        SELECT o.site AS order_site, a AS order_phone, t.site AS touch_site, b AS touch_phone,
               CASE WHEN a = b THEN 'equal'
                    WHEN suffix(a, b) OR suffix(b, a) THEN 'suffix'
                    WHEN length(a) < 10 OR length(b) < 10 THEN NULL
                    WHEN hamming(a, b) = 1 THEN 'digit'
                    WHEN damerau_levenshtein(a, b) = 1 THEN 'swap' END AS relation
        FROM (SELECT DISTINCT site, phone AS a FROM all_orders WHERE site IS NOT NULL) o,
             (SELECT DISTINCT site, phone AS b FROM valid_touches) t
        WHERE least(length(a), length(b)) >= 6 AND (o.site <> t.site OR a <> b)
    ) LEFT JOIN (
        SELECT split_part(split_part(order_site, ' ', 1), '_', 1) AS order_site,
               right(regexp_replace(order_phone, '[^0-9]', '', 'g'), 10) AS order_phone,
               split_part(split_part(touch_site, ' ', 1), '_', 1) AS touch_site,
               right(regexp_replace(touch_phone, '[^0-9]', '', 'g'), 10) AS touch_phone,
               last(same_person ORDER BY reviewed_at, review_id) AS same_person,
               timezone('UTC', min(reviewed_at)) >= DATE '2024-02-20' AS held_out
        FROM match_reviews WHERE match_reviews.same_person IS NOT NULL GROUP BY 1, 2, 3, 4
    ) USING (order_site, order_phone, touch_site, touch_phone)
    WHERE relation IS NOT NULL"""

AMOUNTS_TO_PREDICT_SQL = """
    SELECT date, doc, site, phone, amount,
           CASE WHEN amount IS NULL OR isnan(amount) THEN 'missing'
                WHEN finite_amount > 0 AND order_day >= DATE '2024-01-15' THEN 'held_out'
           END AS kind
    FROM eligible_orders WHERE kind IS NOT NULL"""

FORECAST_DAYS_SQL = """
    SELECT site, order_day, count(date) AS orders
    FROM (SELECT site, DATE '2024-01-15' + unnest(range(14))::INT AS order_day FROM sites)
    LEFT JOIN eligible_orders USING (site, order_day) GROUP BY ALL"""

CUSTOMERS_SQL = """
    SELECT site, phone, (max(max(order_day)) OVER () - max(order_day))::INT AS recency_days,
           count(*) AS orders, sum(greatest(finite_amount, 0)) AS revenue
    FROM eligible_orders GROUP BY site, phone"""


@pytest.fixture(scope="module")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.1")


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize(
    ("query", "rows", "learned", "condition"),
    [
        (
            estimates.learned_visitor_choice,
            MATCH_CASES_SQL,
            "chosen_cid",
            "chosen_cid IS NOT NULL",
        ),
        (
            estimates.order_propensity,
            LEADS_SQL,
            "probability",
            "probability BETWEEN 0 AND 1",
        ),
        (
            estimates.missing_amount_estimate,
            AMOUNTS_TO_PREDICT_SQL,
            "estimate",
            "ln(estimate) < 710",
        ),
        (
            estimates.order_volume_forecast,
            FORECAST_DAYS_SQL,
            "forecast",
            "forecast BETWEEN 0 AND 1e9",
        ),
        (
            estimates.customer_segments,
            CUSTOMERS_SQL,
            "segment",
            "segment BETWEEN 0 AND 4",
        ),
    ],
    ids=["choice", "propensity", "amount", "forecast", "segments"],
)
def test_edge_case_rows_get_valid_predictions(
    cluster_like, awkward, query, rows, learned, condition
):
    result = (
        query(cluster_like, awkward).withColumn("usable", expr(condition)).toArrow()
    )
    assert set(result["usable"].to_pylist()) == {True}
    assert_matches_sql(
        result.drop_columns([learned, "usable"]), prepend_required_ctes(rows), awkward
    )


def test_visitor_choice_model_outperforms_fixed_ranking(spark, sample):
    result = estimates.learned_visitor_choice(spark, sample)
    assert_matches_sql(
        result.drop("chosen_cid"), prepend_required_ctes(MATCH_CASES_SQL), sample
    )
    candidate_ids = run_reference_sql(
        sample,
        """SELECT site, phone, first(cid ORDER BY standing) AS ranked, list(DISTINCT cid) AS ids
           FROM valid_touches GROUP BY ALL""",
    )
    cases = as_pandas(result).merge(candidate_ids)
    assert all(case.chosen_cid in case.ids for case in cases.itertuples())
    model_accuracy, baseline_accuracy = (
        cases[["chosen_cid", "ranked"]].eq(cases["true_cid"], axis=0).mean()
    )
    assert model_accuracy > baseline_accuracy + 0.05


def test_all_candidate_ids_are_scored_even_for_placeholder_phone(cluster_like, awkward):
    inputs = Inputs.from_folder(cluster_like, awkward)
    tables = inputs.orders, inputs.registered_touches, inputs.forms
    scored = as_pandas(visitor_choice.score_candidates(*tables, TRAINING_CUTOFF))
    id_counts = scored.groupby(["site", "phone", "order_day"])["cid"].transform(
        "nunique"
    )
    assert (
        id_counts.equals(scored["candidates"])
        and id_counts.max() > 50
        and scored["score"].notna().all()
    )


def test_propensity_ranks_buyers_above_non_buyers(spark, sample):
    leads = as_pandas(estimates.order_propensity(spark, sample))
    assert area_under_curve(leads["ordered"], leads["probability"]) > 0.65
    assert leads["probability"].mean() == pytest.approx(
        leads["ordered"].mean(), abs=0.05
    )


def test_amount_estimates_outperform_site_median(spark, sample):
    medians = run_reference_sql(
        sample,
        """SELECT site, median(amount) AS median FROM eligible_orders
           WHERE finite_amount > 0 AND order_day < DATE '2024-01-15' GROUP BY site""",
    )
    orders = as_pandas(estimates.missing_amount_estimate(spark, sample))
    held_out = orders[orders["kind"] == "held_out"].merge(medians)
    ratios = held_out[["estimate", "median"]].div(held_out["amount"], axis=0)
    model_error, baseline_error = np.log(ratios).abs().mean()
    assert model_error < 0.9 * baseline_error


def test_forecast_outperforms_trailing_mean(spark, sample):
    means = run_reference_sql(
        sample,
        """SELECT site, count(*) / 28 AS mean FROM eligible_orders
           WHERE DATE '2024-01-15' - order_day BETWEEN 1 AND 28 GROUP BY site""",
    )
    forecasts = as_pandas(estimates.order_volume_forecast(spark, sample)).merge(means)
    model_error, baseline_error = (
        (forecasts[column] - forecasts["orders"]).abs().sum()
        for column in ("forecast", "mean")
    )
    assert model_error < 0.75 * baseline_error


def test_forecast_captures_weekly_seasonality_and_trend_despite_outliers():
    seasonality = np.array([1.2, 1.1, 1.1, 1.1, 1.0, 0.8, 0.7])
    series = np.concatenate([(100 + 5 * week) * seasonality for week in range(12)])
    history = series[:70].copy()
    history[[30, 61]] = 900, 0
    assert forecast.forecast_totals(history, 14) == pytest.approx(series[70:])


def test_forecast_trains_on_orders_of_any_age(spark, tmp_path):
    days = [at("2021-03-01") + timedelta(days=day) for day in range(14)]
    orders = [(day, "d", "9000000001", "a.example", 1.0, day) for day in days] * 3
    result = estimates.order_volume_forecast(
        spark, write_tables(tmp_path, offline_orders=orders)
    )
    mean_by_site = as_pandas(result).groupby("site")["forecast"].mean().to_dict()
    assert mean_by_site == pytest.approx({"a.example": 3, "b.example": 0})


def test_segments_converge_with_low_within_cluster_variance(spark, sample):
    customers = as_pandas(estimates.customer_segments(spark, sample))
    features = np.log1p(
        customers[["recency_days", "orders", "revenue"]].to_numpy(float)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = customers["segment"].to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((features[:, np.newaxis] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((features - centroids[labels]) ** 2).sum() <= 0.45 * (features**2).sum()


def test_identical_customers_share_one_segment(spark, tmp_path):
    noon = at("2024-01-30 12:00")
    orders = [(noon, "d", f"900000000{n}", "a.example", 5.0, noon) for n in range(10)]
    customers = estimates.customer_segments(
        spark, write_tables(tmp_path, offline_orders=orders)
    )
    assert as_pandas(customers)["segment"].tolist() == [0] * 10


def test_data_on_or_after_cutoff_does_not_leak_into_models(spark, data_dir):
    inputs = Inputs.from_folder(spark, str(data_dir / "sf0.01"))
    is_before_cutoff = col("date") < day_start(TRAINING_CUTOFF)
    orders = inputs.orders
    touches = inputs.registered_touches
    repriced_orders = orders.withColumn(
        "amount", col("amount") * when(is_before_cutoff, 1).otherwise(50)
    )
    assert_same_rows(
        *(
            propensity.order_propensity(*tables, TRAINING_CUTOFF).drop("ordered")
            for tables in (
                (orders, touches),
                (orders.where(is_before_cutoff), touches.where(is_before_cutoff)),
            )
        )
    )
    assert_same_rows(
        *(
            amounts.missing_amount_estimate(df, TRAINING_CUTOFF).drop("amount")
            for df in (orders, repriced_orders)
        )
    )
    assert_same_rows(
        *(
            forecast.order_volume_forecast(df, inputs.sites, TRAINING_CUTOFF).drop(
                "orders"
            )
            for df in (orders, orders.where(is_before_cutoff))
        )
    )


@pytest.fixture(scope="module")
def visitors(spark, sample) -> pd.DataFrame:
    """Score visitors, including two synthetic bots, with a model trained on pre-cutoff reviews."""
    tables = Tables.from_folder(spark, sample)
    bot_hits = spark.range(40_000).select(
        lit(tables.sites.first().view_id).alias("view_id"),
        expr("if(id < 20000, 'planted burst', 'planted crawl') AS client_id"),
        expr(
            "date_add(DATE '2024-01-01', if(id < 20000, 0, int(id % 30))) AS event_date"
        ),
        lit("Product").alias("category"),
    )
    hits = tables.web_events.unionByName(bot_hits, allowMissingColumns=True)
    profiles = suspicious.visitor_profiles(
        tables.touches(), hits, tables.server_hits, tables.sites
    )
    scored = suspicious.suspicious_visitors(
        profiles, tables.visitor_reviews, REVIEW_CUTOFF
    )
    return as_pandas(scored)


@pytest.mark.parametrize(
    "kinds",
    [*zip(suspicious.SUSPICIOUS_KINDS), suspicious.SUSPICIOUS_KINDS],
    ids="+".join,
)
def test_held_out_suspicious_ids_rank_above_customers(visitors, kinds):
    held_out = visitors[
        visitors["held_out"] & visitors["verdict"].isin([*kinds, "customer"])
    ]
    assert (
        len(held_out) > 1000
        and area_under_curve(held_out["verdict"] != "customer", held_out["score"]) > 0.9
    )


def test_flags_bots_malformed_ids_and_sales_desk_with_few_false_positives(visitors):
    assert visitors["cid"].is_unique and visitors["score"].between(0, 1).all()
    is_malformed = ~visitors["cid"].str.contains(r"[0-9]+\.[0-9]+") & (
        visitors["touches"] >= 20
    )
    is_sales_desk = visitors["hits"] == visitors["hits"].max()
    is_synthetic_bot = visitors["cid"].str.startswith("planted")
    assert (is_malformed | is_sales_desk).sum() > 5 and is_synthetic_bot.sum() == 2
    assert visitors["suspicious"][is_malformed | is_sales_desk | is_synthetic_bot].all()
    customers = visitors[visitors["verdict"] == "customer"]
    assert customers["suspicious"].mean() < 0.02
    assert visitors["score"][is_synthetic_bot].min() > customers["score"].max()
    has_no_timed_hits = visitors["office_hits"] + visitors["other_timed_hits"] == 0
    assert visitors["suspicious"][has_no_timed_hits].mean() < 0.02


@pytest.mark.parametrize(
    ("query", "rows", "learned", "reviews"),
    [
        (estimates.suspicious_visitors, REVIEWED_IDS_SQL, "score", "visitor_reviews"),
        (
            estimates.learned_phone_linkage,
            RELATED_KEYS_SQL,
            "probability",
            "match_reviews",
        ),
    ],
    ids=["visitors", "linkage"],
)
def test_edge_cases_are_scored_once_and_post_cutoff_reviews_do_not_affect_scores(
    spark, cluster_like, awkward, tmp_path, query, rows, learned, reviews
):
    scored = query(cluster_like, awkward)
    assert scored.where(f"{learned} IS NULL OR {learned} NOT BETWEEN 0 AND 1").isEmpty()
    assert_matches_sql(scored.drop(learned), prepend_required_ctes(rows), awkward)
    assert scored.where("held_out").count() > 5

    tables = generate_edge_case_tables()
    tables[reviews] = [
        review for review in tables[reviews] if review[1] < at("2024-02-20")
    ]
    pre_cutoff_scored = query(spark, write_tables(tmp_path, **tables))
    assert_same_rows(
        *(
            df.drop("verdict", "same_person", "held_out")
            for df in (scored, pre_cutoff_scored)
        )
    )


def test_linkage_distinguishes_injected_typos_from_coincidental_near_matches(
    spark, tmp_path
):
    # Phones are synthetic. A "neighbour" is a different person whose phone differs by one digit.
    rng = random.Random(3)
    orders, touches, same_person = [], [], {}
    for customer in range(3000):
        phone = f"{rng.randrange(10**10):010d}"
        touch_time = at("2023-11-01") + timedelta(days=rng.randrange(90))
        touches.append((touch_time, phone, "a.example", f"v{customer}", touch_time))
        scenario = rng.choices(
            ["exact", "typo", "neighbour", "respelled"], [7, 1, 1, 1]
        )[0]
        order_time = touch_time + timedelta(days=rng.expovariate(1 / 1.5))
        if scenario == "neighbour":
            order_time = at("2023-11-01") + timedelta(days=rng.randrange(90))
        if scenario in ("typo", "neighbour"):
            phone = phone[:4] + str((int(phone[4]) + 1) % 10) + phone[5:]
        site = " WWW.A.example" if scenario == "respelled" else "a.example"
        orders.append((order_time, "doc", phone, site, 1.0, order_time))
        if scenario != "exact":
            same_person[f"v{customer}"] = scenario != "neighbour"
    orders += [
        (None, None, None, None, None, touch_time),
        (touch_time, None, "12", "", 0.0, touch_time),
    ]
    folder = write_tables(tmp_path, offline_orders=orders, request_touches=touches * 2)

    tables = Tables.from_folder(spark, folder)
    input_dfs = tables.orders, tables.touches(), tables.match_reviews, tables.sites
    links = as_pandas(linkage.learned_phone_linkage(*input_dfs))
    assert sorted(links["cid"]) == sorted(same_person)
    is_match = links["cid"].map(same_person)
    is_substitution = links["relation"] == "digit"
    assert (
        area_under_curve(
            is_match[is_substitution], links["probability"][is_substitution]
        )
        > 0.9
    )
    assert links["probability"][is_substitution].mean() == pytest.approx(
        is_match[is_substitution].mean(), abs=0.07
    )
    assert links["probability"][links["site_match"] == "respelled"].mean() > 0.95


def test_linkage_outperforms_constant_baseline_on_held_out_labels(spark, sample):
    pairs = as_pandas(estimates.learned_phone_linkage(spark, sample).where("held_out"))
    labels = pairs["same_person"].astype(float)
    squared_errors = (pairs["probability"] - labels) ** 2
    assert len(pairs) > 1000 and squared_errors.mean() < 0.8 * labels.var(ddof=0)


def test_linkage_candidate_pairs_match_brute_force_comparison(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    pairs = estimates.learned_phone_linkage(spark, folder)
    assert_matches_sql(
        pairs.drop("probability"), prepend_required_ctes(RELATED_KEYS_SQL), folder
    )
    assert pairs.select("relation").distinct().count() == 4


def test_single_class_training_data_predicts_smoothed_prior(spark):
    training_df = make_df(
        spark, "day date, x double", [(date(2024, 1, 1), float(x)) for x in range(8)]
    )
    model = fit_logistic(training_df, {"x": col("x")}, lit(False))
    assert training_df.select(model.probability()).first()[0] == pytest.approx(0.1)
