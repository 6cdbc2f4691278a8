"""Test the models against brute-force results, held-out data and synthetic data with known ground truth."""

import json
import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import permutations
from pathlib import Path

import numpy as np
import pytest

from tests.helpers import (
    assert_same_rows,
    parse_ts,
    row_multiset,
    connect_duckdb,
    create_df,
    collect_rows,
    read_table_rows,
)
from tests.shops import EDGE_CASE_SHOP, address, write_shop
from tillhouse.models import (
    demand,
    filing,
    matching,
    offers,
    pricing,
    risk,
    segments,
    similarity,
)
from tillhouse.schema import PRODUCT_CHARACTERISTICS
from tillhouse.sources.tables import Shop

TRAINING_END = parse_ts("2022-10-01")


def read_metrics(directory, name):
    return json.loads(Path(directory, f"{name}.json").read_text())


def brute_force_top_similarities(feature_sets):
    """Return each product's top five Jaccard similarities of at least 0.6 by comparing all pairs."""
    similarities = defaultdict(list)
    for (product, left), (_, right) in permutations(feature_sets.items(), 2):
        if len(left & right) * 5 >= len(left | right) * 3:
            similarities[product].append(len(left & right) / len(left | right))
    return {
        product: sorted(scores, reverse=True)[:5]
        for product, scores in similarities.items()
    }


def reported_similarities(spark, feature_sets):
    pairs = [
        (product, feature)
        for product in feature_sets
        for feature in feature_sets[product]
    ]
    characteristics_df = create_df(spark, PRODUCT_CHARACTERISTICS.ddl, pairs)
    similarities = defaultdict(dict)
    for product, other, score in collect_rows(
        similarity.find_top_similar(characteristics_df)
    ):
        assert product != other and other not in similarities[product]
        assert (
            score
            == len(feature_sets[product] & feature_sets[other])
            / len(feature_sets[product] | feature_sets[other])
            >= 0.6
        )
        similarities[product][other] = score
    return {
        product: sorted(scores.values(), reverse=True)
        for product, scores in similarities.items()
    }


def similarity_recall(spark, feature_sets):
    expected = brute_force_top_similarities(feature_sets)
    actual = reported_similarities(spark, feature_sets)
    hits = sum(
        score >= expected[product][-1]
        for product, scores in actual.items()
        for score in scores
    )
    return hits / sum(map(len, expected.values()))


def test_similarity_search_has_high_recall_on_small_sets(spark):
    rng = random.Random(7)
    feature_sets = {
        product: set(rng.sample(range(18), rng.randint(1, 12)))
        for product in range(400)
    }
    feature_sets |= {product: {1, 2, 3, 4, 5} for product in range(400, 600)}
    assert similarity_recall(spark, feature_sets) >= 0.97


def test_similarity_search_has_high_recall_on_large_sets(spark):
    rng = random.Random(8)
    base_sets = [rng.sample(range(300), size) for size in (14, 16, 30, 45) * 10]
    feature_sets = {
        product: set(rng.sample(base_set, len(base_set) * rng.randint(7, 10) // 10))
        for product, base_set in enumerate(base_sets * 6)
    }
    feature_sets |= {product: set(range(20)) for product in range(1000, 1120)}
    assert similarity_recall(spark, feature_sets) >= 0.97


def test_similarity_search_scales_linearly_with_high_recall_on_near_duplicates(spark):
    def make_near_duplicates(count):
        return {product: {*range(12), 100 + product % 300} for product in range(count)}

    def count_candidate_pairs(feature_sets):
        pairs = [
            (product, feature)
            for product in feature_sets
            for feature in feature_sets[product]
        ]
        characteristics_df = create_df(spark, PRODUCT_CHARACTERISTICS.ddl, pairs)
        return similarity.find_candidate_pairs(characteristics_df, 5, 60).count()

    assert count_candidate_pairs(
        make_near_duplicates(4000)
    ) < 4.1 * count_candidate_pairs(make_near_duplicates(1000))
    assert similarity_recall(spark, make_near_duplicates(700)) >= 0.97


@pytest.mark.parametrize("reach", [5, 30])
def test_candidate_pairs_are_independent_of_partition_count(spark, monkeypatch, reach):
    rng = random.Random(12)
    pairs = [
        (product, feature)
        for product in range(60)
        for feature in rng.sample(range(18), 6)
    ]
    characteristics_df = create_df(spark, PRODUCT_CHARACTERISTICS.ddl, pairs)

    def collect_candidate_pairs(num_partitions):
        monkeypatch.setattr(similarity, "shuffle_partitions", lambda _: num_partitions)
        return row_multiset(
            similarity.find_candidate_pairs(characteristics_df, reach, 60)
        )

    assert collect_candidate_pairs(100) == collect_candidate_pairs(1)


def test_recommendations_match_brute_force_scoring(spark, monkeypatch):
    monkeypatch.setattr(offers, "PLACES_PER_PAGE", 7)
    rng = random.Random(9)
    purchases = {(rng.randrange(40), int(rng.random() ** 2 * 90)) for _ in range(500)}
    catalogue = {product for _, product in purchases}
    purchases |= {(-1, product) for product in sorted(catalogue)[3:]} | {
        (-2, product) for product in catalogue
    }
    ddl = "customer_id bigint, product_id bigint, category_id bigint"
    purchases_df = create_df(
        spark,
        ddl,
        [(customer, product, product % 6) for customer, product in purchases],
    )

    buyer_counts = Counter(product for _, product in purchases)
    category_counts = Counter(product % 6 for _, product in purchases)
    category_affinity = Counter(
        (customer, product % 6) for customer, product in purchases
    )
    expected = []
    for customer in {customer for customer, _ in purchases}:
        scores = {
            product: offers.PRIOR_PURCHASES * (buyer_counts[product] / len(purchases))
            + category_affinity[customer, product % 6]
            * (buyer_counts[product] / category_counts[product % 6])
            for product in catalogue
            if (customer, product) not in purchases
        }
        top_products = sorted(scores, key=lambda product: (-scores[product], product))[
            :10
        ]
        expected += [
            (customer, rank, product, scores[product])
            for rank, product in enumerate(top_products, start=1)
        ]
    assert_same_rows(
        collect_rows(
            offers.make_offers(offers.fit_popularity(purchases_df), purchases_df)
        ),
        expected,
    )


def test_recommendations_beat_popularity_baseline_on_held_out_orders(
    spark, large_shop, out_dir
):
    recommendations = collect_rows(
        offers.recommend_products(spark, large_shop, out_dir).select(
            "customer_id", "product_id"
        )
    )
    held_out = connect_duckdb(large_shop).sql(
        """SELECT customer_id, product_id FROM order_details JOIN shop_orders USING (order_id)
           WHERE order_date >= '2022-10-01'"""
    )
    metrics = read_metrics(out_dir, "evaluation")
    assert (
        metrics["hits"]
        == len(set(recommendations) & set(held_out.fetchall()))
        > 1.2 * metrics["baseline_hits"]
    )
    assert set(Counter(customer for customer, _ in set(recommendations)).values()) == {
        10
    }
    assert len({product for _, product in recommendations}) > 1000


def test_recommendations_are_reproducible_from_saved_model(
    spark, awkward_shop, out_dir
):
    expected = row_multiset(offers.recommend_products(spark, awkward_shop, out_dir))
    assert (
        row_multiset(offers.recommend_products(spark, awkward_shop, model_dir=out_dir))
        == expected
    )


def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, sample_shop, out_dir
):
    rows = collect_rows(segments.customer_segments(spark, sample_shop, out_dir))
    expected_rfm = connect_duckdb(sample_shop).sql(
        """SELECT customer_id, DATE '2023-01-01' - max(order_date)::DATE, count(DISTINCT order_id),
                  sum(quantity * selling_price)
           FROM order_details JOIN shop_orders USING (order_id) JOIN products USING (product_id) GROUP BY ALL"""
    )
    assert Counter(row[:4] for row in rows) == Counter(expected_rfm.fetchall())

    labels = np.array([row[4] for row in rows])
    features = np.log1p(np.maximum(np.array([row[1:4] for row in rows], float), 0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.97
    assert ((features - centroids[labels]) ** 2).sum() <= 0.33 * (features**2).sum()
    assert row_multiset(
        segments.customer_segments(spark, sample_shop, model_dir=out_dir)
    ) == Counter(rows)


def test_customers_with_identical_features_share_one_segment(spark):
    rfm_df = create_df(
        spark,
        "recency_days int, order_count bigint, spend decimal(38,2)",
        [(3, 7, Decimal(-5))] * 9,
    )
    assert {
        row.segment
        for row in segments.assign_segments(
            rfm_df, segments.fit_segments(rfm_df)
        ).collect()
    } == {0}


def test_forecast_beats_recent_mean_baseline(spark, large_shop):
    rows = demand.forecast_category_demand(spark, large_shop).collect()
    error = sum(abs(row.forecast_units - row.actual_units) for row in rows)
    assert error <= 0.8 * sum(
        abs(row.baseline_units - row.actual_units) for row in rows
    )


def test_forecast_captures_weekly_seasonality_without_leakage(spark):
    days = [(TRAINING_END + timedelta(days=offset)).date() for offset in range(-70, 7)]
    seasonal_rows = [
        (1, day, 1000 * (day.weekday() + 1) if day < TRAINING_END.date() else 5)
        for day in days
    ]
    daily_df = create_df(
        spark,
        "root_id bigint, day date, units bigint",
        [*seasonal_rows, (2, days[-1], 9)],
    )
    rows = (
        demand.forecast_demand(daily_df, TRAINING_END).orderBy("forecast_day").collect()
    )
    assert [row.actual_units for row in rows] == [5] * 7 + [0] * 21
    for row in rows:
        assert (row.root_id, row.baseline_units) == (1, 4000)
        assert row.forecast_units == pytest.approx(
            1000 * (row.forecast_day.weekday() + 1), rel=0.001
        )


def test_risk_ranks_unpaid_orders_above_paid_ones(spark, sample_shop, out_dir):
    rows = risk.unpaid_order_risk(spark, sample_shop, out_dir).collect()
    unpaid_scores, paid_scores = (
        np.array([row.risk for row in rows if row.is_unpaid == label])
        for label in (True, False)
    )
    auc = (np.sign(unpaid_scores[:, None] - paid_scores).mean() + 1) / 2
    assert auc > 0.65 and all(0 < row.risk < 1 for row in rows)
    assert read_metrics(out_dir, "evaluation")["area_under_roc"] == pytest.approx(
        auc, abs=1e-12
    )
    assert set(
        risk.unpaid_order_risk(spark, sample_shop, model_dir=out_dir).collect()
    ) == set(rows)


def test_risk_has_no_leakage_from_blocked_flags_or_held_out_statuses(
    spark, awkward_shop, tmp_path
):
    overrides = {
        "customers": [(*row[:-1], not row[-1]) for row in EDGE_CASE_SHOP["customers"]],
        "shop_orders": [
            row if row[2] < TRAINING_END else (*row[:3], "Unpaid")
            for row in EDGE_CASE_SHOP["shop_orders"]
        ],
    }
    original, altered = (
        collect_rows(risk.unpaid_order_risk(spark, shop).select("order_id", "risk"))
        for shop in (awkward_shop, write_shop(tmp_path, **EDGE_CASE_SHOP | overrides))
    )
    assert len(original) == sum(
        row[2] >= TRAINING_END for row in EDGE_CASE_SHOP["shop_orders"]
    )
    assert sorted(altered) == sorted(original)


def test_predicted_category_matches_assigned_category_for_most_products(
    spark, sample_shop, tmp_path, out_dir
):
    rows = filing.suggest_product_category(spark, sample_shop, out_dir).collect()
    mismatches = {
        (row.product_id,) for row in rows if row.predicted_root_id != row.root_id
    }
    assert len(mismatches) < 0.2 * len(rows) and all(
        0 <= row.confidence <= 1 for row in rows
    )
    assert (
        set(read_table_rows(out_dir, "misfiled_products", "product_id")) == mismatches
    )

    most_confident = max(
        (row for row in rows if row.predicted_root_id == row.root_id),
        key=lambda row: row.confidence,
    )
    product = next(
        row
        for row in read_table_rows(sample_shop, "products")
        if row[0] == most_confident.product_id
    )
    characteristics = [
        (-1, row[1])
        for row in read_table_rows(sample_shop, "product_characteristics")
        if row[0] == product[0]
    ]
    new_shop = write_shop(
        tmp_path / "newer",
        products=[product, (-1, *product[1:])],
        product_characteristics=characteristics,
    )
    assert [
        row[:2] for row in filing.file_new_products(spark, new_shop, out_dir).collect()
    ] == [(-1, most_confident.root_id)]


def test_labelled_products_get_leave_one_out_predictions(spark):
    rows = [
        (1, 1, ["pan", "#1"]),
        (2, 1, ["pan", "lid"]),
        (3, 2, ["rake", "#1"]),
        (4, 2, ["rake"]),
        (5, 2, ["lid"]),
    ]
    rows += [(6, 3, ["pan", "harp"]), (7, 2, ["unheard"]), (8, 1, [])]
    labelled_df = create_df(
        spark, "product_id bigint, root_id bigint, tokens array<string>", rows
    )
    predictions = {
        row[0]: row[2:]
        for row in collect_rows(
            filing.predict_root_categories(
                labelled_df, filing.fit_category_classifier(labelled_df)
            )
        )
    }
    for product_id in (1, 6, 7):
        held_out_df = labelled_df.filter(f"product_id = {product_id}").selectExpr(
            "product_id", "bigint(NULL) AS root_id", "tokens"
        )
        expected = filing.predict_root_categories(
            held_out_df,
            filing.fit_category_classifier(
                labelled_df.filter(f"product_id != {product_id}")
            ),
        ).first()
        assert predictions[product_id] == (
            expected.predicted_root_id,
            pytest.approx(expected.confidence),
        )


def test_suggested_prices_approach_optimum_of_known_demand_curve(spark, tmp_path):
    elasticities = {1: -3.0, 2: -0.5}
    start = parse_ts("2022-01-01")
    prices = [Decimal(price) for price in (13, 15, 17, 14, 16, 16)]
    daily_prices = [(day, prices[day // 10]) for day in range(60)]
    shop = write_shop(
        tmp_path,
        products=[
            (product, "Pan", Decimal(10), prices[-1], product) for product in (1, 2, 3)
        ],
        price_history=[
            (
                product * 10 + period,
                product,
                start + timedelta(days=10 * period + 10),
                Decimal(10),
                price,
            )
            for product in elasticities
            for period, price in enumerate(prices[:-1])
        ],
        shop_orders=[
            (str(day), 1, start + timedelta(days=day), "Shipped") for day in range(61)
        ],
        order_details=[
            (str(day), product, 1)
            for day, price in daily_prices
            for product, elasticity in elasticities.items()
            for _ in range(int(1000 * (float(price) / 15) ** elasticity))
        ],
    )
    elastic, inelastic, unsold = sorted(pricing.recommend_prices(spark, shop).collect())
    assert elastic.elasticity == pytest.approx(-3, abs=0.2)
    assert [row.finding for row in (elastic, inelastic, unsold)] == [
        "optimum",
        "untried_optimum",
        "no_sales",
    ]
    assert float(elastic.suggested_price) == pytest.approx(15, abs=0.7)
    assert float(inelastic.suggested_price) == pytest.approx(
        10 + 17 / -inelastic.elasticity, abs=0.01
    )
    assert unsold.suggested_price == 16
    assert all(
        row.daily_profit_suggested >= row.daily_profit_now
        for row in (elastic, inelastic, unsold)
    )


def test_demand_model_beats_constant_baseline_and_never_prices_below_cost(
    spark, large_shop, out_dir
):
    costs = dict(
        read_table_rows(large_shop, "products", "product_id", "shipping_price")
    )
    rows = pricing.recommend_prices(spark, large_shop, out_dir).collect()
    assert read_metrics(out_dir, "evaluation")["held_out_gain"] > 0
    assert len(rows) == len(costs) and all(
        row.suggested_price >= costs[row.product_id] for row in rows
    )


def test_matching_links_duplicate_accounts_but_not_on_name_or_address_alone(
    spark, tmp_path
):
    # Synthetic customers: first name, last name, email and street.
    accounts = {
        1: ("Marta", "Quillfeather", "stargazer@one.example", "1 Mill Lane"),
        2: ("MARTA ", "Quilfeather", "marta@two.example", " 1 MILL LANE"),
        3: ("Márta", "Quillfaether", "other@three.example", "1 Mill Lane"),
        4: ("Marta", "Quillfeather", "stargazer7@four.example", None),
        5: ("Marta", "Quillfeather", "mq@five.example", "9 Far Road"),
        6: ("Tobias", "Quillfeather", "tq@one.example", "1 Mill Lane"),
        7: ("Al", "Wu", "al@one.example", "2 Short Row"),
        8: ("Ai", "Wu", "ai@one.example", "2 Short Row"),
        9: ("", "", "a@one.example", "2 Short Row"),
        10: ("", "", "a@two.example", "2 Short Row"),
        11: ("John", "Smith", "john.smith1@one.example", "3 High Street"),
        12: ("John", "Smith", "john.smith77@two.example", None),
    }
    shop = write_shop(
        tmp_path,
        customers=[
            (customer_id, None, *person[:3], None, customer_id == 1)
            for customer_id, person in accounts.items()
        ],
        address_changes=[
            address(customer_id, customer_id, customer_id, True, street=person[3])
            for customer_id, person in accounts.items()
            if person[3]
        ],
        shop_orders=[
            ("a", 1, parse_ts("2022-01-01"), "Unpaid"),
            ("b", 2, parse_ts("2022-02-01"), "Shipped"),
        ],
    )
    assert sorted(collect_rows(matching.match_duplicate_customers(spark, shop))) == [
        (customer_id, 1, 2, 4, 1, 2) for customer_id in (1, 2, 3, 4)
    ]


def test_matching_finds_injected_duplicates_without_linking_on_high_frequency_address(
    spark, tmp_path
):
    # Synthetic customers, two per home address, all sharing one locker. The first 300 get a duplicate account.
    rng = random.Random(10)
    first_names, last_names = (
        ["".join(rng.choices("bdklmnrstaeiou", k=7)) for _ in range(n)]
        for n in (60, 400)
    )
    people = [
        (rng.choice(first_names), rng.choice(last_names), f"{n // 2} Mill Lane")
        for n in range(10_000)
    ]
    people += [
        ("Joan", "Smith", "1 Far Road"),
        ("John", "Smith", "2 Far Road"),
        ("John", "Smith", "3 Far Road"),
    ]
    expected_pairs = {
        (len(people) + customer_id, customer_id) for customer_id in range(300)
    }
    people += [
        (first, rng.choice([last, last[:3] + last[4:]]), street)
        for first, last, street in people[:300]
    ]
    shop = write_shop(
        tmp_path,
        customers=[
            (n, None, first, last, f"{first}.{last}{n}@shop.example", None, False)
            for n, (first, last, _) in enumerate(people)
        ],
        address_changes=[
            address(2 * n + offset, 2 * n + offset, n, False, street=street)
            for n, person in enumerate(people)
            for offset, street in enumerate([person[2], "Locker 1"])
        ],
    )
    actual_pairs = {
        row[:2]
        for row in collect_rows(matching.match_duplicate_customers(spark, shop))
        if row[0] != row[1]
    }
    assert len(actual_pairs & expected_pairs) >= 0.97 * max(
        len(actual_pairs), len(expected_pairs)
    )
    assert all(
        people[left_id][2] == people[right_id][2] for left_id, right_id in actual_pairs
    )


def test_close_order_times_resolve_ambiguous_match(spark, tmp_path):
    # Synthetic customers with shared names at a high-frequency address. Only the first two have close order times.
    shop = write_shop(
        tmp_path,
        customers=[
            (
                n,
                None,
                "Marta",
                "Reed" if n < 3 else "Moor",
                f"{n}@shop.example",
                None,
                False,
            )
            for n in range(5)
        ],
        address_changes=[
            address(n, n, n, True, street="Locker 1") for n in range(2000)
        ],
        shop_orders=[
            (str(n), n, parse_ts("2022-01-01") + timedelta(minutes=n**5), "Shipped")
            for n in range(5)
        ],
    )
    assert sorted(
        row.customer_id
        for row in matching.match_duplicate_customers(spark, shop).collect()
    ) == [0, 1]


def test_same_name_customer_with_lowest_id_does_not_prevent_match(spark, tmp_path):
    # Synthetic customers with shared names at a high-frequency address. Only IDs 1 and 2 have close order times.
    minutes = [500, 0, 1, 1000, 2000]
    shop = write_shop(
        tmp_path,
        customers=[
            (
                n,
                None,
                "Marta",
                "Reed" if n < 3 else "Moor",
                f"{n}@shop.example",
                None,
                False,
            )
            for n in range(5)
        ],
        address_changes=[
            address(n, n, n, True, street="Locker 1") for n in range(2000)
        ],
        shop_orders=[
            (
                str(n),
                n,
                parse_ts("2022-01-01") + timedelta(minutes=minutes[n]),
                "Shipped",
            )
            for n in range(5)
        ],
    )
    assert sorted(
        row.customer_id
        for row in matching.match_duplicate_customers(spark, shop).collect()
    ) == [1, 2]


def test_matching_agrees_with_brute_force_scoring_within_each_block(
    spark, tmp_path, monkeypatch
):
    # Synthetic same-name customers, some misspelt. Addresses, email tokens and order times range from rare to common.
    rng, ids = random.Random(11), range(150)
    last_names = rng.choices(["Reed", "Reeds", "Reedy"], [40, 4, 1], k=len(ids))
    email_tokens = rng.choices(
        ["", "stargazer", "bookworm", "nightowl"], [20, 20, 4, 1], k=len(ids)
    )
    locker_ids = [int(rng.random() ** 4 * 20) for _ in ids]
    data_dir = write_shop(
        tmp_path,
        customers=[
            (
                n,
                None,
                "Marta",
                last_names[n],
                f"{email_tokens[n]}{n}@shop.example",
                None,
                False,
            )
            for n in ids
        ],
        address_changes=[
            address(n, n, n, True, street=f"Locker {locker_ids[n]}") for n in ids
        ],
        shop_orders=[
            (
                str(n),
                n,
                parse_ts("2022-01-01") + timedelta(hours=rng.randrange(40)),
                "Shipped",
            )
            for n in ids
        ],
    )
    shop = Shop(spark, data_dir)

    def collect_matches():
        return row_multiset(
            matching.find_matching_accounts(
                shop.customers, shop.address_changes, shop.orders
            )
        )

    actual = collect_matches()
    pairs = [
        (a, b)
        for a in ids
        for b in range(a)
        if locker_ids[a] == locker_ids[b] or email_tokens[a] == email_tokens[b] != ""
    ]
    monkeypatch.setattr(
        matching,
        "_candidate_pairs",
        lambda *_: create_df(spark, "customer_id bigint, hub bigint", pairs),
    )
    assert actual == collect_matches() and len(ids) < len(actual) < len(pairs)
