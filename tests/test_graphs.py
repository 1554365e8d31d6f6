"""Tests for connected components, PageRank, frequent itemsets and place name resolution.

Results are checked against brute-force implementations and small examples.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import numpy as np

from quayside.datasets import FEEDBACK, ORDER_ITEMS, PRODUCTS, SELLERS, USERS
from quayside.operators.graphs import connected_components, page_rank
from quayside.operators.normalize import normalize
from quayside.quality.places import (
    build_place_mapping,
    resolve_city_spellings,
    add_canonical_places,
)
from quayside.quality.tangles import feedback_duplicate_clusters
from quayside.reports.baskets import frequent_category_baskets
from quayside.reports.routes import route_hub_rank
from tests import by_hand
from tests.support import assert_rows, feed, create_df


def test_connected_components_on_long_chain_and_large_star(spark):
    chain = Random(1).sample(range(1000), 1000)
    edges = [
        *pairwise(chain),
        *((5000, leaf) for leaf in range(2000, 3000)),
        (7000, 7000),
    ]
    expected = [(node, 0) for node in range(1, 1000)]
    expected += [(node, 2000) for node in [*range(2001, 3000), 5000]]
    assert_rows(connected_components(create_df(spark, "a int, b int", edges)), expected)


def test_feedback_duplicate_clusters(spark, data_dir):
    neighbours = defaultdict(set)
    for form in by_hand.feed_rows(data_dir, FEEDBACK):
        if form["feedback_id"]:
            orders = neighbours["form", form["feedback_id"]]
            if form["order_id"]:
                orders.add(("order", form["order_id"]))
                neighbours["order", form["order_id"]].add(("form", form["feedback_id"]))

    expected = []
    while neighbours:
        cluster, frontier = set(), {next(iter(neighbours))}
        while frontier:
            cluster |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours.pop(node)
            } - cluster
        ids = [node_id for node_type, node_id in cluster if node_type == "form"]
        expected += [
            (feedback_id, min(ids), len(ids), len(cluster) - len(ids))
            for feedback_id in ids
        ]
    assert_rows(feedback_duplicate_clusters(spark, data_dir), expected)


def _solve_pagerank(weights: dict[tuple, int]) -> list[tuple]:
    nodes = {
        node: i
        for i, node in enumerate(
            sorted({endpoint for edge in weights for endpoint in edge})
        )
    }
    matrix = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        matrix[nodes[target], nodes[source]] = weight
    in_weights = matrix.sum(axis=1)
    out_weights = matrix.sum(axis=0)
    transition_matrix = np.where(
        out_weights > 0, matrix / np.maximum(out_weights, 1), 1 / len(nodes)
    )
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    ranks = np.linalg.solve(np.eye(len(nodes)) - 0.85 * transition_matrix, teleport)
    return [
        (node, int(in_weights[i]), int(out_weights[i]), float(ranks[i]))
        for node, i in nodes.items()
    ]


def test_page_rank_with_self_loop_and_dangling_node(spark):
    weights = {
        ("a", "b"): 3,
        ("a", "a"): 1,
        ("b", "c"): 2,
        ("b", "a"): 1,
        ("d", "c"): 5,
    }
    edges = [(*edge, weight) for edge, weight in weights.items()]
    ranks_df = page_rank(
        create_df(spark, "source string, target string, weight bigint", edges)
    )
    assert_rows(ranks_df, _solve_pagerank(weights))


def test_route_hub_rank(spark, data_dir):
    order_routes = {
        (user["customer_city"], seller["seller_city"], order["order_id"])
        for seller, order, user in by_hand.iter_shipments(data_dir)
    }
    weights = Counter(route[:2] for route in order_routes if None not in route)
    assert_rows(route_hub_rank(spark, data_dir), _solve_pagerank(weights))


def test_frequent_category_baskets(spark, data_dir):
    products = by_hand.staged_by_key(data_dir, PRODUCTS)
    orders_by_category = defaultdict(set)
    for item in by_hand.staged(data_dir, ORDER_ITEMS):
        if category := products.get(item["product_id"], {}).get("product_category"):
            orders_by_category[category].add(item["order_id"])
    baskets = set().union(*orders_by_category.values())

    def mine_itemsets(categories, orders):
        if len(orders) >= 5 and 200 * len(orders) >= len(baskets):
            if len(categories) > 1:
                yield categories, len(categories), len(orders), len(orders) / len(
                    baskets
                )
            for category in orders_by_category:
                if category > max(categories, default=""):
                    yield from mine_itemsets(
                        [*categories, category], orders & orders_by_category[category]
                    )

    assert_rows(frequent_category_baskets(spark, data_dir), mine_itemsets([], baskets))


def test_place_mapping_corrects_typos_without_merging_distinct_cities(spark):
    # Synthetic addresses: state, raw city, zip code, row count, expected state, expected city.
    addresses = [
        ("North", "São Vale", "11100", 20, "North", "São Vale"),
        ("NORTH", "SAO  VALE", "11100", 1, "North", "São Vale"),
        ("North", "São Vale - ring twice", "11101", 1, "North", "São Vale"),
        ("North", "São Vle", "11102", 2, "North", "São Vale"),
        ("North", "São Valle", None, 1, "North", "São Vale"),
        ("North", "São Vael", "11103", 1, "North", "São Vale"),
        (None, "São Vale", "11104", 6, "North", "São Vale"),
        ("North", "São Dale", "11105", 9, "North", "São Dale"),
        ("North", "São Yale", "77000", 1, "North", "São Yale"),
        ("South", "São Vale", "11100", 1, "South", "São Vale"),
        ("South", "Orm", "20000", 1, "South", "Orme"),
        ("South", "Orme", "20001", 1, "South", "Orme"),
        ("South", "Orrme", "20002", 1, "South", "Orme"),
        ("South", "x" * 5000, "20002", 1, "South", "x" * 5000),
        ("East", "Santa Rita - Norte", "11100", 50, "East", "Santa Rita - Norte"),
        ("East", "Santa Rita - Sul", "88800", 40, "East", "Santa Rita - Sul"),
        (
            "East",
            "Santa Rita - Sul - ring twice",
            "88801",
            1,
            "East",
            "Santa Rita - Sul",
        ),
        ("East", "Brightwater", "22200", 50, "East", "Brightwater"),
        ("East", "Brightwatr", "23200", 1, "East", "Brightwater"),
        ("East", "Brihgtwater", "91000", 1, "East", "Brightwater"),
        ("East", "Long" * 300, "30000", 9, "East", "Long" * 300),
        ("East", "Long" * 200 + "Lng" + "Long" * 99, "30001", 1, "East", "Long" * 300),
    ]
    rows = [
        (zip_code, city, state)
        for state, city, zip_code, n, *_ in addresses
        for _ in range(n)
    ]
    users_df = normalize(
        feed(spark, USERS, [(1, str(i), *row) for i, row in enumerate(rows)]), USERS
    )
    sellers_df = normalize(
        feed(spark, SELLERS, [(1, "s1", "1", None, "North")]), SELLERS
    )
    resolved_df = add_canonical_places(
        users_df, build_place_mapping(users_df, sellers_df), "customer", "user_name"
    )
    assert_rows(
        resolved_df.groupBy(
            "customer_state", "customer_city", "place_state", "place_city"
        ).count(),
        [(state, city, *place, n) for state, city, _, n, *place in addresses],
    )


def test_city_misspellings_resolve_with_high_precision_and_recall(spark):
    rng, cities, rows = Random(1), set(), []
    syllables = "bré dwe fex gav ish kib lom mub nur oss pra rek thi tov wen".split()
    while len(cities) < 400:
        cities.add("".join(rng.choices(syllables, k=3)).title())
    for city_index, city in enumerate(sorted(cities)):
        for _ in range(rng.choice([4, 8, 30])):
            position = rng.randrange(len(city) - 1)
            replacements = ["", city[position] * 2, "z", city[position].upper()]
            typo = city[:position] + rng.choice(replacements) + city[position + 1 :]
            raw_city = typo if rng.random() < 0.1 else city
            zip_code = f"{city_index * 240 + rng.randrange(60):05d}"
            rows.append((city, zip_code, raw_city, f"S{city_index % 5}"))
    users_df = normalize(feed(spark, USERS, [(1, *row) for row in rows]), USERS)
    mapping = build_place_mapping(
        users_df, normalize(feed(spark, SELLERS, []), SELLERS)
    )
    resolved = add_canonical_places(users_df, mapping, "customer", "row_id").collect()
    changed = [row for row in resolved if row.place_city != row.customer_city]
    misspelt = [row for row in resolved if row.customer_city != row.user_name]
    true_positives = sum(row.place_city == row.user_name for row in changed)
    assert (
        true_positives >= 0.99 * len(changed)
        and true_positives >= 0.97 * len(misspelt) > 400
    )


def test_each_spelling_maps_to_one_canonical_place(spark, data_dir):
    def count_spellings(dataset, role):
        rows = by_hand.staged(data_dir, dataset)
        return Counter((row[f"{role}_state"], row[f"{role}_city"]) for row in rows)

    buyers = count_spellings(USERS, "customer")
    sellers = count_spellings(SELLERS, "seller")
    mapping = resolve_city_spellings(spark, data_dir).collect()
    expected = [
        (*spelling, buyers[spelling], sellers[spelling])
        for spelling in buyers + sellers
        if spelling[1]
    ]
    assert_rows([(m.state, m.city, m.buyers, m.sellers) for m in mapping], expected)
    canonical_places = {(m.state, m.city) for m in mapping if m.match == "exact"}
    assert canonical_places == {(m.place_state, m.place_city) for m in mapping}
    assert len(canonical_places) < len(mapping)
