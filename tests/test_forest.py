import math
import random

import numpy as np
import pytest

from marketbars.models import forest as forest_module
from marketbars.models.forest import Forest
from marketbars.models.refit import estimate_leaf_values, update_leaf_values
from marketbars.models.scoring import score_requests
from marketbars.models.store import ModelRegistry
from marketbars.session import create_small_dataframe
from tests.comparison import assert_rows
from tests.made_up import make_df, generate_tree, make_request

STUMP = [
    {
        "feature": 0,
        "threshold": 25.0,
        "left_child": 2,
        "right_child": 1,
        "node_value": 5.0,
    },
    {"node_value": 9.0},
    {"node_value": 1.0},
]


def make_trees_df(spark, *trees: list[dict]):
    return make_df(
        spark,
        "forest_trees",
        [{"tree_id": tree_id, "nodes": nodes} for tree_id, nodes in enumerate(trees)],
    )


def predict_at_depth(
    nodes: list[dict], features: tuple[float, float], depth: int = 99
) -> float:
    node = nodes[0]
    for _ in range(depth):
        if "feature" in node:
            node = nodes[
                node[
                    (
                        "left_child"
                        if features[node["feature"]] <= node["threshold"]
                        else "right_child"
                    )
                ]
            ]
    return node["node_value"]


@pytest.mark.parametrize("lookup_cells", [0, 10**7], ids=["walking", "lookup"])
def test_predictions_match_reference_tree_traversal(spark, monkeypatch, lookup_cells):
    monkeypatch.setattr(forest_module, "_MAX_LOOKUP_CELLS", lookup_cells)
    rng = random.Random(5)
    trees = [generate_tree(rng, depth) for depth in range(9)]
    thresholds = [
        node["threshold"] for nodes in trees for node in nodes if "feature" in node
    ]
    values = [
        *thresholds,
        *(math.nextafter(threshold, math.inf) for threshold in thresholds),
        -math.inf,
        math.inf,
    ]
    pairs = [(rng.choice(values), rng.choice(values)) for _ in range(2000)]

    forest = Forest.from_table(make_trees_df(spark, *trees))
    for depth in (99, 3):
        expected = [
            np.mean([predict_at_depth(nodes, pair, depth) for nodes in trees])
            for pair in pairs
        ]
        np.testing.assert_allclose(
            forest.cut_to_depth(depth).predict(*np.array(pairs).T), expected, rtol=1e-12
        )


def test_forest_table_round_trip(spark):
    trees_df = make_trees_df(spark, STUMP, generate_tree(random.Random(1), 4)).drop(
        "model_name"
    )
    assert Forest.from_table(trees_df).to_table(spark).collect() == trees_df.collect()


def test_rejects_forests_too_large_to_broadcast(spark, monkeypatch):
    with pytest.raises(ValueError, match="between 1 and"):
        Forest.from_table(
            make_trees_df(spark, *[STUMP] * (forest_module.MAX_TREES + 1))
        )
    monkeypatch.setattr(forest_module, "MAX_TREE_NODES", 2)
    with pytest.raises(Exception, match="more than 2 nodes"):
        Forest.from_table(make_trees_df(spark, STUMP))


def test_first_validation_error_determines_request_status(spark):
    cases = {
        ("0", "-5"): ("ok", 1.0),
        ("-0.0", "5"): ("ok", 1.0),
        (" 1e3\n", "5"): ("ok", 9.0),
        ("-0.01", "nan"): ("negative", None),
        ("-inf", "5"): ("negative", None),
        ("nan", "5"): ("not_finite", None),
        ("5", "1e999"): ("not_finite", None),
        ("1d", None): ("not_numeric", None),
        ("-1", ""): ("not_numeric", None),
        (None, "x"): ("missing", None),
    }
    requests_df = make_df(
        spark,
        "predict_requests",
        [make_request(n, 0, "app", *pair) for n, pair in enumerate(cases)],
    )
    scored_df = score_requests(
        requests_df, Forest.from_table(make_trees_df(spark, STUMP))
    )
    expected = [
        (request_id, *response) for request_id, response in enumerate(cases.values())
    ]
    assert_rows(scored_df.select("request_id", "status", "vol_prediction"), expected)


def test_refit_updates_only_leaves_with_samples(spark):
    schema = "vol_moving_avg double, adj_close_rolling_med double, volume double"
    examples_df = create_small_dataframe(
        spark, [(25.0, 0.0, 2.0), (3.0, 0.0, 6.0)], schema
    )
    trees_df = make_trees_df(spark, STUMP)
    refitted_df = update_leaf_values(
        trees_df, estimate_leaf_values(examples_df, trees_df)
    )
    assert (
        refitted_df.collect()
        == make_trees_df(spark, [*STUMP[:2], {"node_value": 4.0}]).collect()
    )


def test_registry_retains_all_models_and_tracks_promoted_model(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    with pytest.raises(LookupError):
        registry.current_name()
    with pytest.raises(LookupError):
        registry.promote("old")
    registry.add("old", make_trees_df(spark, STUMP))
    registry.add("new", make_trees_df(spark, STUMP, STUMP))
    with pytest.raises(FileExistsError):
        registry.add("old", make_trees_df(spark, STUMP))
    for name, tree_count in (("old", 1), ("new", 2), ("old", 1)):
        registry.promote(name)
        assert len(registry.load(registry.current_name()).trees) == tree_count


def test_large_batches_use_lookup_grid_and_match_tree_traversal(spark, monkeypatch):
    rng = random.Random(6)
    forest = Forest.from_table(
        make_trees_df(spark, *(generate_tree(rng, depth) for depth in range(5)))
    )
    thresholds = np.concatenate([forest.thresholds(0), forest.thresholds(1)])
    values = [
        *thresholds,
        *np.nextafter(thresholds, math.inf),
        -math.inf,
        math.inf,
        math.nan,
    ]
    pairs = np.array([rng.choices(values, k=2000) for _ in range(2)])
    expected = sum(tree.node_value[tree.walk(*pairs)] for tree in forest.trees) / 5
    np.testing.assert_array_equal(forest.predict(*pairs), expected)
    monkeypatch.setattr(
        Forest, "leaves", lambda *_: pytest.fail("a later batch went through the trees")
    )
    np.testing.assert_array_equal(forest.predict(*pairs[:, ::-1]), expected[::-1])
