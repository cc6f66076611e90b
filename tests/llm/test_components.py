import random

import numpy as np

from lobbyledger.llm.components import label_components, merge_labels


def test_labels_connected_components_in_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(-100, 100), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(900, leaf) for leaf in range(500, 600)],
        (7000, 7000),
    ]
    expected = {**dict.fromkeys(chain, min(chain)), 900: 500, 7000: 7000, 7001: 7001}
    expected |= dict.fromkeys(range(500, 600), 500)
    nodes_df = spark.createDataFrame([(node,) for node in expected], "node long")
    result_df = label_components(
        nodes_df, spark.createDataFrame(edges * 2, "left long, right long")
    )
    assert dict(result_df.collect()) == expected


def test_merge_labels_accumulates_across_calls():
    labels = np.arange(7)
    merge_labels(labels, np.array([6, 4, 2]), np.array([5, 5, 1]))
    merge_labels(labels, np.array([6]), np.array([2]))
    assert labels.tolist() == [0, 1, 1, 3, 1, 1, 1]
