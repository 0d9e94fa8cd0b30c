"""In-memory reference implementations of the iterative algorithms."""

import numpy as np


def reference_connected_components(edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {}
    for a, b in edges:
        smaller, larger = sorted(
            (
                component_by_node.setdefault(a, {a}),
                component_by_node.setdefault(b, {b}),
            ),
            key=len,
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in component_by_node.items()}


def reference_pagerank(nodes: list, edge_weights: dict, damping: float = 0.85) -> dict:
    transitions = np.array(
        [
            [edge_weights.get((source, target), 0) for target in nodes]
            for source in nodes
        ],
        float,
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    n_nodes = len(nodes)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(n_nodes) - damping * transitions.T,
                np.full(n_nodes, (1 - damping) / n_nodes),
            ),
        )
    )


def huber_gradient(
    x, y, intercept: float, slope: float, threshold: float
) -> list[float]:
    """Return the negative gradient of the mean Huber loss, in units of the threshold. It is zero at the optimum."""
    clipped_residuals = np.clip(
        (np.asarray(y) - intercept - slope * np.asarray(x)) / threshold, -1, 1
    )
    return [clipped_residuals.mean(), (clipped_residuals * x).mean()]
