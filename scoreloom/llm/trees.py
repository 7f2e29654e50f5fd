"""Decision trees of fitted models as plain Python, as rules and as column expressions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Node:
    """A split (``feature`` at most ``threshold`` goes left) or, without a feature, a leaf with a value."""

    value: float
    feature: int | None = None
    threshold: float = 0.0
    left: Node | None = None
    right: Node | None = None


def read_tree(model) -> Node:
    """The nodes of one fitted tree model with continuous features."""

    def read(node) -> Node:
        if node.subtreeDepth() == 0:
            return Node(node.prediction())
        split = node.split()
        return Node(node.prediction(), split.featureIndex(), split.threshold(), read(node.leftChild()), read(node.rightChild()))

    return read(model._call_java("rootNode"))


#: A condition: feature number, threshold, and whether values up to the threshold meet it.
Rule = frozenset[tuple[int, float, bool]]


def rules(tree: Node, path: Rule = frozenset()) -> Iterator[Rule]:
    """The conjunction of conditions on the way to every node below the root."""
    if path:
        yield path
    if tree.feature is not None:
        yield from rules(tree.left, path | {(tree.feature, tree.threshold, True)})
        yield from rules(tree.right, path | {(tree.feature, tree.threshold, False)})


def rule_column(rule: Rule, features: list[Column]) -> Column:
    """Whether a row meets all conditions."""
    return reduce(and_, (features[i] <= t if upto else features[i] > t for i, t, upto in sorted(rule)))


def tree_column(tree: Node, features: list[Column]) -> Column:
    """The value of the leaf that a row reaches."""
    if tree.feature is None:
        return F.lit(float(tree.value))
    goes_left = features[tree.feature] <= tree.threshold
    return F.when(goes_left, tree_column(tree.left, features)).otherwise(tree_column(tree.right, features))
