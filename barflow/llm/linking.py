"""Connected components of matching nodes within each group, without materializing all pairs.

Each task compares the members of a cell, skips those already known to be connected, and emits a spanning forest.
A group that fits in one tile is a single cell. Larger groups take two passes:

1. The group is hash-partitioned into tiles, and a small sample of its members is replicated to every tile. This
   connects a large set of mutually matching members at linear cost.
2. *Outliers*, the members outside the group's largest component, are compared with all other members, one pair of
   tiles at a time. This misses no link, and is also linear as long as the outliers fit in one tile. A group with
   more outliers is first split by a caller-supplied function.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.tasks import map_rows, sorted_distinct
from barflow.operators.components import connected_components
from barflow.operators.skew import lookup_join
from barflow.session import Setting, materialize

# Target total load per tile. A typical member has a load of one.
TILE_LOAD = Setting("spark.barflow.llm.tileLoad", 1000)

# Approximate number of members of a large group that are replicated to all of its tiles.
_VISITORS = 12
_MEMBERSHIP_COLUMNS = ("group", "group_load", "node", "load")

# Takes one sequence per payload column of a cell. Returns a function that filters candidates to a member's matches.
Matcher = Callable[..., Callable[[int, np.ndarray], np.ndarray]]


def _build_spanning_forests(
    matcher: Matcher, rows: Iterator[tuple]
) -> Iterator[tuple[int, int]]:
    """Yield links between labels that connect each probing member to all matching probed members in its cell."""
    for _, cell_rows in groupby(rows, itemgetter(0)):
        _, labels, probing, probed, *payload = zip(*cell_rows)
        labels = np.array(labels)
        pending = np.array(probed)
        find_matches = matcher(*payload)
        for member in np.flatnonzero(probing):
            pending[member] = False
            member_label = int(labels[member])
            candidates = np.flatnonzero(pending & (labels != member_label))
            if len(candidates) and len(
                matched_labels := sorted_distinct(
                    labels[find_matches(member, candidates)]
                )
            ):
                labels[np.isin(labels, matched_labels)] = member_label
                yield from ((member_label, label) for label in matched_labels.tolist())


def _hash_bucket(choices: Column, seed: int = 0) -> Column:
    """Return a deterministic bucket in ``[0, choices)`` for each member of a group."""
    return F.pmod(F.xxhash64("group", "node", F.lit(seed)), choices)


def _assign_first_pass_cells(members: DataFrame, tile_load: int) -> DataFrame:
    """Assign members to first-pass cells, replicating a sample to every tile of their group."""
    num_tiles = F.ceil(F.col("group_load") / tile_load)
    is_replicated = _hash_bucket(F.col("group_load"), seed=1) < _VISITORS * F.col(
        "load"
    )
    tile_ids = F.when(is_replicated, F.sequence(F.lit(0), num_tiles - 1)).otherwise(
        F.array(_hash_bucket(num_tiles))
    )
    return members.withColumn("tile", F.explode(tile_ids)).withColumns(
        {
            "cell": F.xxhash64("group", "tile"),
            "label": F.col("node"),
            "probing": F.lit(True),
            "probed": F.lit(True),
        }
    )


def _tile_pairs(labelled: DataFrame, tile_load: int) -> DataFrame:
    """Assign members to second-pass cells. Outliers fill the first tiles, and the ``largest`` component the rest."""
    is_outlier = F.col("label") != F.col("largest.label")
    outlier_tiles = F.ceil(F.col("stray_load") / tile_load)
    main_tiles = F.ceil(F.col("largest.load") / tile_load)
    own_tile = F.when(is_outlier, _hash_bucket(outlier_tiles)).otherwise(
        outlier_tiles + _hash_bucket(main_tiles)
    )
    paired_tiles = F.sequence(
        F.lit(0), outlier_tiles + F.when(is_outlier, main_tiles).otherwise(0) - 1
    )
    cell = F.xxhash64("group", F.least(own_tile, "tile"), F.greatest(own_tile, "tile"))
    return labelled.withColumn("tile", F.explode(paired_tiles)).withColumns(
        {
            "cell": cell,
            "probing": own_tile <= F.col("tile"),
            "probed": own_tile >= F.col("tile"),
        }
    )


def _find_links_in_cells(
    cells: DataFrame, members: DataFrame, matcher: Matcher
) -> DataFrame:
    payload_columns = [
        name for name in members.columns if name not in _MEMBERSHIP_COLUMNS
    ]
    partitioned = cells.select(
        "cell", "label", "probing", "probed", *payload_columns
    ).repartition("cell")
    return map_rows(
        partitioned.sortWithinPartitions("cell"),
        partial(_build_spanning_forests, matcher),
        "a bigint, b bigint",
    )


def find_links_in_tiles(members: DataFrame, matcher: Matcher) -> DataFrame:
    """Return the spanning links of the first pass, which are complete for groups that fit in one tile.

    ``members`` has the integer columns ``group``, ``node``, ``load`` (the node's relative size in memory) and
    ``group_load`` (the group's total). All other columns are passed to ``matcher`` as the payload.
    """
    return _find_links_in_cells(
        _assign_first_pass_cells(members, TILE_LOAD.get(members.sparkSession)),
        members,
        matcher,
    )


def find_matching_components(
    members: DataFrame,
    matcher: Matcher,
    take_apart: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the ``component`` label of each ``node`` that matches another node in its ``group``.

    ``members`` is as for :func:`find_links_in_tiles`, without ``group_load``, and each node must be in only one group.
    ``take_apart`` receives the members of some groups and returns each node's subgroup. It may omit nodes without a
    match, but must keep matching nodes together.
    """
    tile_load = TILE_LOAD.get(members.sparkSession)
    columns = members.columns
    members = materialize(members)
    members = lookup_join(
        members,
        members.groupBy("group").agg(F.sum("load").alias("group_load")),
        ["group"],
    )
    components = connected_components(find_links_in_tiles(members, matcher))

    large_groups = members.filter(F.col("group_load") > tile_load)
    labelled = large_groups.join(components, "node", "left").withColumn(
        "label", F.coalesce("component", "node")
    )
    unresolved_groups = materialize(
        labelled.groupBy("group", "label")
        .agg(F.sum("load").alias("load"))
        .groupBy("group")
        .agg(
            F.max(F.struct("load", "label")).alias("largest"),
            (F.sum("load") - F.max("load")).alias("stray_load"),
        )
        .filter("stray_load > 0")
    )
    max_outlier_load = unresolved_groups.agg(F.max("stray_load")).first()[0]
    if max_outlier_load is None:
        return components

    labelled = lookup_join(labelled, unresolved_groups, ["group"])
    if take_apart and max_outlier_load > tile_load:
        remaining = materialize(labelled.select(*columns))
        regrouped = remaining.drop("group").join(
            take_apart(remaining).toDF("node", "group"), "node"
        )
        extra_links = find_matching_components(regrouped, matcher)
    else:
        extra_links = _find_links_in_cells(
            _tile_pairs(labelled, tile_load), members, matcher
        )
    return connected_components(components.union(extra_links))
