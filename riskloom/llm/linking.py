"""Link similar members within groups of any size, without materializing all pairs.

Each group is partitioned into task-sized blocks, and its leader is replicated to every block. Members
connected to the leader form the core and need no further comparison with each other, so a group of
duplicates takes linear time. Each block of non-core members is then compared with every other block,
so no link is missed. Tasks emit one link per member rather than matching pairs. Joins on the group
key are salted unless they can be broadcast.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.frames import aggregate, assign, project
from riskloom.llm.arrays import run_starts
from riskloom.llm.corpus import map_batches
from riskloom.operators.joins import join_lookup
from riskloom.storage import materialize

# Similarity predicate: given a row index and candidate indices in a tile, returns a mask of matching candidates.
type Likeness = Callable[[int, np.ndarray], np.ndarray]

_PASSTHROUGH_COLUMNS = ("grp", "doc_id", "weight", "leader", "blocks")
_CONNECTED_SCHEMA = ", ".join(
    [
        *(f"{name} bigint" for name in (*_PASSTHROUGH_COLUMNS, "root", "reached")),
        "in_core boolean",
    ]
)
_LEADER_TILES_SQL = (
    "transform(if(doc_id = leader, sequence(0L, blocks - 1), array(pmod(xxhash64(doc_id), blocks))), "
    "b -> xxhash64(grp, b))"
)


def spanning_links(
    members_df: DataFrame,
    payloads_df: DataFrame,
    make_matcher: Callable[[pa.RecordBatch], Likeness],
    block_weight: int,
) -> DataFrame:
    """Return ``(doc_id, root)`` links with the same connected components as all similar pairs within groups.

    ``members_df`` has columns ``(grp, doc_id, weight)`` and is read twice. ``block_weight`` is the target
    total weight per block. ``payloads_df`` has ``doc_id`` and the columns that ``make_matcher`` needs to
    build the similarity predicate for a tile, which consists of one or two blocks.
    """

    def link_within_tiles(df: DataFrame, tiles_sql: str) -> DataFrame:
        tiled_df = project(
            df, [*_PASSTHROUGH_COLUMNS, "root"], {"tile": f"explode({tiles_sql})"}
        ).join(payloads_df, "doc_id")
        sorted_df = tiled_df.repartition("tile").sortWithinPartitions("tile", "root")
        return materialize(
            map_batches(
                sorted_df,
                lambda batches: _connect_tiles(batches, make_matcher),
                _CONNECTED_SCHEMA,
            )
        )

    assigned_df = join_lookup(
        members_df,
        materialize(_distinct_groups(members_df, block_weight)),
        ["grp"],
        fact_count="size",
    )
    links_df = latest_df = link_within_tiles(
        assign(assigned_df.filter("leader IS NOT NULL"), {"root": "doc_id"}),
        _LEADER_TILES_SQL,
    )
    unfinished_df = _unfinished(latest_df, block_weight)

    # The initial leader has the smallest doc_id. If several non-core blocks remain, retry with the best-connected member.
    new_leaders_df = unfinished_df.filter("open > 1 AND NOT hub.leads").selectExpr(
        "grp", "hub.doc_id AS successor"
    )
    if not new_leaders_df.isEmpty():
        joined_df = join_lookup(latest_df, new_leaders_df, ["grp"])
        reassigned_df = assign(
            joined_df.filter("successor IS NOT NULL"), {"leader": "successor"}
        )
        relinked_df = link_within_tiles(
            reassigned_df.dropDuplicates(["grp", "doc_id"]), _LEADER_TILES_SQL
        )
        links_df = links_df.union(relinked_df)
        latest_df = (
            joined_df.filter("successor IS NULL").drop("successor").union(relinked_df)
        )
        unfinished_df = _unfinished(latest_df, block_weight)

    if not unfinished_df.isEmpty():
        # Hash non-core members into the first `open` blocks and pair those with every block; skip core-to-core pairs.
        block_sql = "if(in_core, open + pmod(xxhash64(doc_id), blocks), pmod(xxhash64(doc_id), open))"
        paired_blocks_sql = "sequence(0L, if(in_core, open, open + blocks) - 1)"
        pair_tiles_sql = f"transform({paired_blocks_sql}, b -> xxhash64(grp, least(b, block), greatest(b, block)))"
        non_leaders_df = join_lookup(
            latest_df.filter("doc_id != leader"), unfinished_df.drop("hub"), ["grp"]
        ).filter("open > 0")
        links_df = links_df.union(
            link_within_tiles(
                assign(non_leaders_df, {"block": block_sql}), pair_tiles_sql
            )
        )
    return links_df.select("doc_id", "root")


def _distinct_groups(members_df: DataFrame, block_weight: int) -> DataFrame:
    """Return groups with more than one member, deduplicating those with identical membership."""
    num_blocks_sql = f"least(ceil(sum(weight) / {block_weight}), count(*))"
    agg_exprs = {"size": "count(*)", "leader": "min(doc_id)", "blocks": num_blocks_sql}
    agg_exprs |= {
        "members_xor": "bit_xor(xxhash64(doc_id))",
        "members_sum": "sum(hash(doc_id))",
    }
    groups_df = aggregate(members_df, ["grp"], agg_exprs).filter("size > 1")
    return aggregate(groups_df, agg_exprs, {"grp": "min(grp)"}).select(
        "grp", "size", "leader", "blocks"
    )


def _unfinished(links_df: DataFrame, block_weight: int) -> DataFrame:
    """Return the multi-block groups that still have non-core members.

    ``open`` is the number of blocks those members need, and ``hub`` is the group's best-connected member.
    """
    agg_exprs = {
        "open": f"least(ceil(sum(if(in_core, 0, weight)) / {block_weight}), count_if(NOT in_core))",
        "hub": "max(struct(reached, doc_id = leader AS leads, doc_id))",
    }
    return materialize(
        aggregate(links_df.filter("blocks > 1"), ["grp"], agg_exprs).filter("open > 0")
    )


def _connect_tiles(
    batches: Iterable[pa.RecordBatch],
    make_matcher: Callable[[pa.RecordBatch], Likeness],
) -> Iterator[dict]:
    for batch in _rebatch_by_tile(batches):
        roots = batch["root"].to_numpy().copy()
        match_counts = np.zeros(len(batch), int)
        in_core = np.zeros(len(batch), bool)
        is_leader = batch["doc_id"].to_numpy() == batch["leader"].to_numpy()
        for tile in starmap(
            slice, pairwise([*run_starts(batch["tile"].to_numpy()), len(batch)])
        ):
            match_counts[tile] = _propagate_roots(
                roots[tile], make_matcher(batch[tile])
            )
            in_core[tile] = (
                is_leader[tile].any()
                and roots[tile] == roots[tile][is_leader[tile].argmax()]
            )
        yield {name: batch[name] for name in _PASSTHROUGH_COLUMNS} | {
            "root": roots,
            "reached": match_counts,
            "in_core": in_core,
        }


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by tile so that no tile is split across batches."""
    buffer = []
    for batch in batches:
        last_tile_start = run_starts(batch["tile"].to_numpy())[-1]
        if last_tile_start or (buffer and buffer[-1]["tile"][-1] != batch["tile"][0]):
            yield pa.concat_batches([*buffer, batch.slice(0, last_tile_start)])
            buffer = []
        buffer.append(batch.slice(last_tile_start))
    if buffer:
        yield pa.concat_batches(buffer)


def _propagate_roots(roots: np.ndarray, is_similar: Likeness) -> np.ndarray:
    """Assign each row its smallest reachable root in place, and return the number of new matches found per row.

    ``roots`` must be sorted in ascending order. Rows with equal roots are already connected, and each row
    is compared only with unvisited rows.
    """
    unvisited = np.arange(len(roots))
    match_counts = np.zeros(len(roots), int)
    while len(unvisited) > 1:
        root = roots[unvisited[0]]
        is_match = roots[unvisited] == root
        frontier = unvisited[is_match].tolist()
        unvisited = unvisited[~is_match]
        while frontier and unvisited.size:
            is_match = is_similar(row := frontier.pop(), unvisited)
            roots[unvisited[is_match]], match_counts[row] = root, np.count_nonzero(
                is_match
            )
            frontier += unvisited[is_match].tolist()
            unvisited = unvisited[~is_match]
    return match_counts
