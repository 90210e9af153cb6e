"""Co-locate rows that share a token in tasks of bounded size, without enumerating candidate pairs.

Each row points to the highest-ranked row it shares a token with, and is assigned to the cell of the leader reached by
following those pointers. A group of near-duplicates therefore becomes one cell, however many tokens its rows share.
Cells are split into blocks, and two blocks form a tile if their cells have a token in common. Two rows with a common
token are thus compared in exactly one tile.

The exception is the core of a cell too large for one block: rows so similar to the leader that the caller does not
need to compare them. Core rows are never compared with each other, so a huge group of near-duplicates has linear cost.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.execution import materialize
from oddsmith.llm.arrays import run_offsets, rebatch_by_key

BLOCK_ROWS = 1024
BLOCK_BYTES = 1 << 22
# Rounds of pointer jumping to the leader's leader. Affects the number of cells, never which pairs are compared.
_PROMOTION_ROUNDS = 3


def choose_leaders(postings: DataFrame) -> DataFrame:
    """Return each key's ``leader`` and shared ``tokens``, given materialized (``key``, ``token``, ``rank``) rows.

    Keys that share no token are omitted.
    """
    shared_tokens = materialize(
        postings.groupBy("token").count().where("count > 1").select("token")
    )
    postings = materialize(postings.join(shared_tokens, "token"))
    token_leaders = materialize(
        postings.groupBy("token").agg(F.max(F.struct("rank", "key")).alias("head"))
    )
    by_key = postings.join(token_leaders, "token").groupBy("key")
    assignments = materialize(
        by_key.agg(
            F.max("head")["key"].alias("leader"),
            F.collect_list("token").alias("tokens"),
        )
    )
    for _ in range(_PROMOTION_ROUNDS):
        parent_links = assignments.where("key != leader").selectExpr(
            "key AS leader", "leader AS above"
        )
        reassigned = assignments.join(parent_links, "leader", "left").withColumn(
            "leader", F.coalesce("above", "leader")
        )
        assignments = materialize(reassigned.drop("above"))
    return assignments


class Tiles:
    """Comparison tiles over ``members``: ``choose_leaders`` rows with a ``payload`` struct and its size in ``bytes``.

    ``is_core`` receives the payloads of a row and its leader. ``placed`` holds the members with a ``core`` flag added.
    """

    def __init__(self, members: DataFrame, is_core: Callable[[Column, Column], Column]):
        members = materialize(members)
        num_blocks = F.ceil(
            F.sum(F.greatest(F.col("bytes") / BLOCK_BYTES, F.lit(1 / BLOCK_ROWS)))
        ).alias("blocks")
        oversized_cells = (
            members.groupBy(F.col("leader").alias("key"))
            .agg(num_blocks)
            .where("blocks > 1")
        )
        leader_payloads = materialize(
            members.join(oversized_cells, "key").selectExpr(
                "key AS leader", "payload AS head"
            )
        )
        if leader_payloads.isEmpty():
            self.placed = members.withColumn("core", F.lit(False))
        else:
            core_flag = F.when(
                F.col("head").isNotNull(), is_core(F.col("payload"), F.col("head"))
            ).otherwise(False)
            self.placed = materialize(
                members.join(leader_payloads, "leader", "left")
                .withColumn("core", core_flag)
                .drop("head")
            )
        self._members = self.placed.withColumn(
            "cell", F.concat_ws(" ", "leader", "core")
        )
        cell_sizes = self._members.groupBy("cell").agg(num_blocks)
        cell_tokens = self._members.select(
            "cell", "core", F.explode("tokens").alias("token")
        ).distinct()
        postings = materialize(cell_tokens.join(cell_sizes, "cell"))
        other_postings = postings.selectExpr(
            "token", "cell AS other", "blocks AS other_blocks"
        )
        cell_pairs = postings.join(other_postings, "token").where(
            "cell != other OR NOT core"
        )
        self._partners = materialize(
            cell_pairs.select("cell", "blocks", "other", "other_blocks").distinct()
        )

    def apply(
        self,
        compare: Callable[[pa.RecordBatch, int], dict[str, np.ndarray]],
        schema: str,
    ) -> DataFrame:
        """Run ``compare`` on every tile and return its output columns as a DataFrame.

        ``compare`` receives a batch with ``key`` and the payload fields, and the row count of the first block. The
        remaining rows belong to the second block. If there are none, it should compare the first block with itself.
        """
        replicated = self._members.join(self._partners, "cell")
        replicated = replicated.withColumn(
            "visited", F.explode(F.expr("sequence(0, other_blocks - 1)"))
        )
        block_id = F.concat_ws(" ", "cell", F.pmod(F.xxhash64("key"), F.col("blocks")))
        other_block_id = F.concat_ws(" ", "other", "visited")
        tile_id = F.concat_ws(
            " ", F.least(block_id, other_block_id), F.greatest(block_id, other_block_id)
        )
        side = (
            F.when(block_id < other_block_id, -1)
            .when(block_id > other_block_id, 1)
            .otherwise(0)
        )
        partitioned = replicated.select(
            tile_id.alias("tile"), side.alias("side"), "key", "payload.*"
        ).repartition("tile")

        def compare_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_key(batches, "tile"):
                sides, results = batch["side"].to_numpy(), []
                for start, stop in pairwise(
                    run_offsets(batch["tile"].dictionary_encode().indices.to_numpy())
                ):
                    # A nonzero sum means that one of the tile's two blocks is empty.
                    if stop - start > 1 and sides[start] + sides[stop - 1] == 0:
                        results.append(
                            compare(
                                batch[start:stop],
                                np.count_nonzero(sides[start:stop] <= 0),
                            )
                        )
                if results:
                    yield pa.record_batch(
                        {
                            name: np.concatenate([r[name] for r in results])
                            for name in results[0]
                        }
                    )

        return partitioned.sortWithinPartitions("tile", "side", "key").mapInArrow(
            compare_tiles, schema
        )
