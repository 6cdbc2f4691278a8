"""Count item co-occurrences in large groups using bounded tiles, without enumerating every pair.

Items in exactly the same groups form an equivalence class, called a *kind*, with one representative item. Kinds are
numbered in order of their lowest item and split into blocks. Each pair of blocks that share a group forms a tile.
Its task accumulates a small count matrix and returns only a caller-defined summary, such as each row's top columns.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions import exprs
from tillhouse.functions.fingerprints import multiset_fingerprint
from tillhouse.operators.balance import skew_join, repartition_for_fanout
from tillhouse.operators.ordered import with_row_number
from tillhouse.session import distribute_package
from tillhouse.sources.scratch import materialize

KINDS_PER_BLOCK = 1024


class TileAxis(NamedTuple):
    """The kinds along one tile axis, with their item counts (`sizes`) and minimum shared group counts (`needs`)."""

    kinds: np.ndarray
    sizes: np.ndarray
    needs: np.ndarray


class OverlapIndex(NamedTuple):
    """`members` maps each `item` to its `kind`, and `incidences` maps each kind to every `group` containing it."""

    members: DataFrame
    incidences: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Build the index from `group`, `item` and the item's threshold `need`. Different thresholds give different kinds."""
        df = materialize(df.distinct())
        fingerprints = df.groupBy("item", "need").agg(
            multiset_fingerprint("group", "need").alias("mark")
        )
        kinds = materialize(
            fingerprints.groupBy("mark").agg(
                *exprs("min(item) AS lowest", "count(*) AS size")
            )
        )
        members = skew_join(
            fingerprints, with_row_number(kinds, ["lowest"], "kind", start=0), "mark"
        )
        members = materialize(
            members.selectExpr("* EXCEPT (mark)", "mark.size AS groups")
        )
        incidences = skew_join(
            df, members.filter("item = lowest").select("item", "kind", "size"), "item"
        )
        return cls(members, materialize(incidences.drop("item"), replacing=df))

    def added_to(self, pairs: DataFrame) -> DataFrame:
        """Add `in_large`, the number of indexed groups shared by each pair of items `low` and `high`."""
        enriched = pairs
        for side in ("low", "high"):
            kinds = self.members.selectExpr(
                f"item AS {side}", f"struct(groups, kind) AS {side}_kind"
            )
            enriched = skew_join(enriched, kinds, side, "left")
        # Sort so that the kind with fewer groups drives the lookup.
        kinds_expr = "if(low_kind IS NULL OR high_kind IS NULL, NULL, sort_array(array(low_kind, high_kind)).kind) AS kinds"
        enriched = materialize(enriched.selectExpr(*pairs.columns, kinds_expr))
        shared_counts = (
            enriched.select("kinds")
            .distinct()
            .join(self.incidences, expr("kind = kinds[0]"))
            .selectExpr("kinds", "group", "kinds[1] AS kind")
            .join(self.incidences, ["group", "kind"], "semi")
            .groupBy("kinds")
            .agg(expr("count(*) AS in_large"))
        )
        return (
            skew_join(enriched, shared_counts, "kinds", "left")
            .drop("kinds")
            .fillna(0, "in_large")
        )

    def by_tile(
        self,
        summarize: Callable[[np.ndarray, TileAxis, TileAxis], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply `summarize` to each tile's counts, row axis and column axis. Each pair of kinds appears in both orders."""
        width = KINDS_PER_BLOCK

        def aggregate_tile(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((width, width), np.int64)
            metadata = np.zeros((2, len(TileAxis._fields), width), np.int64)

            def register_entries(axis: int, entries: pa.ListScalar) -> np.ndarray:
                fields = np.stack(
                    [field.to_numpy() for field in entries.values.flatten()]
                )
                metadata[axis][:, fields[0] % width] = fields
                return fields[0] % width

            for batch in batches:
                for rows, columns in zip(batch["rows"], batch["columns"]):
                    counts[
                        np.ix_(register_entries(0, rows), register_entries(1, columns))
                    ] += 1
            present = metadata[:, 1] > 0
            yield summarize(
                counts[np.ix_(*present)],
                *(
                    TileAxis(*axis_data[:, mask])
                    for axis_data, mask in zip(metadata, present)
                ),
            )

        distribute_package(self.members.sparkSession)
        entries = expr("collect_list(struct(kind, size, need)) AS columns")
        blocks = self.incidences.groupBy("group", expr(f"kind DIV {width} AS y")).agg(
            entries
        )
        tiles = skew_join(blocks.toDF("group", "x", "rows"), blocks, "group")
        return (
            repartition_for_fanout(tiles, "x", "y")
            .groupBy("x", "y")
            .applyInArrow(aggregate_tile, schema)
        )
