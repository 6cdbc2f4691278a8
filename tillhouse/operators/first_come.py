"""First-come, first-served resource allocation with all-or-nothing claims.

Claimants are processed in priority order. A claimant wins if no earlier winner holds any of its resources, and
otherwise gets none. Each outcome can depend on the previous one, so a single window function cannot compute it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from math import ceil
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions import exprs
from tillhouse.operators.chains import resolve_chain_ends
from tillhouse.operators.ranking import top_per_group
from tillhouse.operators.slices import range_slice_id
from tillhouse.sources.scratch import materialize, release

CLAIMS_PER_BLOCK = 50_000


def resolve_claims(
    claims: DataFrame,
    priority_cols: Sequence[str],
    resource_cols: Sequence[str],
    claims_per_block: int = CLAIMS_PER_BLOCK,
) -> DataFrame:
    """Return the `priority_cols` of the winning claimants, given one row per claimant and resource.

    `priority_cols` both identify and order the claimants. A claimant that ranks first for all its resources
    wins immediately and its competitors lose, which resolves most claimants with aggregates and joins. Simple
    conflict chains are resolved by pointer jumping, in a number of passes logarithmic in the chain length.
    More complex conflicts are range-partitioned into blocks by priority, and each task resolves what it can
    within its block. If over half the claims remain unresolved, their earlier half is resolved before the
    later half, so each claim is rewritten only a logarithmic number of times.
    """
    resolver = _ClaimResolver(
        list(priority_cols), list(resource_cols), claims_per_block
    )
    claims = claims.select(*priority_cols, *resource_cols)
    initial_winners = materialize(resolver.first_in_every_line(claims))
    return reduce(
        DataFrame.union,
        resolver.settle(materialize(resolver.still_open(claims, initial_winners))),
        initial_winners,
    )


@dataclass(frozen=True)
class _ClaimResolver:
    turn: list[str]
    resource: list[str]
    claims_per_block: int

    @property
    def _claimant(self) -> str:
        return f"struct({', '.join(self.turn)})"

    def settle(self, claims: DataFrame) -> Iterator[DataFrame]:
        """Yield DataFrames of winners. `claims` must be materialized and not conflict with any outside winner."""
        claim_count = claims.count()
        while claim_count > self.claims_per_block:
            confirmed = self._sure_by_block(
                claims, ceil(claim_count / self.claims_per_block)
            ).union(self._along_chains(claims))
            yield (winners := materialize(confirmed.distinct()))
            claims = materialize(self.still_open(claims, winners), replacing=claims)
            if (remaining := claims.count()) > max(
                claim_count // 2, self.claims_per_block
            ):
                earlier_winners = list(
                    self.settle(
                        materialize(
                            claims.where(range_slice_id(claims, self.turn, 16) < 8)
                        )
                    )
                )
                yield from earlier_winners
                known_winners = reduce(DataFrame.union, earlier_winners, winners)
                claims = materialize(
                    self.still_open(claims, known_winners), replacing=claims
                )
                remaining = claims.count()
            claim_count = remaining
        if claim_count:
            yield materialize(self._sure_by_block(claims, 1))
        release(claims)

    def still_open(self, claims: DataFrame, winners: DataFrame) -> DataFrame:
        """Return the unresolved claims, excluding winners and claimants that request a resource held by a winner."""
        allocated = claims.join(winners, self.turn, "semi").select(*self.resource)
        return claims.join(
            claims.join(allocated, self.resource, "semi").select(*self.turn),
            self.turn,
            "anti",
        )

    def first_in_every_line(self, claims: DataFrame) -> DataFrame:
        first_claimants = claims.groupBy(*self.resource).agg(
            expr(f"min({self._claimant}) AS head")
        )
        deltas = claims.selectExpr(*self.turn, "1 AS waiting").union(
            first_claimants.selectExpr("head.*", "-1")
        )
        return (
            deltas.groupBy(*self.turn)
            .agg(expr("sum(waiting) AS waiting"))
            .where("waiting = 0")
            .drop("waiting")
        )

    def _along_chains(self, claims: DataFrame) -> DataFrame:
        """Return alternate claimants in conflict chains: one with a single earlier competitor wins iff that one loses."""
        top_two = top_per_group(
            claims, self.resource, ", ".join(self.turn), 2, "place"
        ).selectExpr(
            f"{self._claimant} AS claimant",
            "-1 AS waiting",
            f"if(place = 2, min({self._claimant}) OVER (PARTITION BY {', '.join(self.resource)}), NULL) AS rival",
        )
        chain_nodes = materialize(
            top_two.union(claims.selectExpr(self._claimant, "1", "NULL"))
            .groupBy("claimant")
            .agg(
                *exprs(
                    "sum(waiting) = 0 AND min(rival) <=> max(rival) AS simple",
                    "min(rival) AS rival",
                )
            )
            .where("simple")
            .drop("simple")
        )
        roots = chain_nodes.where("rival IS NULL").select("claimant")
        edges = chain_nodes.where("rival IS NOT NULL")
        two_hop_edges = materialize(
            edges.join(edges.toDF("rival", "next_rival"), "rival")
        )
        even_depth_nodes = resolve_chain_ends(
            two_hop_edges, "claimant", "next_rival"
        ).join(roots.toDF("end_node"), "end_node", "semi")
        return roots.union(even_depth_nodes.select("claimant")).select("claimant.*")

    def _sure_by_block(self, claims: DataFrame, num_blocks: int) -> DataFrame:
        """Return the claimants that win regardless of the outcome of earlier blocks."""
        priority_cols = self.turn
        resource_cols = self.resource

        def resolve_block(pdf: pd.DataFrame) -> pd.DataFrame:
            pdf = pdf.sort_values(priority_cols)
            claimants, resources = (
                pdf[cols].itertuples(index=False, name=None)
                for cols in (priority_cols, resource_cols)
            )
            allocated, contested, winners = set(), set(), []
            for claimant, claimant_rows in groupby(
                zip(claimants, resources, pdf["wanted_earlier"]), itemgetter(0)
            ):
                _, requested, requested_earlier = zip(*claimant_rows)
                if not allocated.isdisjoint(requested):
                    continue
                if any(requested_earlier) or not contested.isdisjoint(requested):
                    contested.update(requested)
                else:
                    allocated.update(requested)
                    winners.append(claimant)
            return pd.DataFrame(winners, columns=priority_cols)

        with_block = claims.withColumn(
            "block", range_slice_id(claims, priority_cols, num_blocks)
        )
        first_blocks = with_block.groupBy(*resource_cols).agg(
            expr("min(block) AS block"), expr("true AS opens")
        )
        flagged = with_block.join(
            first_blocks, [*resource_cols, "block"], "left"
        ).selectExpr(
            "block", *priority_cols, *resource_cols, "opens IS NULL AS wanted_earlier"
        )
        return flagged.groupBy("block").applyInPandas(
            resolve_block, claims.select(*priority_cols).schema
        )
