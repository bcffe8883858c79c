"""Mix sources to target weights by upsampling and downsampling whole documents, using only DataFrame functions."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from riskloom.llm.corpus import (
    WORD_PATTERN,
    prepare_join_side,
    split_join_candidates,
    text_or_empty,
    join_group_stats,
)
from riskloom.llm.pivotal import pivotal_sample
from riskloom.runtime import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. The ``None`` key matches the null source."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default)))
    )


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        index_columns = {
            "part": spark_partition_id(),
            "serial": monotonically_increasing_id(),
        }
        sorted_sources = materialize(
            sources.orderBy(asc_nulls_last("source")).withColumns(index_columns)
        )
        # One row per partition, which bounds the size of both the window and the broadcast.
        partition_stats = sorted_sources.groupBy("part").agg(
            count("*").alias("n"), F.min("serial").alias("first")
        )
        n_preceding = F.sum("n").over(Window.orderBy("part")) - col("n")
        offsets = partition_stats.select(
            "part", (n_preceding - col("first")).alias("shift")
        )
        weight = lit([float(weight) for weight in weights])[
            (col("serial") + col("shift")) % len(weights)
        ]
        return sorted_sources.join(broadcast(offsets), "part").select(
            *sources.columns, weight.alias("weight")
        )

    return assign_weights


def _allocate_budget(sources: DataFrame, budget: float, max_copies: float) -> Column:
    """Allocate ``budget`` by weight, redistributing the excess until no source exceeds its cap (water-filling)."""
    cap = col("source_size") * float(max_copies)
    weight = col("weight")
    budget_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = cap < weight * budget_per_weight
        n_capped, capped_total, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return least(cap, weight * budget_per_weight)
        budget_per_weight = max(
            budget_per_weight, (budget - (capped_total or 0)) / uncapped_weight
        )
        prev_n_capped = n_capped


def _sampling_unit_columns() -> list[Column]:
    """Return the sampling unit's key columns, source and id. The struct makes the source a null-safe join key."""
    unit_id = coalesce(col("doc_id").cast("long"), xxhash64(text_or_empty()))
    return [struct("source").alias("source_key"), unit_id.alias("id")]


@dataclass(frozen=True)
class Mix:
    """The number of copies to sample of each document in a corpus.

    A document's size is its word count. It is sampled target / source_size times, rounded up or down by pivotal
    sampling, which is unbiased for every document and within one document of the target for every source. The sample
    depends only on the rows and the seed. Null is treated as a separate source. Rows with the same id and source are
    rounded together, as are rows with a null id and the same source and text. A document with no words contributes
    nothing to a target and is always rounded down.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    rounded_up: DataFrame

    @classmethod
    def draw(
        cls,
        docs: DataFrame,
        weight_fn: WeightFunction,
        volume: float = 1.0,
        max_copies: int = 2,
        seed: int = 42,
    ) -> "Mix":
        """Allocate ``volume`` times the corpus size across sources, capping each at ``max_copies`` times its own size.

        If the caps of the sources with positive weight sum to less than that budget, the mix is limited to the caps.
        """
        size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
        sizes = materialize(
            docs.select("doc_id", *_sampling_unit_columns(), size.alias("size"))
        )
        totals = sizes.groupBy("source_key").agg(
            F.sum("size").alias("source_size"), count("*").alias("n_rows")
        )
        weighted = weight_fn(totals.withColumn("source", col("source_key.source")))
        sources = materialize(
            weighted.withColumn("group", monotonically_increasing_id())
        )
        n_words, max_rows, min_weight = sources.agg(
            F.sum("source_size"), F.max("n_rows"), F.min("weight")
        ).first()
        if min(volume, max_copies, min_weight or 0) < 0:
            raise ValueError("volume, max_copies and weights cannot be negative")
        sources = sources.withColumn(
            "target", _allocate_budget(sources, volume * (n_words or 0), max_copies)
        )
        sources = sources.withColumn(
            "rate", coalesce(try_divide("target", "source_size"), lit(0.0))
        )

        with_rates = join_group_stats(sizes, sources, "source_key").withColumn(
            "probability", col("rate") % 1
        )
        fractional = with_rates.filter("probability > 0 AND size > 0")
        units = fractional.groupBy("group", "id", "probability", "n_rows").agg(
            F.sum("size").alias("size")
        )
        return cls(
            docs,
            sizes,
            sources,
            prepare_join_side(pivotal_sample(units, max_rows or 0, seed)),
        )

    def _with_copies(self, df: DataFrame) -> DataFrame:
        candidates, rounded_down = split_join_candidates(
            join_group_stats(df, self.sources, "source_key"), self.rounded_up, "id"
        )
        flagged = candidates.join(
            self.rounded_up.withColumn("extra", lit(1)), ["group", "id"], "left"
        )
        flagged = flagged.unionByName(rounded_down, allowMissingColumns=True)
        return flagged.withColumn(
            "copies", (floor("rate") + coalesce("extra", lit(0))).cast("int")
        )

    def report(self) -> DataFrame:
        """Return doc_id, size, source_size, target, taken (words across all copies), source and copies for each row."""
        columns = (
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "source",
            "copies",
        )
        return self._with_copies(self.sizes).selectExpr(*columns)

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with each input row unchanged and emitted once per sampled copy."""
        with_copies = self._with_copies(
            self.docs.select(*_sampling_unit_columns(), struct("*").alias("row"))
        )
        return with_copies.select(
            "row", explode(array_repeat(lit(0), col("copies")))
        ).select("row.*")
