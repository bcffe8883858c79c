"""Pivotal dependent rounding (Deville and Tillé, 1998; Srinivasan, 2001) using only DataFrame functions.

A unit with inclusion probability p has mass p * size. Each step pairs two units and transfers mass between them until
one is full (selected) or empty (rejected), with probabilities that preserve both expectations. The other unit carries
the residual into the next step. Total mass is conserved, so only a group's final residual is rounded independently.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    inline,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from riskloom.llm.corpus import bind_once
from riskloom.runtime import materialize

FAN_IN = 64


def _deterministic_uniform(unit: Column, seed: int, level: int) -> Column:
    """Return a hash-based uniform value in [0, 1) that is stable across runs and task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), lit(level), unit["id"]), 11) / float(
        1 << 53
    )


def _pivotal_step(state: Column, unit: Column, uniform: Column) -> Column:
    residual = state["residual"]
    mass = residual["mass"] + unit["mass"]
    upper = least(residual["size"], mass)
    lower = mass - least(unit["size"], mass)

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        recipient_selected = struct(
            donor.withField("mass", mass - recipient["size"]).alias("residual"),
            concat(state["chosen"], array(recipient["id"])).alias("chosen"),
        )
        donor_rejected = struct(
            recipient.withField("mass", mass).alias("residual"),
            state["chosen"].alias("chosen"),
        )
        return when(mass >= recipient["size"], recipient_selected).otherwise(
            donor_rejected
        )

    residual_is_recipient = uniform * (upper - lower) < residual["mass"] - lower
    return when(residual_is_recipient, transfer_mass(residual, unit)).otherwise(
        transfer_mass(unit, residual)
    )


def _sample_tree_level(candidates: DataFrame, seed: int, level: int) -> DataFrame:
    """Apply pivotal steps to each node's units in order. Return the selected IDs and the residual unit per node."""

    def sample_node(units: Column) -> Column:
        initial = struct(
            units[0].alias("residual"), array().cast("array<long>").alias("chosen")
        )
        rest = F.slice(units, 2, size(units))
        return aggregate(
            rest,
            initial,
            lambda state, unit: _pivotal_step(
                state, unit, _deterministic_uniform(unit, seed, level)
            ),
        )

    nodes = candidates.groupBy("group", "node").agg(
        sort_array(collect_list("unit")).alias("units")
    )
    return materialize(
        nodes.select(
            "group", "node", inline(array(bind_once(col("units"), sample_node)))
        )
    )


def pivotal_sample(units: DataFrame, max_group_rows: int, seed: int) -> DataFrame:
    """Sample from ``units`` (group, id, size, probability, n_rows) and return the selected (group, id) pairs.

    ``id`` is a long that is unique within its group, ``n_rows`` is an upper bound on the group's unit count, and
    ``max_group_rows`` is the maximum ``n_rows``. Each unit is selected with exactly its probability, and a group's
    total selected size differs from its expectation by less than the size of its largest unit. Units are hashed into
    leaves of about ``FAN_IN`` units, and each parent node combines the residuals of ``FAN_IN`` children, so a large
    group only increases the depth of the aggregation tree.
    """
    leaf = pmod(xxhash64(lit(seed), "id"), ceil(col("n_rows") / FAN_IN))
    unit = struct("id", "size", (col("size") * col("probability")).alias("mass"))
    candidates = units.select("group", leaf.alias("node"), unit.alias("unit"))
    selected_dfs, level = [], 0
    while FAN_IN**level < max_group_rows:
        nodes = _sample_tree_level(candidates, seed, level)
        selected_dfs.append(nodes.select("group", explode("chosen").alias("id")))
        candidates = nodes.selectExpr(
            "group", f"node DIV {FAN_IN} AS node", "residual AS unit"
        )
        level += 1
    residual = col("unit")
    selected_residuals = candidates.filter(
        _deterministic_uniform(residual, seed, level) * residual["size"]
        < residual["mass"]
    )
    return reduce(
        DataFrame.unionByName,
        selected_dfs,
        selected_residuals.select("group", "unit.id"),
    )
