import re

import numpy as np
import pytest

from riskloom.llm import jobs, pivotal
from riskloom.llm.jobs_sql import SOURCE_TARGETS
from riskloom.llm.mixing import Mix, named_weights
from tests.support import as_pandas, assert_same_rows, get_query_plan, run_sql


def test_targets_match_reference_sql_and_are_met_within_one_document(spark, odd_data):
    mix = jobs.source_mix(spark, odd_data)
    assert_same_rows(
        mix.select("doc_id", "size", "source_size", "target"),
        run_sql(SOURCE_TARGETS, odd_data),
    )
    assert not re.search("Python|Arrow|Pandas", get_query_plan(mix))
    rows = as_pandas(mix)
    sampling_rate = (rows.target / rows.source_size).fillna(0)
    assert (
        rows.copies.between(np.floor(sampling_rate), np.ceil(sampling_rate)).all()
        and rows.copies.max() == 2
    )
    assert (rows.taken == rows.copies * rows["size"]).all()
    for _, source_rows in rows.groupby("source", dropna=False):
        max_doc_size = source_rows.groupby("doc_id", dropna=False)["size"].sum().max()
        assert abs(source_rows.taken.sum() - source_rows.target.iloc[0]) <= max_doc_size


def test_pivotal_sampling_preserves_inclusion_probabilities(spark, monkeypatch):
    monkeypatch.setattr(pivotal, "FAN_IN", 2)
    sizes = np.array([1, 2, 3, 10, 40, 40, 7])
    probabilities = np.array([0.9, 0.1, 0.5, 0.3, 0.7, 0.05, 0.5])
    n_groups = 4000
    units = spark.range(7 * n_groups).selectExpr(
        "id DIV 7 AS group",
        "id",
        f"array{tuple(sizes.tolist())}[id % 7] AS size",
        f"double(array{tuple(probabilities.tolist())}[id % 7]) AS probability",
        "7 AS n_rows",
    )
    sample_counts = np.zeros(7 * n_groups)
    np.add.at(sample_counts, as_pandas(pivotal.pivotal_sample(units, 7, seed=1)).id, 1)
    counts_by_group = sample_counts.reshape(n_groups, 7)
    assert counts_by_group.max() == 1 and counts_by_group.mean(axis=0) == pytest.approx(
        probabilities, abs=0.03
    )
    assert np.abs(counts_by_group @ sizes - probabilities @ sizes).max() < sizes.max()


def test_upsampling_is_capped_at_max_copies(spark):
    docs = spark.range(4).selectExpr(
        "id AS doc_id", "'word' AS text", "string(id % 2) AS source"
    )
    mixed = Mix.draw(docs, named_weights({"0": 1}), volume=9, max_copies=3).documents()
    assert sorted(row.doc_id for row in mixed.collect()) == [0, 0, 0, 2, 2, 2]
