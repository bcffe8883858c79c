from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import exact_dedup, jobs
from riskloom.llm.jobs_sql import EXACT_COPIES
from riskloom.llm.quotient_filter import QuotientFilter
from riskloom.sources.tables import read_table
from tests.support import assert_same_rows, run_sql


def test_exact_duplicates_match_reference_sql(spark, odd_data):
    assert_same_rows(
        jobs.exact_copies(spark, odd_data), run_sql(EXACT_COPIES, odd_data)
    )


def test_only_duplicate_fingerprints_are_returned_as_candidates(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FILTER_ROWS", 100)
    fingerprint_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id IN (1, 2999) THEN 8 ELSE shiftrightunsigned(xxhash64(id), 8) END"
    fingerprints = spark.range(0, 3000, numPartitions=6).selectExpr(
        f"{fingerprint_expr} AS fingerprint"
    )
    assert sorted(
        exact_dedup.find_duplicate_fingerprints(fingerprints, 56).collect()
    ) == [(7, 1000), (8, 2)]


@settings(max_examples=200, deadline=None, database=None)
@given(data=st.data(), bits=st.sampled_from([1, 4, 9, 33, 60]))
def test_quotient_filters_of_any_size_merge_losslessly(data, bits):
    batches = data.draw(
        st.lists(
            st.lists(st.integers(0, 2**bits - 1), min_size=1), min_size=1, max_size=5
        )
    )
    filters = [
        QuotientFilter.of(*np.unique(batch, return_counts=True), bits)
        for batch in batches
    ]
    merged = QuotientFilter.merge(
        [QuotientFilter.merge(filters[:2], bits), *filters[2:]], bits
    )
    assert list(zip(*merged.items())) == sorted(
        Counter(value for batch in batches for value in batch).items()
    )
