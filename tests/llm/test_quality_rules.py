import math
import re

import pytest
from pyspark.sql.functions import col

from riskloom.llm import jobs, risk_control
from riskloom.llm.jobs_sql import BASE_RULE_COUNTS
from riskloom.llm.text_measures import compute_text_metrics
from riskloom.runtime import create_local_df
from tests.llm.samples import documents, prose
from tests.support import (
    as_pandas,
    assert_same_rows,
    get_query_plan,
    run_sql,
    read_arrow_table,
)


def test_base_rule_counts_match_reference_sql(spark, odd_data):
    verdicts_df = jobs.rule_verdicts(spark, odd_data)
    rows = verdicts_df.toArrow()
    assert_same_rows(
        rows.drop_columns(["kept", "failed_rules"]), run_sql(BASE_RULE_COUNTS, odd_data)
    )
    assert not re.search("Python|Arrow|Pandas", get_query_plan(verdicts_df))
    # There are too few labels for any cutoff to pass calibration, so only the base rules apply.
    assert rows["kept"].to_pylist() == [
        not failed for failed in rows["base_failed"].to_pylist()
    ]


def test_repeated_ngram_requires_all_eight_words_to_match(spark):
    ngram = "a b c d e f g h"
    near_misses = [f"{ngram} {ngram.replace(word, 'x')}" for word in ngram.split()]
    texts = [
        *near_misses,
        f"{ngram} {ngram}",
        f"x {ngram} y {ngram} z",
        f"{ngram} i {ngram} i j",
    ]
    counts = (
        documents(spark, texts)
        .select("doc_id", compute_text_metrics(col("text")))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_repeat_words for row in counts] == [0] * 8 + [16, 16, 18]


def test_calibrated_rules_drop_low_quality_and_keep_high_quality_documents(
    spark, medium_data
):
    rows = as_pandas(jobs.rule_verdicts(spark, medium_data)).merge(
        read_arrow_table(medium_data, "labels").to_pandas()
    )
    keep_rates = rows[~rows.base_failed].groupby("quality").kept.mean()
    assert (
        keep_rates[1] >= 0.99
        and keep_rates[0] <= 0.1
        and not rows.kept[rows.base_failed].any()
    )


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 1), (0, 400), (1, 3), (3, 400), (40, 2000), (950, 50_000)]
    cdf_df = create_local_df(spark, cases, "k long, n long").select(
        risk_control.binomial_cdf(col("k"), col("n"), 0.02)
    )
    expected = [
        49 ** (n - k)
        * sum(math.comb(n, i) * 49 ** (k - i) for i in range(k + 1))
        / 50**n
        for k, n in cases
    ]
    assert [cdf for (cdf,) in cdf_df.collect()] == pytest.approx(expected, rel=1e-9)


def test_false_rejection_rate_bound_holds_across_calibrations(spark):
    """Good rows have uniform values, so each cutoff's true false rejection rate is known.

    With ``good_worth=0``, a stricter cutoff always improves the objective.
    """
    columns = (
        "id % 500 AS stratum",
        "'rule' AS rule",
        "rand(1) AS value",
        "id < 150000 AS good",
    )
    observations = spark.range(0, 300_000, numPartitions=4).selectExpr(*columns)
    cutoffs = as_pandas(
        risk_control.select_cutoffs(
            observations, max_rate=0.1, level=0.05, good_worth=0
        )
    )
    true_rates = 1 - cutoffs.last_step / risk_control.GRID_STEPS
    assert (
        len(cutoffs) == 500
        and (true_rates > 0.1 + 1e-9).mean() <= 0.05
        and true_rates.mean() > 0.05
    )
