"""DuckDB SQL fragments shared by the reference queries, mostly lists of common table expressions (CTEs).

They follow the definitions as literally as possible and share no logic with the Spark jobs.
"""

CURRENT_FEED = """
current_feed AS (
    SELECT * FROM payment_feed
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_dt DESC) = 1)"""

DEDUPLICATED_MESSAGES = """
messages AS (SELECT DISTINCT ON (transaction_id, received_dt) * FROM payment_feed)"""

HOUR = "((floor(transaction_dt / 3600)::BIGINT % 24 + 24) % 24)::INTEGER"

DERIVED_FEATURES = f"""
    {HOUR} AS transaction_hour,
    ((floor(transaction_dt / 86400)::BIGINT % 7 + 7) % 7)::INTEGER AS transaction_day,
    (transaction_amt > 500)::INTEGER AS is_high_value,
    CASE WHEN transaction_amt > -1 THEN ln(1 + transaction_amt) END AS transaction_amt_log"""

RISK_LEVEL = "CASE WHEN tree_score > 0.8 THEN 'HIGH' WHEN tree_score > 0.5 THEN 'MEDIUM' ELSE 'LOW' END"

STORED_PAYMENTS = "SELECT *, NULL::BIGINT AS received_dt FROM payments"


def unpivot_sql(source: str, key_columns: str) -> str:
    """Build a query that unpivots the non-key columns of ``source`` as text into (keys..., column_name, raw)."""
    return f"""
    FROM (SELECT {key_columns}, COLUMNS(* EXCLUDE ({key_columns}))::VARCHAR FROM {source})
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE ({key_columns}))))"""


def column_types_sql(table: str) -> str:
    """Build a query that returns (column_name, column_no, is_text) for each column of ``table``."""
    return f"""
    SELECT column_name, ordinal_position AS column_no, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns WHERE table_name = '{table}'"""


NUMERIC_VALUE = "nullif(try_cast(raw AS DOUBLE), 'NaN'::DOUBLE)"

PAYMENT_CELLS = f"""
payment_cells AS (
    SELECT *, {NUMERIC_VALUE} AS x
    FROM ({unpivot_sql("(SELECT transaction_id AS id, is_fraud AS label, * FROM payments)", "id, label")})
    JOIN ({column_types_sql("payments")}) USING (column_name))"""


def model_vector_ctes(source: str = STORED_PAYMENTS) -> str:
    """Build the ``inputs`` CTE (``source`` numbered by ``row_key``) and the feature CTEs ``entries``, ``vectors``."""
    return f"""
inputs AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY transaction_id, received_dt) AS row_key, given.*, {DERIVED_FEATURES},
           transaction_amt - coalesce(card_mean, (SELECT favg(transaction_amt) FROM payments)) AS amt_vs_mean
    FROM ({source}) given
    LEFT JOIN (SELECT card1, favg(transaction_amt) AS card_mean FROM payments GROUP BY card1) USING (card1)),
entries AS MATERIALIZED (
    SELECT row_key, feature, feature_no,
           CASE WHEN len(categories) > 0 THEN raw IS NULL ELSE {NUMERIC_VALUE} IS NULL END AS is_missing,
           coalesce(len(categories) > 0 AND NOT list_contains(categories, raw), false) AS is_unlisted,
           CASE WHEN len(categories) > 0
                THEN coalesce(list_position(categories, coalesce(raw, 'unknown')) - 1, len(categories))
                ELSE coalesce({NUMERIC_VALUE}, fill_value) END AS x,
           (x - ae_mean) / ae_scale AS ae_x, (x - seq_mean) / seq_scale AS seq_x
    FROM ({unpivot_sql("inputs", "row_key")}) JOIN model_features ON feature = column_name),
vectors AS MATERIALIZED (
    SELECT row_key, list(x ORDER BY feature_no) AS features,
           list(ae_x ORDER BY feature_no) AS ae_input, list(seq_x ORDER BY feature_no) AS seq_input
    FROM entries GROUP BY row_key)"""


# Requires model_vector_ctes. A leaf is its own child, so extra traversal steps do not change the result.
TREE_SCORES = """
placed_nodes AS (
    SELECT *, row_number() OVER (PARTITION BY tree_no ORDER BY node_depth, node_id) AS place FROM tree_nodes),
trees AS MATERIALIZED (
    SELECT node.tree_no, range(1, max(node.node_depth) + 2) AS levels,
           list(coalesce(feature_no, 0) + 1 ORDER BY node.place) AS tested,
           list(node.threshold ORDER BY node.place) AS thresholds, list(node.leaf_value ORDER BY node.place) AS leaves,
           list(l.place ORDER BY node.place) AS lefts, list(r.place ORDER BY node.place) AS rights
    FROM placed_nodes node LEFT JOIN model_features USING (feature)
    JOIN placed_nodes l ON l.node_id = node.left_id JOIN placed_nodes r ON r.node_id = node.right_id
    GROUP BY node.tree_no),
reached AS (
    SELECT row_key, tree_no, leaves[list_reduce(levels, lambda here, depth:
               CASE WHEN features[tested[here]] <= thresholds[here] THEN lefts[here] ELSE rights[here] END
           )] AS leaf_value
    FROM vectors, trees),
tree_scores AS (
    SELECT row_key, sum(leaf_value) AS margin, 1 / (1 + exp(-margin)) AS tree_score FROM reached GROUP BY row_key)"""

# Requires WITH RECURSIVE and model_vector_ctes.
# Computes Shapley values from their definition, as a sum over the subsets of the features on each leaf's path.
# Bit i of a pattern is set when a vector satisfies all of the path's split conditions on its i-th feature.
ATTRIBUTIONS = """
steps AS (
    SELECT node_id AS leaf_id, node_id AS top_id, NULL::VARCHAR AS feature,
           '-inf'::DOUBLE AS low, 'inf'::DOUBLE AS high, 1::DOUBLE AS share
    FROM tree_nodes WHERE is_leaf
    UNION ALL
    SELECT leaf_id, parent.node_id, parent.feature,
           CASE WHEN top_id = parent.right_id THEN parent.threshold ELSE '-inf'::DOUBLE END,
           CASE WHEN top_id = parent.left_id THEN parent.threshold ELSE 'inf'::DOUBLE END,
           child.cover / parent.cover
    FROM steps JOIN tree_nodes child ON child.node_id = top_id
    JOIN (SELECT *, unnest([left_id, right_id]) AS child_id FROM tree_nodes WHERE NOT is_leaf) parent
      ON parent.child_id = top_id),
players AS MATERIALIZED (
    SELECT leaf_id, feature_no, max(low) AS low, min(high) AS high, product(share) AS share,
           1 << (row_number() OVER (PARTITION BY leaf_id ORDER BY feature_no) - 1) AS flag,
           count(*) OVER (PARTITION BY leaf_id) AS n
    FROM steps JOIN model_features USING (feature) GROUP BY leaf_id, feature_no),
coalitions AS MATERIALIZED (
    SELECT leaf_id, known, product(CASE WHEN known & flag = 0 THEN share ELSE 1 END) AS chance
    FROM (SELECT *, unnest(range(1 << n)) AS known FROM players) GROUP BY leaf_id, known),
leaf_effects AS MATERIALIZED (
    SELECT own.leaf_id, pattern, feature_no,
           sum(leaf_value * gamma(bit_count(others.known) + 1) * gamma(n - bit_count(others.known)) / gamma(n + 1)
               * others.chance * ((pattern & flag > 0)::INTEGER / share - 1)) AS effect
    FROM (SELECT *, unnest(range(1 << n)) AS pattern FROM players) own
    JOIN coalitions others ON others.leaf_id = own.leaf_id AND others.known & (flag | ~pattern) = 0
    JOIN tree_nodes ON node_id = own.leaf_id
    GROUP BY ALL),
patterns AS (
    SELECT row_key, leaf_id, list_sum([
               CASE WHEN features[p.feature_no + 1] > p.low AND features[p.feature_no + 1] <= p.high
                    THEN p.flag ELSE 0 END FOR p IN path])::BIGINT AS pattern
    FROM vectors,
         (SELECT leaf_id, list(struct_pack(feature_no, low, high, flag)) AS path FROM players GROUP BY leaf_id)),
attributions AS MATERIALIZED (
    SELECT row_key, feature, feature_no, coalesce(attribution, 0) AS attribution
    FROM entries LEFT JOIN (
        SELECT row_key, feature_no, sum(effect) AS attribution
        FROM patterns JOIN leaf_effects USING (leaf_id, pattern) GROUP BY ALL) USING (row_key, feature_no)),
reasons AS (
    SELECT *, CASE WHEN attribution > 0 THEN 'risk_increase' ELSE 'risk_decrease' END AS direction,
           round_even(100 * abs(attribution) / (sum(abs(attribution)) OVER (PARTITION BY row_key) + 1e-10), 1)
               AS contribution_pct
    FROM (SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY abs(attribution) DESC, feature_no)::INTEGER
                        AS reason_rank
          FROM attributions QUALIFY reason_rank <= 5))"""

# One row per unit of each layer, with the unit's weight matrix columns as lists.
NETWORK_UNITS = """
units AS MATERIALIZED (
    SELECT network, layer_no, layer_kind, unit,
           list(w ORDER BY param, row_no) FILTER (param IN ('kernel', 'recurrent')) AS kernel,
           max(w) FILTER (param = 'bias') AS bias, max(w) FILTER (param = 'gamma') AS gamma,
           max(w) FILTER (param = 'beta') AS beta, max(w) FILTER (param = 'mean') AS mean,
           max(w) FILTER (param = 'variance') AS variance, max(width) AS width
    FROM (SELECT * EXCLUDE (weights), len(weights) AS width, unnest(weights) AS w,
                 generate_subscripts(weights, 1) - 1 AS unit
          FROM network_weights)
    GROUP BY network, layer_no, layer_kind, unit)"""


def _sigmoid(z: str) -> str:
    return f"(1 / (1 + exp(least(-({z}), 700))))"


def _dense_layer(source: str, network: str, layer_no: int) -> str:
    return f"""
    SELECT row_key, list(CASE layer_kind WHEN 'relu' THEN greatest(z, 0) WHEN 'sigmoid' THEN {_sigmoid("z")}
                                         ELSE z END ORDER BY unit) AS x
    FROM (SELECT row_key, unit, layer_kind, list_inner_product(x, kernel) + bias AS z
          FROM ({source}), units WHERE network = '{network}' AND layer_no = {layer_no})
    GROUP BY row_key"""


def _dense_stack(source: str, network: str, layer_numbers: range) -> str:
    for layer_no in layer_numbers:
        source = _dense_layer(source, network, layer_no)
    return source


# Requires model_vector_ctes and NETWORK_UNITS.
RECONSTRUCTION_ERRORS = f"""
errors AS MATERIALIZED (
    SELECT row_key, x AS reconstruction, list_distance(x, ae_input) ** 2 / len(x) AS recon_error
    FROM ({_dense_stack("SELECT row_key, ae_input AS x FROM vectors", "autoencoder", range(8))})
    JOIN vectors USING (row_key))"""


def _lstm_with_norm(layer_no: int, input_template: str) -> str:
    """Build the ``lstm<layer_no>_<step>`` CTEs, holding the state (h, c) and normalised output x after each step."""
    cte_name = f"lstm{layer_no}"
    i, f, g, o = (
        f"list_inner_product(given, kernels[{gate}]) + biases[{gate}]"
        for gate in (1, 2, 3, 4)
    )
    step_ctes = (f"""
{cte_name}_{step} AS MATERIALIZED (
    SELECT row_key, list(new_h ORDER BY unit) AS h, list(new_c ORDER BY unit) AS c,
           list(gamma * (new_h - mean) / sqrt(variance + 0.001) + beta ORDER BY unit) AS x
    FROM (SELECT *, {_sigmoid(o)} * tanh(new_c) AS new_h
          FROM (SELECT *, {_sigmoid(f)} * c[unit + 1] + {_sigmoid(i)} * tanh({g}) AS new_c
                FROM (SELECT row_key, c, arriving.x || h AS given
                      FROM ({input_template.format(step=step)}) arriving JOIN {cte_name}_{step - 1} USING (row_key)), {cte_name}))
    GROUP BY row_key)""" for step in range(1, 6))
    return f"""
{cte_name} AS MATERIALIZED (
    SELECT unit, kernels, biases, gamma, beta, mean, variance
    FROM (SELECT unit % (width // 4) AS unit, list(kernel ORDER BY units.unit) AS kernels,
                 list(bias ORDER BY units.unit) AS biases
          FROM units WHERE network = 'sequence' AND layer_no = {layer_no} GROUP BY 1)
    JOIN (FROM units WHERE network = 'sequence' AND layer_no = {layer_no + 1}) USING (unit)),
{cte_name}_0 AS (SELECT row_key, h, h AS c FROM histories, (SELECT list(0::DOUBLE) AS h FROM {cte_name})),
{",".join(step_ctes)}"""


# Requires NETWORK_UNITS and histories(row_key, history), where each history is five standardised vectors.
SEQUENCE_SCORES = f"""
{_lstm_with_norm(0, "SELECT row_key, history[{step}] AS x FROM histories")},
{_lstm_with_norm(2, "SELECT row_key, x FROM lstm0_{step}")},
sequence_scores AS MATERIALIZED (
    SELECT row_key, x[1] AS seq_score
    FROM ({_dense_stack("SELECT row_key, x FROM lstm2_5", "sequence", range(4, 6))}))"""

HISTORY_WINDOW = (
    "ORDER BY transaction_dt, transaction_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING"
)

REPEATED_VECTOR = "[seq_input, seq_input, seq_input, seq_input, seq_input]"

OWN_VECTOR_HISTORIES = f"histories AS MATERIALIZED (SELECT row_key, {REPEATED_VECTOR} AS history FROM vectors)"

CARD_HISTORIES = f"""
histories AS MATERIALIZED (
    SELECT row_key, card1 IS NOT NULL AND count(*) OVER earlier = 5 AS has_history,
           CASE WHEN has_history THEN list(seq_input) OVER earlier ELSE {REPEATED_VECTOR} END AS history
    FROM inputs JOIN vectors USING (row_key)
    WINDOW earlier AS (PARTITION BY card1 {HISTORY_WINDOW}))"""


def ranking_ctes(source: str) -> str:
    """Build the per-series ``curve`` and ``ranking`` CTEs from a query that returns (series, score, is_fraud)."""
    return f"""
curve AS (
    SELECT *, (sum(pos) OVER downwards)::BIGINT AS tp, (sum(neg) OVER downwards)::BIGINT AS fp,
           sum(pos) OVER whole AS all_pos, sum(neg) OVER whole AS all_neg
    FROM (SELECT series, score, count(*) FILTER (is_fraud = 1) AS pos, count(*) FILTER (is_fraud = 0) AS neg
          FROM ({source}) WHERE NOT isnan(score) GROUP BY series, score)
    WINDOW whole AS (PARTITION BY series), downwards AS (PARTITION BY series ORDER BY score DESC)),
ranking AS MATERIALIZED (
    SELECT series, sum(pos * (all_neg - fp + neg / 2)) / nullif(sum(pos) * sum(neg), 0) AS roc_auc,
           sum(pos * tp / (tp + fp)) / nullif(sum(pos), 0) AS average_precision,
           first(score ORDER BY tp * all_neg - fp * all_pos DESC, score DESC)
               FILTER (tp * all_neg > fp * all_pos) AS best_threshold
    FROM curve GROUP BY series)"""


def blended_score_ctes(
    source: str = STORED_PAYMENTS, histories: str = OWN_VECTOR_HISTORIES
) -> str:
    """Build the ``blended`` CTE, which holds the rows of ``source`` with all scores.

    Reconstruction errors are scaled by the maximum among rows with a null ``received_dt``.
    """
    return f"""
{model_vector_ctes(source)}, {TREE_SCORES}, {NETWORK_UNITS}, {RECONSTRUCTION_ERRORS}, {histories}, {SEQUENCE_SCORES},
blended AS MATERIALIZED (
    SELECT row_key, transaction_id, received_dt, is_fraud, transaction_amt, tree_score, recon_error, seq_score,
           least(recon_error / (max(recon_error) FILTER (received_dt IS NULL) OVER () + 1e-10), 1) AS ae_score,
           0.7 * tree_score + 0.2 * ae_score + 0.1 * seq_score AS score
    FROM inputs JOIN tree_scores USING (row_key) JOIN errors USING (row_key) JOIN sequence_scores USING (row_key))"""


def decision_ctes(
    source: str = STORED_PAYMENTS, histories: str = OWN_VECTOR_HISTORIES
) -> str:
    """Build the ``decided`` CTE, which adds ``threshold`` and ``prediction`` to ``blended``.

    The threshold is optimised on the stored payments, and only scores strictly above it are flagged.
    """
    return f"""
{blended_score_ctes(source, histories)},
{ranking_ctes("SELECT 0 AS series, score, is_fraud FROM blended WHERE received_dt IS NULL")},
decided AS (
    SELECT *, coalesce(score > threshold, false)::INTEGER AS prediction
    FROM (SELECT *, (SELECT best_threshold FROM ranking) AS threshold FROM blended))"""
