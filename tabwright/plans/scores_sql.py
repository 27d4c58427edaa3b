"""DuckDB SQL equivalents of the jobs in :mod:`tabwright.plans.scores`."""

VALID_SCORES = (
    "(SELECT * FROM risk_scores WHERE label IN (0, 1) AND prob BETWEEN 0 AND 1)"
)

THRESHOLD_AGGREGATES = """
    count(*) AS n,
    count(*) FILTER (label = 0 AND prob <= 0.5) AS tn,
    count(*) FILTER (label = 0 AND prob > 0.5) AS fp,
    count(*) FILTER (label = 1 AND prob <= 0.5) AS fn,
    count(*) FILTER (label = 1 AND prob > 0.5) AS tp,
    (tp + tn) / n AS accuracy,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    avg((prob - label) ** 2) AS brier,
    -avg(ln(least(greatest(if(label = 1, prob, 1 - prob), 2 ** -52), 1 - 2 ** -52))) AS log_loss
"""


def _ranking_metrics_sql(group_cols: str) -> str:
    """Build a subquery for ROC AUC (rank-sum formula) and average precision (mean precision at each positive)."""
    return f"""(
    SELECT {group_cols}, count(*) AS n, count(*) FILTER (label = 1) AS positives,
        (sum(label * mid_rank) - positives * (positives + 1) / 2) / nullif(positives * (n - positives), 0) AS roc_auc,
        coalesce(avg(precision_here) FILTER (label = 1), 0) AS pr_auc
    FROM (
        SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank,
            avg(label) OVER (PARTITION BY {group_cols} ORDER BY prob DESC) AS precision_here
        FROM {VALID_SCORES} WINDOW ascending AS (PARTITION BY {group_cols} ORDER BY prob)
    ) GROUP BY {group_cols})"""


BINARY_MODEL_REPORT = f"""
SELECT model, split, n, positives / n AS prevalencia, roc_auc, pr_auc, brier, log_loss, accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    f1, tn, fp, fn, tp
FROM (SELECT model, split, {THRESHOLD_AGGREGATES} FROM {VALID_SCORES} GROUP BY model, split)
JOIN {_ranking_metrics_sql("model, split")} USING (model, split, n)
"""

_CURVE_POINTS_CTE = f"""
WITH levels AS (
    SELECT DISTINCT model, split, dense_rank() OVER descending AS point_no, prob AS threshold,
        sum(label) OVER descending AS tp, sum(1 - label) OVER descending AS fp,
        sum(label) OVER whole AS positives, sum(1 - label) OVER whole AS negatives
    FROM {VALID_SCORES}
    WINDOW whole AS (PARTITION BY model, split), descending AS (PARTITION BY model, split ORDER BY prob DESC)
), points AS (FROM levels UNION SELECT model, split, 0, NULL, 0, 0, positives, negatives FROM levels)
"""

SCORE_ROC_CURVE = f"""{_CURVE_POINTS_CTE}
SELECT model, split, point_no, threshold, fp / nullif(negatives, 0) AS fpr, tp / nullif(positives, 0) AS tpr
FROM points
"""

SCORE_PR_CURVE = f"""{_CURVE_POINTS_CTE}
SELECT model, split, point_no, threshold, if(point_no = 0, 1, tp / (tp + fp)) AS "precision",
    if(positives = 0, 0, tp / positives) AS recall, positives / (positives + negatives) AS prevalence
FROM points
"""

UNIT_RANKING_METRICS = f"SELECT * FROM {_ranking_metrics_sql('model, split, unit_id')} WHERE unit_id IS NOT NULL"

BASELINE_COMPARISON = f"""
WITH figures AS (
    SELECT model, split, metric, value, round_even(value, 4)::DECIMAL(18, 9) AS published
    FROM ({BINARY_MODEL_REPORT})
    UNPIVOT INCLUDE NULLS (value FOR metric IN (roc_auc, pr_auc, brier, log_loss, "precision", recall, f1))
), gains AS (
    SELECT *, (published - try_cast(baseline AS DECIMAL(18, 9))) * if(metric IN ('brier', 'log_loss'), -1, 1) AS gain
    FROM figures JOIN baseline_metrics USING (metric, split)
)
SELECT model, split, metric, value, baseline,
    CASE WHEN gain > 0 THEN 'mejor' WHEN gain > -0.001 THEN 'igual' WHEN gain < 0 THEN 'peor' END AS verdict
FROM gains
"""

BEST_MODEL_SELECTION = f"""
SELECT model, n, roc_auc,
    (row_number() OVER (ORDER BY round_even(roc_auc, 4) DESC NULLS LAST, model))::INT AS "position",
    "position" = 1 AND roc_auc IS NOT NULL AS is_best
FROM {_ranking_metrics_sql("model, split")} WHERE split = 'test'
"""

FALSE_NEGATIVES_BY_UNIT = """
WITH names AS (SELECT unit_id, arg_max(unidad, anio) AS unidad FROM finance_panel WHERE unidad IS NOT NULL GROUP BY 1)
SELECT model, unidad, count(*) AS n,
    (row_number() OVER (PARTITION BY model ORDER BY count(*) DESC, unidad))::INT AS "position"
FROM risk_scores JOIN names USING (unit_id)
WHERE label = 1 AND prob BETWEEN 0 AND 0.5
GROUP BY model, unidad
"""

SCORE_SPLIT_SUMMARY = """
SELECT model, split, count(*) AS n, sum(label)::BIGINT AS positives, avg(label) AS prevalence,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY model) AS pct
FROM risk_scores WHERE label IN (0, 1) GROUP BY model, split
"""

FARE_REGRESSION_METRICS = """
SELECT model, split, count(*) AS n,
    if(min(actual) < max(actual), 1 - sum((actual - predicted) ** 2) / (n * var_pop(actual)), NULL) AS r2,
    avg(abs(actual - predicted)) AS mae
FROM fare_estimates WHERE isfinite(actual) AND isfinite(predicted) GROUP BY model, split
"""

_CLASS_METRICS_CTE = """
WITH known AS (FROM segment_predictions WHERE actual IS NOT NULL AND predicted IS NOT NULL),
classes AS (SELECT model, split, actual AS class_name FROM known UNION SELECT model, split, predicted FROM known),
per_class AS (
    SELECT model, split, class_name,
        count(*) FILTER (actual = class_name) AS support,
        count(*) FILTER (actual = class_name AND predicted = class_name) AS correct,
        coalesce(correct / nullif(count(*) FILTER (predicted = class_name), 0), 0) AS p,
        coalesce(correct / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM classes JOIN known USING (model, split) GROUP BY model, split, class_name
), averages AS (
    SELECT model, split, sum(support)::BIGINT AS n, sum(correct) / n AS accuracy,
        avg(p) AS precision_macro, avg(r) AS recall_macro, avg(f) AS f1_macro,
        sum(p * support) / n AS precision_weighted, sum(r * support) / n AS recall_weighted,
        sum(f * support) / n AS f1_weighted
    FROM per_class GROUP BY model, split
)
"""

SEGMENT_CONFUSION_MATRIX = f"""{_CLASS_METRICS_CTE}
SELECT model, split, actual, predicted, count(case_id) AS n
FROM (SELECT model, split, class_name AS actual FROM classes)
JOIN (SELECT model, split, class_name AS predicted FROM classes) USING (model, split)
LEFT JOIN known USING (model, split, actual, predicted)
GROUP BY ALL
"""

SEGMENT_MULTICLASS_METRICS = f"{_CLASS_METRICS_CTE} SELECT * FROM averages"

SEGMENT_CLASSIFICATION_REPORT = f"""{_CLASS_METRICS_CTE}
SELECT model, split, 'class' AS kind, class_name, p AS "precision", r AS recall, f AS f1, support FROM per_class
UNION ALL SELECT model, split, 'macro', NULL, precision_macro, recall_macro, f1_macro, n FROM averages
UNION ALL SELECT model, split, 'weighted', NULL, precision_weighted, recall_weighted, f1_weighted, n FROM averages
"""

SEGMENT_MODEL_COMPARISON = f"""{_CLASS_METRICS_CTE}, sides AS (
    SELECT model, metric,
        max(value) FILTER (split = 'train') AS train_value, max(value) FILTER (split = 'valid') AS valid_value
    FROM averages UNPIVOT (value FOR metric IN (COLUMNS(* EXCLUDE (model, split, n))))
    WHERE split IN ('train', 'valid') GROUP BY model, metric
)
SELECT *, train_value - valid_value AS gap,
    if(valid_value IS NULL, NULL, 1 + (
        SELECT count(*) FROM sides rival WHERE rival.metric = own.metric AND rival.valid_value > own.valid_value + 1e-12
    ))::INT AS valid_rank
FROM sides own
"""
