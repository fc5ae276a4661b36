"""DuckDB statements of the queries in :mod:`hearthline.plans.labels`."""

from hearthline.plans.shared_sql import (
    LABEL_NAMES,
    WITH_EXAMPLES,
    valid_labels_sql,
    words,
)

_WITH_PAIRS = f"""
    WITH pairs AS (
        SELECT id, t.targets AS truth, p.targets AS prediction
        FROM ({valid_labels_sql("categories")}) t JOIN ({valid_labels_sql("triage_tags")}) p USING (id)),
    outcomes AS (
        SELECT label_no, label, (truth[label_no] > 0)::INT AS t,
            (prediction[label_no] > 0)::INT AS p
        FROM pairs, ({LABEL_NAMES}))"""


def _class_metrics_sql(target_class: str) -> str:
    true_positives = f"count(*) FILTER (t = {target_class} AND p = {target_class})"
    actual_count = f"count(*) FILTER (t = {target_class})"
    predicted_count = f"count(*) FILTER (p = {target_class})"
    return f"""
        coalesce({true_positives} / nullif({predicted_count}, 0), 0) AS precision,
        coalesce({true_positives} / nullif({actual_count}, 0), 0) AS recall,
        coalesce(2 * {true_positives} / nullif({actual_count} + {predicted_count}, 0), 0) AS f1"""


LABEL_PREVALENCE = f"""{WITH_EXAMPLES}
    SELECT genre, label_no, label, count(*) AS examples,
        count(*) FILTER (targets[label_no] > 0) AS positives,
        avg((targets[label_no] > 0)::INT) AS positive_share
    FROM examples, ({LABEL_NAMES}) WHERE genre IS NOT NULL GROUP BY ALL"""

TOP_KEYWORDS_BY_LABEL = f"""{WITH_EXAMPLES},
    cases AS (
        SELECT k::INT AS label_no, targets[k] > 0 AS positive, held
        FROM (SELECT targets, list_distinct({words("message")}) AS held FROM examples),
            range(1, 37) numbers(k)),
    totals AS (
        SELECT label_no, count(*) FILTER (positive) AS positives,
            count(*) FILTER (NOT positive) AS negatives
        FROM cases GROUP BY ALL),
    hits AS (
        SELECT label_no, word, count(*) FILTER (positive) AS positive_hits,
            count(*) FILTER (NOT positive) AS negative_hits
        FROM (SELECT label_no, positive, unnest(held) AS word FROM cases) GROUP BY ALL)
    SELECT label_no,
        row_number() OVER (PARTITION BY label_no ORDER BY round(share_gap, 9) DESC, word)::INT
            AS place,
        word, positive_hits, negative_hits, share_gap
    FROM (SELECT *, positive_hits / positives - negative_hits / negatives AS share_gap
          FROM hits JOIN totals USING (label_no) WHERE positive_hits > 0 AND negatives > 0)
    QUALIFY place <= 10"""

LABEL_METRICS = f"""{_WITH_PAIRS}
    SELECT label_no, label, count(*) AS pairs, avg((t = p)::INT) AS accuracy, {_class_metrics_sql("1")}
    FROM outcomes GROUP BY label_no, label"""

CONFUSION_REPORT = f"""{_WITH_PAIRS}
    SELECT label_no, true_class, count(*) FILTER (t = true_class) AS support,
        count(*) FILTER (t = true_class AND p = 0) AS predicted_0,
        count(*) FILTER (t = true_class AND p = 1) AS predicted_1, {_class_metrics_sql("true_class")}
    FROM outcomes, (VALUES (0), (1)) classes(true_class) GROUP BY label_no, true_class"""

SUBSET_ACCURACY_BY_GENRE = f"""{_WITH_PAIRS}
    SELECT genre, count(*) AS pairs, count(*) FILTER (wrong = 0) AS exact_pairs,
        avg((wrong = 0)::INT) AS subset_accuracy, avg(wrong) AS mean_wrong_labels
    FROM (SELECT id, len([k FOR k IN range(1, 37) IF (truth[k] = 0) <> (prediction[k] = 0)]) wrong
          FROM pairs)
        JOIN (SELECT DISTINCT id, genre FROM messages WHERE genre IS NOT NULL) USING (id)
    GROUP BY genre"""
