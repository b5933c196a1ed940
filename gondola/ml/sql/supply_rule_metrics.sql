-- The area under the ROC curve comes from the mean ranks of the positives (Mann-Whitney).
WITH scored AS (
    SELECT stockout_within_14d = 1 AS positive,
           unnest(['majority', 'insufficient_supply', 'below_reorder', 'supply_gap']) AS scorer,
           unnest([0, if(insufficient_supply_for_leadtime, 1, 0), if(below_reorder_point, 1, 0),
                   coalesce(lead_time_days_avg - days_of_supply, '-Infinity'::DOUBLE)]) AS score
    FROM stockout_split
    WHERE side = 'test'
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY scorer ORDER BY score)
              + (count(*) OVER (PARTITION BY scorer, score) - 1) / 2 AS mean_rank
    FROM scored
), counted AS (
    SELECT scorer, count(*) FILTER (positive AND score > 0) AS tp,
           count(*) FILTER (NOT positive AND score > 0) AS fp,
           count(*) FILTER (positive AND score <= 0) AS fn,
           count(*) FILTER (NOT positive AND score <= 0) AS tn,
           avg(mean_rank) FILTER (positive) AS positive_rank
    FROM ranked
    GROUP BY ALL
)
SELECT scorer, tp AS true_positives, fp AS false_positives,
       fn AS false_negatives, tn AS true_negatives,
       if(tp = 0, 0, tp / (tp + fp)) AS precision_score,
       if(tp = 0, 0, tp / (tp + fn)) AS recall_score,
       if(tp = 0, 0, 2 / (1 / precision_score + 1 / recall_score)) AS f1_score,
       (tp + tn) / (tp + fp + fn + tn) AS accuracy,
       (positive_rank - (tp + fn + 1) / 2) / nullif(fp + tn, 0) AS roc_auc
FROM counted
