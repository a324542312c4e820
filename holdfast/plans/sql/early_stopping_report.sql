WITH epochs AS (
    SELECT DISTINCT trial_id, epoch, nullif(COLUMNS('loss|auc')::VARCHAR, 'nan')::DOUBLE FROM training_history
), judged AS (
    SELECT *, row_number() OVER (PARTITION BY trial_id ORDER BY epoch) AS turn,
           val_auc IS NOT NULL AND coalesce(val_auc > max(val_auc) OVER earlier, true) AS improves
    FROM epochs WINDOW earlier AS (PARTITION BY trial_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), stops AS (
    SELECT trial_id, count(*) AS epochs_logged, coalesce(min(epoch) FILTER (stale = 12), max(epoch)) AS stop_epoch,
           bool_or(stale = 12) AS stopped_early
    FROM (SELECT *, turn - coalesce(max(turn) FILTER (improves) OVER (PARTITION BY trial_id ORDER BY epoch), 0) AS stale FROM judged)
    GROUP BY trial_id
)
SELECT s.*, epoch AS best_epoch, loss, val_loss, auc, val_auc
FROM stops s LEFT JOIN judged j ON j.trial_id = s.trial_id AND improves AND epoch <= stop_epoch
QUALIFY row_number() OVER (PARTITION BY s.trial_id ORDER BY epoch DESC) = 1
