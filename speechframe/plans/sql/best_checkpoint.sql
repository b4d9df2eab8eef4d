WITH one AS (
  SELECT run_id, step, arg_max(eval_wer, (logged_at, -eval_wer)) AS wer
  FROM checkpoint_metrics WHERE eval_wer IS NOT NULL GROUP BY run_id, step
), seq AS (
  SELECT *, row_number() OVER w AS n,
    min(wer) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_best
  FROM one WINDOW w AS (PARTITION BY run_id ORDER BY step)
), flagged AS (
  SELECT *, prev_best IS NULL OR wer < prev_best AS is_best FROM seq
), bestn AS (
  SELECT *, max(CASE WHEN is_best THEN n END) OVER (PARTITION BY run_id ORDER BY step
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_n FROM flagged
), stop AS (
  SELECT run_id, coalesce(min(CASE WHEN n - best_n >= 3 THEN n END), max(n)) AS n_evals FROM bestn GROUP BY run_id
)
SELECT b.run_id, s.n_evals, max(b.step) AS stop_step,
  arg_max(b.step, CASE WHEN b.is_best THEN b.n END) AS best_step,
  arg_max(b.wer, CASE WHEN b.is_best THEN b.n END) AS best_wer
FROM bestn b JOIN stop s USING (run_id) WHERE b.n <= s.n_evals
GROUP BY b.run_id, s.n_evals
