-- Confusion counts at threshold 0.5 (scores above it positive) per split and hour.
WITH ns AS (SELECT DISTINCT * FROM network_scores)
SELECT split, hour,
  count(*) FILTER (WHERE output > 0.5 AND target > 0.5) AS tp,
  count(*) FILTER (WHERE output > 0.5 AND target <= 0.5) AS fp,
  count(*) FILTER (WHERE output <= 0.5 AND target > 0.5) AS fn,
  count(*) FILTER (WHERE output <= 0.5 AND target <= 0.5) AS tn
FROM ns GROUP BY split, hour
