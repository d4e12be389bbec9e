WITH polls AS (SELECT batch_id, date_trunc('second', min(fetched_at)) AS polled FROM feed_replies GROUP BY batch_id),
deliveries AS (SELECT DISTINCT feed, polled FROM feed_replies JOIN polls USING (batch_id) WHERE status = 200),
gaps AS (
  SELECT feed, polled AS gap_start,
         (SELECT min(polled) FROM deliveries later WHERE later.feed = d.feed AND later.polled > d.polled) AS gap_end,
         (SELECT max(polled) FROM polls) AS final_poll
  FROM deliveries d
)
SELECT feed, gap_start, gap_end, (epoch(coalesce(gap_end, final_poll)) - epoch(gap_start))::BIGINT AS gap_seconds
FROM gaps
WHERE gap_seconds >= 7200
