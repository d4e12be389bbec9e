SELECT feed, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
       count(DISTINCT reply_id) AS n_replies,
       count(DISTINCT reply_id) FILTER (status IS DISTINCT FROM 200) AS n_failed, n_failed / n_replies AS failure_rate,
       n_replies - count(DISTINCT (batch_id, request_key)) AS n_retries, max(fetched_at) AS last_seen
FROM feed_replies
GROUP BY feed, hour_start
