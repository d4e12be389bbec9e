SELECT feed, (SELECT max(fetched_at) FROM feed_replies r WHERE r.feed = expected.feed) AS last_seen,
       (SELECT epoch_us(max(fetched_at)) - epoch_us(max(fetched_at) FILTER (r.feed = expected.feed))
        FROM feed_replies r) // 1000000 AS age_seconds,
       if(EXISTS (
         FROM feed_replies r WHERE r.feed = expected.feed
           AND fetched_at > (SELECT max(fetched_at) FROM feed_replies) - INTERVAL 7200 SECONDS
       ), 'ok', 'failed') AS status
FROM unnest([
  'site', 'staking', 'farm_apr', 'tvl', 'volume', 'prices', 'pool_apr', 'farming_apr', 'pools', 'positions'
]) expected(feed)
