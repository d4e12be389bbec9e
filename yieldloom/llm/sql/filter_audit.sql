-- What each of five filters removes, for every source and every order of applying them.
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic,
        concat(
            if(len(words) < 200, 'A', ''),
            if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(text, '[A-Z]')) > 2 * length(text), 'C', ''),
            if(regexp_matches(text, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY text), 'E', '')
        ) AS failed
    FROM texts
), counted AS (
    SELECT *, count(*) AS n FROM judged GROUP BY ALL
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), fates AS (
    SELECT *, coalesce(list_min([place FOR place IN range(1, 6) IF contains(failed, filter_order[place])]), 6) AS gone
    FROM counted, orders
), steps AS (
    SELECT part, filter_order, step::INTEGER AS step,
        sum(if(gone > step, n, 0))::BIGINT AS kept,
        sum(if(gone = step, n, 0))::BIGINT AS removed,
        sum(if(gone < step AND contains(failed, filter_order[step]), n, 0))::BIGINT AS redundant,
        sum(if(failed = filter_order[step], n, 0))::BIGINT AS unique_fails,
        sum(if(gone = step AND is_good, n, 0))::BIGINT AS good_lost,
        sum(if(gone = step AND is_toxic, n, 0))::BIGINT AS toxic_lost
    FROM fates, range(1, 6) AS numbers(step)
    GROUP BY part, filter_order, numbers.step
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM steps
