WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), failures AS (
    SELECT doc_id, part, [
        len(words) < 50,
        100 * len(list_distinct(words)) < 65 * len(words),
        100 * (length(text) - length(regexp_replace(text, '[A-Z]', '', 'g'))) > 5 * length(text),
        regexp_matches(text, '[#$%&*|]'),
        doc_id > min(doc_id) OVER (PARTITION BY text)] AS fails
    FROM texts
), counted AS (
    SELECT part, fails, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic, count(*) AS n
    FROM failures LEFT JOIN labels USING (doc_id)
    GROUP BY ALL
), filters AS (
    SELECT unnest(range(1, 6)) AS f
), orders AS (
    SELECT [a.f, b.f, c.f, d.f, e.f] AS o
    FROM filters a, filters b, filters c, filters d, filters e
    WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5
), steps AS (
    SELECT array_to_string([substr('ABCDE', f, 1) FOR f IN o], '') AS filter_order, s AS step, o[s] AS own, o[:s - 1] AS earlier
    FROM orders, (SELECT unnest(range(1, 6)) AS s)
), judged AS (
    SELECT part, filter_order, step, own, n, good, toxic, fails[own] AS fails_own,
           len([f FOR f IN earlier IF fails[f]]) = 0 AS there, len([x FOR x IN fails IF x]) = 1 AS fails_one
    FROM counted, steps
), summed AS (
    SELECT part, filter_order, step, own,
           coalesce(sum(n) FILTER (there AND NOT fails_own), 0)::BIGINT AS kept,
           coalesce(sum(n) FILTER (there AND fails_own), 0)::BIGINT AS removed,
           coalesce(sum(n) FILTER (NOT there AND fails_own), 0)::BIGINT AS redundant,
           coalesce(sum(n) FILTER (fails_own AND fails_one), 0)::BIGINT AS unique_fails,
           coalesce(sum(n) FILTER (there AND fails_own AND good), 0)::BIGINT AS good_lost,
           coalesce(sum(n) FILTER (there AND fails_own AND toxic), 0)::BIGINT AS toxic_lost
    FROM judged GROUP BY ALL
)
SELECT part, filter_order, step::INTEGER AS step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, own))::BIGINT AS shapley
FROM summed
