WITH RECURSIVE links AS MATERIALIZED (
    SELECT word, partner FROM partners WHERE 10 * shared >= either
),
reached (term_id, word, hops, seed_word) USING KEY (term_id, word) AS (
    SELECT DISTINCT term_id, word, 0, word
    FROM (SELECT term_id, unnest(term_words) AS word FROM terms) JOIN reach USING (word)
    UNION ALL
    SELECT reached.term_id, partner, min(hops) + 1, min(seed_word)
    FROM reached
    JOIN links USING (word)
    ANTI JOIN recurring.reached AS seen ON seen.term_id = reached.term_id AND seen.word = partner
    GROUP BY reached.term_id, partner
)
SELECT * FROM reached
