-- What the definitions of the named queries have in common.
WITH
-- Every row, with its year and day if it has them, and its lower-cased words.
-- DuckDB's lower() lacks the one mapping that gives two code points, that of the dotted capital I.
all_rows AS (
    SELECT
        *,
        row_number() OVER () AS row_no,
        CASE WHEN regexp_matches(line, '^20(0[89]|1[0-6])') THEN line[:4]::INTEGER END AS year,
        CASE WHEN regexp_matches(line, '^20(0[89]|1[0-6])/[0-9]{2}/[0-9]{2}')
            THEN try_strptime(line[:10], '%Y/%m/%d')::DATE END AS day,
        lower(replace(line, chr(304), 'i' || chr(775))) AS folded,
        regexp_extract_all(folded, '[a-z]+') AS words
    FROM news_lines
),
stop AS (SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL),
tokens AS (
    SELECT
        row_no, line_id, feed, arrived_at, year, day, date_trunc('month', day)::DATE AS month,
        unnest(words) AS word, generate_subscripts(words, 1) AS pos
    FROM all_rows
),
cased_tokens AS (
    SELECT line_id, year, unnest(regexp_extract_all(line, '[A-Za-z]+')) AS word FROM all_rows
),
kept AS (SELECT * FROM tokens ANTI JOIN stop USING (word)),
overall AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, word) AS rank, word, count(*) AS cnt
    FROM kept GROUP BY word
),
yearly AS (
    SELECT
        year, row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, word) AS rank,
        word, count(*) AS cnt
    FROM kept WHERE year IS NOT NULL GROUP BY year, word
),
monthly AS (SELECT month, word, count(*) AS cnt FROM kept WHERE day IS NOT NULL GROUP BY ALL),
daily AS (SELECT day, word, count(*) AS cnt FROM kept WHERE day IS NOT NULL GROUP BY ALL),
-- Each line_id once, with each of its kept words.
postings AS (SELECT line_id, word, count(DISTINCT pos) AS cnt FROM kept GROUP BY ALL),
reach AS (SELECT word, count(*) AS df FROM postings GROUP BY word),
-- Every two different words that share at least three lines, in both directions.
partners AS (
    SELECT a.word, b.word AS partner, count(*) AS shared, a.df + b.df - count(*) AS either
    FROM (FROM postings JOIN reach USING (word) WHERE df >= 3) AS a
    JOIN (FROM postings JOIN reach USING (word) WHERE df >= 3) AS b USING (line_id)
    WHERE a.word <> b.word
    GROUP BY a.word, b.word, a.df, b.df
    HAVING count(*) >= 3
),
terms AS (
    SELECT
        term_id,
        regexp_extract_all(lower(replace(term, chr(304), 'i' || chr(775))), '[a-z]+') AS term_words
    FROM watch_terms
    WHERE len(term_words) > 0
),
term_matches AS (
    SELECT term_id, row_no, tokens.arrived_at, month
    FROM tokens JOIN terms ON word = term_words[1] JOIN all_rows USING (row_no)
    WHERE words[pos:pos + len(term_words) - 1] = term_words
),
-- The yearly counts after a full recount with each line's latest fix.
fixed_yearly AS (
    WITH in_force AS (
        FROM line_fixes
        QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY fixed_at DESC, fix_id DESC) = 1
    ),
    fixed AS (
        SELECT if(fix_id IS NULL, news_lines.line, in_force.line) AS line
        FROM news_lines LEFT JOIN in_force USING (line_id)
        WHERE withdrawn IS NOT TRUE
    )
    SELECT year, word, count(*) AS cnt
    FROM (
        SELECT
            line[:4]::INTEGER AS year,
            unnest(regexp_extract_all(lower(replace(line, chr(304), 'i ')), '[a-z]+')) AS word
        FROM fixed WHERE regexp_matches(line, '^20(0[89]|1[0-6])')
    ) ANTI JOIN stop USING (word)
    GROUP BY ALL
),
valid_saved AS (
    SELECT
        shard_id, if(by_year, count_key[:4], 'all') AS scope,
        if(by_year, count_key[5:], count_key) AS word, cnt
    FROM saved_counts
    WHERE cnt > 0 AND if(
        by_year,
        regexp_full_match(count_key, '20(0[89]|1[0-6])[A-Za-z]+'),
        regexp_full_match(count_key, '[A-Za-z]+')
    )
)
