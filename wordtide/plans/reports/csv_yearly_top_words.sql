WITH accepted AS (
    SELECT csv_text, year(try_strptime(ltrim(csv_text, '"')[:10], '%Y-%m-%d'))::INTEGER AS year
    FROM csv_records
    WHERE regexp_full_match(
        csv_text, '(\d{4}-\d\d-\d\d|"\d{4}-\d\d-\d\d"),("([^"]|"")*"|[^,"\r\n]*)'
    )
),
headline_words AS (
    SELECT
        year, unnest(regexp_extract_all(lower(replace(csv_text, chr(304), 'i ')), '[a-z]+')) AS word
    FROM accepted WHERE year BETWEEN 2008 AND 2016
)
SELECT
    year, row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, word) AS rank,
    word, count(*) AS cnt
FROM headline_words ANTI JOIN stop USING (word)
GROUP BY year, word
QUALIFY rank <= 100
