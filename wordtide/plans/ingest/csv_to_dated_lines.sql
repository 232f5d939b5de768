WITH split AS (
    SELECT *, regexp_extract(
        csv_text,
        '^(?:"((?:[^"]|"")*)"|([^,"\r\n]*))(,)(?:"((?:[^"]|"")*)"|([^,"\r\n]*))$',
        ['quoted_date', 'bare_date', 'comma', 'quoted_headline', 'bare_headline']
    ) AS part
    FROM csv_records
),
fields AS (
    SELECT
        *, concat(part.quoted_date, part.bare_date) AS date_text,
        concat(replace(part.quoted_headline, '""', '"'), part.bare_headline) AS headline
    FROM split
)
SELECT
    record_id,
    CASE
        WHEN csv_text = 'date,headline' THEN 'header'
        WHEN part.comma IS DISTINCT FROM ',' THEN 'malformed'
        WHEN NOT regexp_full_match(date_text, '20(0[89]|1[0-6])-[0-9]{2}-[0-9]{2}')
            OR try_strptime(date_text, '%Y-%m-%d') IS NULL THEN 'bad_date'
        ELSE 'ok'
    END AS status,
    CASE WHEN status = 'ok'
        THEN replace(date_text, '-', '/') || ' ' || regexp_replace(headline, '[\r\n]+', ' ', 'g')
    END AS line
FROM fields
