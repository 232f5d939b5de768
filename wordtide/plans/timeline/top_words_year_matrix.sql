SELECT
    rank, word, cnt,
    count(*) FILTER (year = 2008) AS cnt_2008,
    count(*) FILTER (year = 2009) AS cnt_2009,
    count(*) FILTER (year = 2010) AS cnt_2010,
    count(*) FILTER (year = 2011) AS cnt_2011,
    count(*) FILTER (year = 2012) AS cnt_2012,
    count(*) FILTER (year = 2013) AS cnt_2013,
    count(*) FILTER (year = 2014) AS cnt_2014,
    count(*) FILTER (year = 2015) AS cnt_2015,
    count(*) FILTER (year = 2016) AS cnt_2016,
    count(*) FILTER (year IS NULL) AS cnt_no_year,
    count(DISTINCT year) FILTER (year_rank <= 100)::INTEGER AS years_in_top
FROM overall
JOIN kept USING (word)
LEFT JOIN (SELECT year, word, rank AS year_rank FROM yearly) USING (year, word)
WHERE rank <= 100
GROUP BY rank, word, cnt
