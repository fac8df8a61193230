-- Complete games, typed, with worldwide sales.
WITH numbers AS (
    SELECT name, platform, genre, user_score, rating,
           if(isnan(COLUMNS('sales|critic|year')), NULL, COLUMNS('sales|critic|year'))
    FROM games)
SELECT name, platform, trunc(year_of_release)::INT AS year_of_release, genre,
       na_sales, eu_sales, jp_sales, other_sales, critic_score,
       CASE WHEN user_score IS NULL THEN 0
            WHEN regexp_full_match(user_score, '\d+(\.\d+)?') THEN user_score::DOUBLE END
                AS user_score,
       rating, round(list_sum([0, na_sales, eu_sales, jp_sales, other_sales]), 6) AS total_sales
FROM numbers WHERE name IS NOT NULL AND year_of_release IS NOT NULL AND genre IS NOT NULL
