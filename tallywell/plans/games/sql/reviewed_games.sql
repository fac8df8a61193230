-- Current games whose user score isn't missing.
SELECT * FROM $games_clean WHERE year_of_release >= 2014 AND user_score IS DISTINCT FROM 0
