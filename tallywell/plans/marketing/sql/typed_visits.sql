-- All visits; a start that doesn't read back as it was written is null.
SELECT user_id, region, device, channel,
       CASE WHEN strftime(parsed, '%d.%m.%Y %H:%M') = session_start THEN parsed END AS session_start
FROM (SELECT *, try_strptime(session_start, '%d.%m.%Y %H:%M') AS parsed FROM visits)
