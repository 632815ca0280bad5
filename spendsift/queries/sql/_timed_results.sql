-- Each distinct reply, parsed, with its request and its time.
SELECT *
FROM (SELECT DISTINCT * FROM model_replies)
JOIN parse_classifications USING (reply_id, panel)
